"""URL filter: host and path rules, and boosted trees for what no rule covers.

The trees look at the address only: length, depth, digits, entropy, parameters,
and how often addresses with the same host ending are labelled as bad, for
endings of two, three and four parts. They learn from labelled addresses, or
from what the rules decide if none are given. Some hosts are kept aside; the
trees' verdict only counts where it would block at most one in a hundred good addresses of these.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm.frames import UPPER, stored
from qalam.operators.tuning import false_alarm_threshold
from qalam.sources.tables import read_table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

DEPTHS = (2, 3, 4)
FEATURES = [
    "n_chars", "depth", "digit_share", "entropy", "n_parameters", "n_host_parts", "host_entropy",
    *(f"bad_share_{d}" for d in DEPTHS),
]
# How many labelled addresses the usual share of bad ones weighs as much as.
PRIOR = 5
FALSE_ALARMS = "0.01"


def with_host_and_path(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    after = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.translate(host, UPPER, UPPER.lower()), "path": path})


def matching_rule(rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` (host and path, like ``org/fr/``) that fits ``host`` and ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, path = rule.split("/", 1)
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _decided(rules: Mapping[str, str]) -> Column:
    if not rules:
        return F.lit(None).cast("string")
    return F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    n = F.greatest(F.size(chars), F.lit(1)).cast("double")
    shares = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda x: x == c)) / n)
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the columns that depend on ``url``, ``host`` and ``path`` alone."""
    text = F.coalesce("url", F.lit(""))
    length = F.char_length(text)
    digits = length - F.char_length(F.translate(text, "0123456789", ""))
    return urls.withColumns(
        {
            "n_chars": length.cast("double"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")).cast("double"),
            "digit_share": digits / F.greatest(length, F.lit(1)),
            "entropy": _entropy(text),
            "n_parameters": F.regexp_count(text, F.lit("[?&][^=&#]*=")).cast("double"),
            "n_host_parts": F.size(F.split("host", "[.]")).cast("double"),
            "host_entropy": _entropy(F.col("host")),
        }
    )


def _endings(hosts: DataFrame) -> DataFrame:
    """One row per host and ending of it, with the number of parts as ``parts``."""
    parts = F.size(F.split("host", "[.]"))
    each = [F.when(parts >= d, F.struct(F.lit(d).alias("parts"), F.substring_index("host", ".", -d).alias("ending"))) for d in DEPTHS]
    return hosts.withColumn("_e", F.explode(F.array_compact(F.array(*each)))).select(*hosts.columns, "_e.*")


@dataclass
class UrlFilter:
    """Rules, labelled addresses per host ending, and the trees trained on them."""

    rules: Mapping[str, str]
    endings: DataFrame
    usual: float
    model: PipelineModel | None = None
    threshold: float = 0.5

    def judge(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``, which are replaced if present.

        Every row is judged, repeated ones alike, and keeps its other columns
        whatever their names. Without anything to learn from, what no rule covers is allowed.
        """
        added = ["host", "path", "rule", "verdict"]
        own = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in urls.columns if c not in added])
        rows = with_host_and_path(urls.select(own.alias("_row"), F.col(f"`{url}`").alias("url")))
        rows, verdict = rows.withColumn("rule", matching_rule(self.rules)), F.lit("allow")
        if self.model is not None:
            rows = self.scored(rows)
            verdict = F.when(F.col("score") > self.threshold, "block").otherwise("allow")
        return rows.withColumn("verdict", F.coalesce(_decided(self.rules), verdict)).select("_row.*", *added).drop("_")

    def scored(self, rows: DataFrame, known: bool = True) -> DataFrame:
        """Add the trees' ``score``; with ``known`` false as if no host kept aside had labels."""
        ready = self.with_shares(lexical_features(rows), "" if known else "_fit")
        return self.model.transform(ready).withColumn("score", vector_to_array("probability")[1])

    def with_shares(self, rows: DataFrame, which: str = "") -> DataFrame:
        """Add the share of bad addresses per ending, each drawn towards that of the shorter ending."""
        counts = _endings(rows.select("host").distinct()).join(self.endings, "ending").groupBy("host").agg(
            *[F.max(F.when(F.col("parts") == d, F.struct(f"n{which}", f"bad{which}"))).alias(f"_{d}") for d in DEPTHS]
        )
        joined, share = rows.join(counts, "host", "left"), F.lit(self.usual)
        for d in DEPTHS:
            n, known_bad = F.col(f"_{d}.n{which}"), F.col(f"_{d}.bad{which}")
            share = F.coalesce((known_bad + PRIOR * share) / (n + PRIOR), share)
            joined = joined.withColumn(f"bad_share_{d}", share)
            share = F.col(f"bad_share_{d}")
        return joined.drop(*[f"_{d}" for d in DEPTHS])


def train_url_filter(
    urls: DataFrame,
    rules: Mapping[str, str] = RULES,
    url: str = "url",
    labelled: DataFrame | None = None,
    examples: int | None = None,
    trees: int = 10,
) -> UrlFilter:
    """Learn from ``labelled`` addresses (``url`` and ``bad``: 1 or 0), or from those of ``urls`` that a rule decides.

    Labels are counted over all rows, and trees and threshold are fitted on every
    distinct address, or on about ``examples`` of them, chosen by a hash, if that is given. Where the rules only ever block or only
    ever allow, that tells nothing about other addresses: such endings aren't
    counted, and such domains are learnt from only if there are no others.
    """
    if labelled is None:
        rows = with_host_and_path(urls.select(F.col(f"`{url}`").alias("url"))).withColumn("rule", matching_rule(rules))
        rows = rows.withColumn("label", (_decided(rules) == "block").cast("int"))
    else:
        rows = with_host_and_path(labelled.select("url", F.col("bad").cast("int").alias("label")))
    # Labels are counted on one half of the addresses where trees learn from the other, so none tells its own label.
    rows = rows.where("url is not null and label is not null").withColumns(
        {"aside": F.pmod(F.xxhash64("host"), F.lit(5)) == 0, "counted": F.pmod(F.xxhash64("url"), F.lit(2)) == 0}
    )
    hosts = rows.groupBy("host", "aside", "counted").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("bad"))
    hosts = stored(hosts, "url-hosts")
    if labelled is None:
        domain = F.substring_index("host", ".", -2)
        mixed = hosts.groupBy(domain.alias("_domain")).agg(F.sum("n").alias("_n"), F.sum("bad").alias("_bad"))
        mixed = stored(mixed.where("_bad > 0 and _bad < _n"), "url-domains")
        if not mixed.isEmpty():
            rows, hosts = (df.join(mixed, domain == F.col("_domain"), "left_semi") for df in (rows, hosts))
    rest = F.when(~F.col("aside") & ~F.col("counted"), F.col("n"))
    total, bad, n_rest, bad_rest = hosts.agg(
        F.sum("n"), F.sum("bad"), F.sum(rest), F.sum(F.when(rest.isNotNull(), F.col("bad")))
    ).na.fill(0).first()
    # With so few hosts that one label would be missing, none is kept aside.
    some_aside = 0 < bad_rest < n_rest
    fits = F.col("counted") & ~F.col("aside") if some_aside else F.col("counted")
    fit = [F.sum(F.when(fits, F.col(c)).otherwise(0)).alias(f"{c}_fit") for c in ("n", "bad")]
    endings = _endings(hosts).groupBy("ending").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), *fit)
    if labelled is None:
        endings = endings.where("bad > 0 and bad < n")
    found = UrlFilter(rules, stored(endings, "url-endings"), bad / total if total else 0.0)

    if examples is not None:
        share = F.lit(1_000_000 * examples / max(total, 1))
        rows = rows.where(F.pmod(F.xxhash64("url", F.lit(1)), F.lit(1_000_000)) < share)
    chosen = rows.dropDuplicates(["url"])
    chosen = stored(chosen.select("url", "host", "path", "label", "aside", "counted"), "url-examples")
    learnt = chosen.where("not counted and not aside" if some_aside else "not counted")
    if learnt.select("label").distinct().count() < 2:
        return found
    columns = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # Every host weighs the same and no leaf may hold but a few of them, or a busy host would be learnt by heart.
    boosted = GBTClassifier(
        maxIter=trees, maxDepth=4, seed=42, featuresCol="features", labelCol="label", weightCol="weight", minWeightFractionPerNode=0.05
    )
    learnt = learnt.join(learnt.groupBy("host").agg((1 / F.count(F.lit(1))).alias("weight")), "host")
    ready = columns.transform(found.with_shares(lexical_features(learnt), "_fit")).select("features", "label", "weight", "url")
    # The rows' layout decides which of them share a bin boundary, so it is fixed by their number.
    ready = ready.repartition(learnt.count() // 5000 + 1, "url").sortWithinPartitions("url")
    found.model = PipelineModel([columns, boosted.fit(ready)])
    if some_aside:
        good = found.scored(chosen.where("aside and label = 0"), known=False)
        found.threshold = max(0.5, false_alarm_threshold(good.select("score"), "score", FALSE_ALARMS) or 0.5)
    return found


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return train_url_filter(pages).judge(pages).select("page_id", "host", "path", "rule", "verdict")
