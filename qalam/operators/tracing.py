"""Finding the text that another one was reworded from, by the word runs that only few texts share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.session import written

RUN_LENGTH = 3
STOCK_PHRASE = 100
LEAST_SHARE = 0.05
LEAST_RUNS = 2


def word_runs(texts: DataFrame, key: str, text: str, n: int) -> DataFrame:
    """One row per text and distinct run of ``n`` words, hashed to 64 bits; tokens without letter or digit are no words."""
    words = F.filter(tx.cleaned_words(f"`{text}`"), lambda w: w.rlike(r"[\p{L}\p{N}]"))
    runs = F.array_distinct(F.transform(tx.ngrams("__words", n), lambda g: F.xxhash64(g)))
    return texts.select(key, words.alias("__words")).select(key, F.explode(runs).alias("run"))


def trace_sources(
    texts: DataFrame,
    originals: DataFrame,
    key: str,
    source: str,
    text: str = "cleaned_text",
    n: int = RUN_LENGTH,
    stock_phrase: int = STOCK_PHRASE,
    least_share: float = LEAST_SHARE,
    least_runs: int = LEAST_RUNS,
) -> DataFrame:
    """For each text that rewords one of ``originals``, that original: ``key`` and ``source``.

    Both inputs hold cleaned texts. A run of ``n`` words that more than
    ``stock_phrase`` different originals use is a stock phrase: it tells nothing
    about the source and counts neither way. This also bounds the partners of a
    run, so the work grows with the number of words. Of the originals that share
    at least ``least_runs`` runs and ``least_share`` of a text's runs, the one
    sharing most is its source, the smallest ``source`` on a tie. Equal originals count as one,
    with the smallest ``source``. Texts without a source have no row.
    """
    distinct = originals.groupBy(F.sha2(text, 256).alias("digest")).agg(
        F.min(source).alias(source), F.any_value(text).alias(text)
    )
    # An original is known by its digest's hash here: one source may have several different texts.
    told = distinct.select(source, text, F.xxhash64("digest").alias("original"))
    told = told.withColumn("of", F.struct("original", source))
    of_originals = written(word_runs(told, "of", text, n), "original-runs")
    stock = of_originals.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > stock_phrase).select("run")
    stock = written(stock, "stock-phrases")
    own = written(word_runs(texts, key, text, n).join(stock, "run", "left_anti"), "text-runs")
    totals = own.groupBy(key).agg(F.count(F.lit(1)).alias("runs"))
    shared = own.join(of_originals.join(stock, "run", "left_anti"), "run").groupBy(key, "of").agg(
        F.count(F.lit(1)).alias("shared")
    )
    best = shared.where(F.col("shared") >= least_runs).groupBy(key).agg(
        F.min(F.struct((-F.col("shared")).alias("order"), F.col(f"of.{source}").alias(source))).alias("best")
    )
    enough = -F.col("best.order") >= F.col("runs") * least_share
    return best.join(totals, key).where(enough).select(key, f"best.{source}")
