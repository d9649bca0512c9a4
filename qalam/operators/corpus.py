"""Corpus shaping: merging subsets, stacking human and machine text, previews.

None of these shuffle: merging is a union of scans, stacking is one generator
over one scan, and a preview is a top-k without a full sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalam.functions.sqltext import sql_literal
from qalam.functions.text import has_non_whitespace

# Which text column carries each label when a record is stacked.
HUMAN_AI_COLUMNS = {"human": "original_abstract", "ai": "allam_generated_abstract"}


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Make sure CPU-heavy text work has at least ``minimum`` tasks.

    A few large files give a few partitions; then the rows are spread over
    the cluster's default parallelism. Input already split that finely (the
    usual case for a large table) is left alone, so this never shuffles a big
    corpus that is already parallel.
    """
    want = minimum or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= want else df.repartition(want)


def tag_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column, such as a subset's method tag."""
    return df.withColumn(name, F.lit(value))


def merge_subsets(subsets: Mapping[str, DataFrame], tag: str = "method") -> DataFrame:
    """Tag each subset with its key and concatenate them by column name.

    Repeated rows are kept; columns missing from one subset come out NULL.
    """
    if not subsets:
        raise ValueError("no subsets to merge")
    tagged = [tag_constant(df, tag, key) for key, df in subsets.items()]
    merged = tagged[0]
    for df in tagged[1:]:
        merged = merged.unionByName(df, allowMissingColumns=True)
    return merged


def stack_human_ai(
    merged: DataFrame,
    columns: Mapping[str, str] = HUMAN_AI_COLUMNS,
    keep: Sequence[str] = ("record_id", "paper_id", "method"),
    label: str = "label",
    text: str = "text",
) -> DataFrame:
    """Turn each record into one row per label carrying that label's text.

    One scan and one generator; NULL texts and repeated records are kept.
    """
    pairs = ", ".join(f"{sql_literal(k)}, `{c}`" for k, c in columns.items())
    stacked = F.expr(f"stack({len(columns)}, {pairs})").alias(label, text)
    return merged.select(*keep, stacked)


def detect_text_column(columns: Sequence[str], skip_derived: bool = False) -> str:
    """Pick the text column of a schema by its name.

    The first column whose lower-cased name contains 'abstract' or 'text';
    with ``skip_derived`` it must also not contain 'normalized' or 'cleaned'
    (case-sensitive). With no such column, the first column.
    """
    if not columns:
        raise ValueError("no columns")
    for name in columns:
        lowered = name.lower()
        if "abstract" in lowered or "text" in lowered:
            if skip_derived and ("normalized" in name or "cleaned" in name):
                continue
            return name
    return columns[0]


def filter_nonempty(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose text is neither NULL nor '' (whitespace is not trimmed)."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != ""))


def preview(df: DataFrame, order_by: str, n: int = 3, width: int = 40) -> DataFrame:
    """One row for each of the ``n`` smallest values of ``order_by``, with long strings cut to ``width``.

    A string longer than ``width`` code points keeps its first ``width - 3``
    followed by '...'. Uses a top-k, so nothing beyond ``n`` rows is sorted.
    """
    keys = df.select(F.col(order_by).alias("__key")).distinct().orderBy(F.col("__key").asc_nulls_last()).limit(n)
    top = df.join(F.broadcast(keys), F.col(order_by).eqNullSafe(F.col("__key"))).drop("__key").dropDuplicates([order_by])
    cut = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(
                F.char_length(c) > width, F.concat(F.substring(c, 1, width - 3), F.lit("..."))
            ).otherwise(c)
        cut.append(c.alias(field.name))
    return top.select(*cut)


def label_distribution(labelled: DataFrame, by: Sequence[str] = ("method", "label")) -> DataFrame:
    """Rows and rows with usable text (a non-whitespace character) per group."""
    usable = has_non_whitespace("text")
    return labelled.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(usable, 1).otherwise(0)).cast("bigint").alias("usable_rows"),
    )


def label_counts(labelled: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label, NULL texts and repeats included."""
    return labelled.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def delivery_counts(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows, distinct keys, keys delivered more than once and extra copies, per group.

    Copies are counted per key first (a partial aggregate in each task, so a
    key with very many copies cannot overload one reducer), then summed per group.
    """
    per_key = df.groupBy(*by, key).agg(F.count(F.lit(1)).alias("copies"))
    return per_key.groupBy(*by).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_records"),
        F.count(F.when(F.col("copies") > 1, 1)).cast("bigint").alias("repeated_records"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("extra_copies"),
    )


def subset_coverage(merged: DataFrame, key: str = "paper_id", tag: str = "method", text: str = "original_abstract") -> DataFrame:
    """Papers per combination of subsets they appear in, and how many differ.

    A paper differs when its copies carry more than one distinct non-blank
    text. Texts are compared by their SHA-256 digest, so the shuffle moves
    fixed-size digests instead of whole abstracts; the per-paper set of
    subsets holds at most one entry per subset.
    """
    digest = F.when(has_non_whitespace(f"`{text}`"), F.sha2(F.col(text), 256))
    per_paper = merged.groupBy(key).agg(
        F.array_join(F.array_sort(F.collect_set(tag)), ",").alias("subsets"),
        F.count_distinct(digest).alias("texts"),
    )
    return per_paper.groupBy("subsets").agg(
        F.count(F.lit(1)).alias("papers"),
        F.count(F.when(F.col("texts") > 1, 1)).cast("bigint").alias("differing_papers"),
    )
