"""Deterministic train, validation and test split by a hash of the record key.

``randomSplit`` draws per partition, so the same seed gives a different split
when the input is partitioned differently. Hashing the key instead makes the
split a pure function of the key and the seed: copies of a record share a
split, the split never moves when the data is repartitioned, and no shuffle is
needed. The bucket is the first 8 hex digits of ``md5('<seed>:<key>')`` read as
an unsigned number, modulo 10,000.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_NAMES = ("train", "val", "test")
SPLIT_WEIGHTS = (0.70, 0.15, 0.15)
BUCKETS = 10_000


def split_bucket(key: str, seed: int = 42, buckets: int = BUCKETS) -> Column:
    """The key's bucket in [0, ``buckets``) for ``seed``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets


def split_label(
    key: str,
    seed: int = 42,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    names: Sequence[str] = SPLIT_NAMES,
) -> Column:
    """The split name of each row, cutting the buckets by cumulative weight."""
    if len(weights) != len(names) or not weights:
        raise ValueError("one weight per split name is needed")
    total = float(sum(weights))
    bucket = split_bucket(key, seed)
    cut, acc = None, 0.0
    for weight, name in zip(weights[:-1], names[:-1]):
        acc += weight
        bound = round(acc / total * BUCKETS)
        cut = F.when(bucket < bound, F.lit(name)) if cut is None else cut.when(bucket < bound, F.lit(name))
    last = F.lit(names[-1])
    return last if cut is None else cut.otherwise(last)


def assign_split(df: DataFrame, key: str = "record_id", seed: int = 42, column: str = "split") -> DataFrame:
    """Add the split of each row as ``column``."""
    return df.withColumn(column, split_label(key, seed))


def split_tables(
    df: DataFrame,
    key: str = "record_id",
    seed: int = 42,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    names: Sequence[str] = SPLIT_NAMES,
    method: str = "hash",
) -> dict[str, DataFrame]:
    """The split as one DataFrame per split name.

    ``method="hash"`` (the default) cuts by the key hash above. ``"random"``
    uses ``randomSplit``, which draws per partition: the same seed can give a
    different split if the input is partitioned differently, and copies of a
    record may land in different splits.
    """
    if method == "hash":
        labelled = df.withColumn("__split", split_label(key, seed, weights, names))
        return {name: labelled.where(F.col("__split") == name).drop("__split") for name in names}
    if method == "random":
        return dict(zip(names, df.randomSplit(list(weights), seed=seed)))
    raise ValueError("method must be 'hash' or 'random'")


def split_counts(df: DataFrame, column: str = "split", total: str = "all") -> DataFrame:
    """Rows per split plus a total row, which is present even with no rows."""
    per_split = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    everything = per_split.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count"))
    return per_split.unionByName(everything.select(F.lit(total).alias(column), "count")).select(
        column, F.col("count").cast("bigint").alias("count")
    )
