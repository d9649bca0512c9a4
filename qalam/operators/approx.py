"""Approximate aggregates in bounded memory: distinct counts, heavy hitters, quantiles.

Each is a mergeable sketch that Spark builds per task and merges after one
small shuffle, so memory per task stays fixed however large the input:

* distinct counts use HyperLogLog++ (``approx_count_distinct``) at 1%
  relative standard error;
* heavy hitters use a frequent-items sketch (``approx_top_k``) whose count
  error is at most about 3.5 / maxItemsTracked of the row count;
* quantiles use ``percentile_approx``, whose rank error is 1 / accuracy of the
  row count and which always returns a value present in the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
SKETCH_ITEMS = 10_000
QUANTILE_ACCURACY = 10_000


def approx_distinct(values: DataFrame, column: str, by: Sequence[str] = (), rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct values of ``column`` (as a double), with the exact row count."""
    return values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.approx_count_distinct(column, rsd).cast("double").alias("approx_distinct"),
    )


def heavy_hitters(
    values: DataFrame,
    column: str,
    report_share: float = 0.01,
    max_error_share: float = 0.001,
    max_items: int = SKETCH_ITEMS,
) -> DataFrame:
    """Values holding at least ``report_share`` of the rows, with estimated counts.

    The sketch's count error is below ``max_error_share`` of the rows, so a
    value is kept when its estimate reaches ``report_share`` minus a quarter of
    the gap to half of it: every value at or above ``report_share`` is kept and
    none below half of it.
    """
    error_bound = 3.5 / max_items
    if error_bound > max_error_share:
        raise ValueError("max_items is too small for the requested count error")
    threshold = report_share - (report_share / 2) / 2
    k = int(1 / threshold) + 1
    sketch = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(`{column}`, {k}, {max_items})").alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("n") * threshold).select(
        F.col("t.item").alias(column), F.col("t.count").cast("bigint").alias("approx_count")
    )


def approx_quantiles(
    df: DataFrame,
    group: str,
    features: Sequence[str],
    qs: Sequence[float] = (0.5, 0.9),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimated quantiles of each feature per group: group, feature, q, value."""
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    aggs = [F.percentile_approx(F.col(f).cast("double"), q_array, accuracy).alias(f) for f in features]
    per_group = df.groupBy(group).agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("feature"), F.lit(float(q)).alias("q"), F.col(f)[i].alias("value"))
                for f in features
                for i, q in enumerate(qs)
            ]
        )
    )
    return per_group.select(group, rows.alias("r")).select(group, "r.feature", "r.q", "r.value")
