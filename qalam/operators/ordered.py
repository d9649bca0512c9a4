"""Running totals, running maxima, order statistics and rank comparisons of whole tables.

A window over an ordered table without partitions sends every row to one task.
These operators cut the order into ranges of about equal size instead, sum up
each range, and start every range with what the ranges before it add up to. A
task so holds one range, whatever the size of the table or of a group in it.

All take points: one row per group and distinct value, with how often the value
occurs. Repeated values are thus counted before anything is shuffled by range.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalam.session import written

# Cut points are brought to the driver, so their number has a bound of its own.
MAX_RANGES = 10_000


def in_ranges(points: DataFrame, order: str, column: str = "__range") -> DataFrame:
    """Number each row by the range its ``order`` value lies in, greater values in later ranges.

    ``order`` is a number without NULLs. Equal values always share a range.
    """
    ranges = min(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_RANGES)
    position = F.col(order).cast("double")
    cuts = []
    if ranges > 1:
        shares = [k / ranges for k in range(1, ranges)]
        cuts = points.select(F.percentile_approx(position, shares, 10 * ranges)).first()[0] or []
    inner = sorted({c for c in cuts if abs(c) < float("inf")})
    if not inner:
        return points.withColumn(column, F.lit(0.0))
    cutter = Bucketizer(
        splits=[float("-inf"), *inner, float("inf")], inputCol="__position", outputCol=column, handleInvalid="keep"
    )
    return cutter.transform(points.withColumn("__position", position)).drop("__position")


def earlier(
    points: DataFrame, order: str, value: str, combine: Callable[[str], Column], by: Sequence[str] = (), name: str = "earlier"
) -> DataFrame:
    """Add the combined ``value`` of all rows of the group with a smaller ``order``.

    ``combine`` is ``F.sum`` or ``F.max``, or any aggregate that may be applied
    to its own results. NULL where no row is smaller. ``points`` hold each
    ``order`` once per group; they are read several times, so pass a stored table.
    """
    dealt = in_ranges(points, order)
    per_range = dealt.groupBy(*by, "__range").agg(combine(value).alias("__own"))
    # At most one row per group and range.
    before = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    heads = per_range.select(*by, "__range", combine("__own").over(before).alias(value))
    rows = dealt.withColumn("__head", F.lit(False)).unionByName(
        heads.withColumn("__head", F.lit(True)), allowMissingColumns=True
    )
    within = (
        Window.partitionBy(*by, "__range")
        .orderBy(F.col("__head").desc(), order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumn(name, combine(value).over(within)).where(~F.col("__head")).drop("__head", "__range")


def _same_group(left: DataFrame, right: DataFrame, by: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in by])


def order_statistics(
    points: DataFrame, value: str, count: str, by: Sequence[str], shares: Mapping[str, str]
) -> DataFrame:
    """Per group, the smallest ``value`` that at least a given share of its rows don't exceed.

    ``shares`` maps result columns to shares as decimal text, such as
    ``{"median": "0.5"}``; they are compared exactly, with no rounding.
    """
    summed = earlier(points, value, count, F.sum, by, "__below")
    totals = points.groupBy(*by).agg(F.sum(count).alias("__total"))
    reached = summed.join(totals, _same_group(summed, totals, by)).select(
        *[summed[c] for c in by], value, "__total", (F.coalesce("__below", F.lit(0)) + F.col(count)).alias("__reached")
    )
    return reached.groupBy(*by).agg(
        *[
            F.min(F.when(F.col("__reached") >= F.lit(Decimal(share)) * F.col("__total"), F.col(value))).alias(name)
            for name, share in shares.items()
        ]
    )


def separation(
    rows: DataFrame, features: Sequence[str], label: str, low: str, high: str, by: Sequence[str] = ()
) -> DataFrame:
    """How well each feature alone tells rows labelled ``high`` from rows labelled ``low``.

    Over all pairs of one row of each label within a group: the share in which
    the ``high`` row has the greater value, ties counting one half. No pair is
    formed: each distinct value is compared with the number of ``low`` rows
    below it. Returns per group and feature the rows of both labels and
    ``separation``; groups without rows of both labels are left out, and so are NULL values.
    """
    pairs = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in features)
    values = rows.select(*by, label, F.expr(f"stack({len(features)}, {pairs})").alias("feature", "value"))
    values = values.where(F.col("value").isNotNull() & F.col(label).isin(low, high))
    keys = [*by, "feature"]
    points = written(
        values.groupBy(*keys, "value").agg(
            F.count_if(F.col(label) == low).alias(low), F.count_if(F.col(label) == high).alias(high)
        ),
        "feature-values",
    )
    ranked = earlier(points, "value", low, F.sum, keys, "__below")
    # Whole numbers throughout, so neither order nor size of the table changes the result: a pair won counts 2, a tie 1.
    won = F.col(high).cast("decimal(19,0)") * (2 * F.coalesce("__below", F.lit(0)) + F.col(low)).cast("decimal(19,0)")
    sums = ranked.groupBy(*keys).agg(
        F.sum(low).alias(f"{low}_rows"), F.sum(high).alias(f"{high}_rows"), F.sum(won).cast("double").alias("__won")
    )
    sums = sums.where((F.col(f"{low}_rows") > 0) & (F.col(f"{high}_rows") > 0))
    share = F.col("__won") / 2 / F.col(f"{low}_rows") / F.col(f"{high}_rows")
    return sums.select(*keys, f"{low}_rows", f"{high}_rows", share.alias("separation"))
