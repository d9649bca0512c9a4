"""How late events arrive, and what a stream with a watermark would lose of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.operators.ordered import earlier, order_statistics
from qalam.session import written

SECOND = 1_000_000  # in microseconds
# An instant at which more than one row in this many has arrived is looked up without a shuffle.
HOT_SHARE = 1_000


def newest_before(rows: DataFrame) -> DataFrame:
    """Add ``newest``: the latest ``event`` among all rows that have arrived strictly earlier.

    ``event`` and ``arrival`` are whole numbers. Instants are few beside rows
    where much arrives at once, so the running maximum is taken over instants
    and then looked up by row. At most ``HOT_SHARE`` instants can hold more than
    their share of the rows; those are broadcast, so that no task gets them all.
    """
    instants = written(rows.groupBy("arrival").agg(F.max("event").alias("latest"), F.count(F.lit(1)).alias("n")), "instants")
    total = instants.agg(F.sum("n")).first()[0] or 0
    known = written(earlier(instants, "arrival", "latest", F.max, name="newest").select("arrival", "newest", "n"), "newest")
    is_hot = F.col("n") * HOT_SHARE > total
    hot = F.broadcast(known.where(is_hot).drop("n"))
    usual = rows.join(hot, "arrival", "left_anti").join(known.where(~is_hot).drop("n"), "arrival")
    return rows.join(hot, "arrival").unionByName(usual)


def lateness_report(events: DataFrame, by: str, allowed_seconds: float = 3600.0) -> DataFrame:
    """Per ``by``: rows, median, 99th percentile and maximum of the delay, and rows dropped.

    The delay runs from ``event_time`` to ``arrival_time``. A row counts as
    dropped if, when it arrives, an event more than ``allowed_seconds`` newer
    has already arrived, whichever group that one belongs to; a stream with
    such a watermark would ignore it. Both times must be set. Percentiles are
    exact: the smallest delay that so many rows don't exceed.
    """
    rows = events.select(
        by, F.unix_micros("event_time").alias("event"), F.unix_micros("arrival_time").alias("arrival")
    )
    allowed = round(allowed_seconds * SECOND)
    delays = newest_before(rows).groupBy(by, (F.col("arrival") - F.col("event")).alias("delay")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event") < F.col("newest") - allowed).alias("dropped"),
    )
    delays = written(delays, "delays")
    sums = delays.groupBy(by).agg(
        F.sum("n").alias("rows"), F.max("delay").alias("longest"), F.sum("dropped").alias("dropped_rows")
    )
    points = order_statistics(delays, "delay", "n", [by], {"median": "0.5", "p99": "0.99"})
    same = sums[by].eqNullSafe(points[by])
    return sums.join(points, same).select(
        sums[by],
        "rows",
        (F.col("median") / SECOND).alias("median_delay_s"),
        (F.col("p99") / SECOND).alias("p99_delay_s"),
        (F.col("longest") / SECOND).alias("max_delay_s"),
        "dropped_rows",
    )
