"""Whitening: embeddings in coordinates that don't correlate and vary alike.

Entries are taken as whole numbers, so counts and sums are exact whatever the
order of the rows. Repeated vectors count once in the statistics. Each task
reduces its centred rows to one triangular matrix by QR, block by block; these
are merged until one is left, whose singular vectors are the directions of
greatest variance. The rows are never multiplied with themselves, which would
halve the number of correct digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm.bidiagonal import right_singular
from qalam.llm.frames import stored
from qalam.llm.vectors import finite, matrix, of_common_length
from qalam.sources.tables import read_table

COMPONENTS = 16
STEPS = 64  # whole numbers per unit
OFFSET = 1_000_000
# Entries beyond this are no embeddings; as whole numbers their sums could overflow.
LARGEST = 2.0**32
# Directions with less than this share of the greatest variance are rounding errors.
LEAST_VARIANCE = 1e-13
MERGED_AT_ONCE = 32
# Half of the 64-bit range, which leaves room for the rounding of the estimate.
SAFE_SUM = 2.0**62


def _triangles(read):
    """One triangular matrix for all rows of a task; ``read`` turns a batch into rows of numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = None
        for batch in batches:
            if batch.num_rows:
                rows = read(batch)
                triangle = np.linalg.qr(rows if triangle is None else np.vstack([triangle, rows])).R
        if triangle is not None:
            yield pa.record_batch([pa.array(list(triangle))], names=["row"])

    return run


def _triangle(fit: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred rows of ``fit``; its size depends on the vectors' length only."""
    centred = lambda batch: (count * matrix(batch["x"], np.int64) - sums) / count
    rows = fit.select("x").mapInArrow(_triangles(centred), "row array<double>")
    merged = lambda batch: matrix(batch["row"])
    for parts in (MERGED_AT_ONCE, 1):
        rows = rows.repartition(parts).mapInArrow(_triangles(merged), "row array<double>")
    found = np.array([r.row for r in rows.collect()]).reshape(-1, len(sums))
    return np.vstack([found, np.zeros((len(sums) - len(found), len(sums)))])


def _products(count: int, sums: np.ndarray, weights: np.ndarray):
    """Sums of the whitened rows of a task and of their products, one row per entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((weights.shape[1] + 1, weights.shape[1]))
        for batch in batches:
            z = (count * matrix(batch["x"], np.int64) - sums) / count @ weights
            total[:-1] += z.T @ z
            total[-1] += z.sum(0)
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "part"])

    return run


def _identity_error(fit: DataFrame, count: int, sums: np.ndarray, weights: np.ndarray) -> float:
    """How far the whitened vectors' covariance is from the identity, in its worst entry."""
    width = weights.shape[1]
    parts = fit.select("x").mapInArrow(_products(count, sums, weights), "place long, part double")
    total = np.zeros((width + 1) * width)
    for r in parts.groupBy("place").agg(F.sum("part").alias("all")).collect():
        total[r.place] = r["all"]
    total = total.reshape(-1, width) / count
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(width)).max())


def _whitened(count: int, sums: np.ndarray, weights: np.ndarray, explained: np.ndarray, error: float):
    width = weights.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = count * matrix(batch["x"], np.int64) - sums
            fits = (apart.astype(float) ** 2).sum(1) < SAFE_SUM
            deviation = pa.array((apart**2).sum(1), mask=~fits)
            n = batch.num_rows
            each = np.repeat(np.arange(n), width)
            yield pa.record_batch(
                [
                    batch["id"].take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), n)),
                    pa.array(np.full(n * width, count)),
                    deviation.take(pa.array(each)),
                    pa.array((apart / count @ weights).ravel()),
                    pa.array(np.tile(explained, n)),
                    pa.array(np.full(n * width, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return run


def whiten(df: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, the components with the greatest variance first.

    ``whitened`` is the coordinate, ``explained`` the component's share of the
    variance, ``n`` the number of distinct vectors, ``deviation`` the exact
    squared distance of ``n`` times the vector from the sum of all (null where
    64 bits can't hold it), and ``identity_error`` how far the covariance of the
    coordinates is from the identity. Null vectors, those with null, non-finite
    or huge entries, and those whose length isn't the usual one take no part.
    Components without variance can't be whitened and are left out, so a table
    with fewer than two distinct vectors gives an empty result. Repeated
    rows each get their own; other columns are ignored.
    """
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    whole = F.transform(vector, lambda e: F.floor(e.cast("double") * STEPS) + OFFSET)
    usable = df.select(F.col(id).cast("long").alias("id"), vector).where(finite(F.col(vector), LARGEST))
    rows = of_common_length(usable, vector).select("id", whole.alias("x"))
    fit = stored(rows.select("x").distinct(), "whitening")
    places = fit.select(F.posexplode("x").alias("place", "entry")).groupBy("place")
    counts = sorted(places.agg(F.sum("entry").alias("total"), F.count(F.lit(1)).alias("n")).collect())
    if not counts:
        return df.sparkSession.createDataFrame([], schema)
    count, sums = counts[0].n, np.array([c.total for c in counts])
    squares, directions = right_singular(_triangle(fit, count, sums), components)
    kept = squares[:components] > LEAST_VARIANCE * max(squares[0], 1e-300)
    if not kept.any():
        return df.sparkSession.createDataFrame([], schema)
    weights = directions[:, kept] / np.sqrt(squares[:components][kept] / count)
    explained = squares[:components][kept] / squares.sum()
    error = _identity_error(fit, count, sums, weights)
    return rows.mapInArrow(_whitened(count, sums, weights, explained, error), schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in their 16 whitened coordinates of greatest variance."""
    return whiten(read_table(spark, data_dir, "embeddings"))
