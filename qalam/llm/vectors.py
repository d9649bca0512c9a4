"""Which embeddings can be computed with, and how they reach numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column, limit: float = float("inf")) -> Column:
    """True where ``vector`` has entries and each is a number smaller than ``limit`` in size."""
    good = F.forall(vector, lambda e: F.coalesce(~F.isnan(e) & (F.abs(e) < limit), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & good, F.lit(False))


def of_common_length(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has the most frequent length, the greater one if tied; others can't be compared with them."""
    lengths = df.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return df.where(F.size(vector) == (lengths.n if lengths else 0))


def matrix(column: pa.ChunkedArray | pa.Array, kind=np.float64) -> np.ndarray:
    """A batch's vectors, all of one length, as rows."""
    return np.asarray(column.flatten(), dtype=kind).reshape(len(column), -1)
