"""A cleaned corpus that grows by deliveries, with its word counts.

Each delivery is written to folders of its own and becomes visible once its
line in the log is written, after its rows and counts. A writer that is lost
half-way thus leaves nothing behind that a reader would see. A batch
delivered again replaces its earlier delivery: readers take the latest one of
each batch. Earlier files stay for readers that have begun with them.
One writer at a time adds to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.operators.stats import word_frequency

LOG_SCHEMA = "number bigint, batch string, folder string"
COUNTS_SCHEMA = "word string, count bigint"


class DeliveredCorpus:
    """The store below ``root``, whose cleaned text is in column ``text``."""

    def __init__(self, spark: SparkSession, root: str, text: str):
        self.spark, self.root, self.text = spark, root.rstrip("/"), text

    def _log(self) -> list:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/log").orderBy("number").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def folders(self) -> dict[str, str]:
        """The folder of each batch's latest delivery."""
        return {line.batch: line.folder for line in self._log()}

    def add(self, batch: str, rows: DataFrame, clean: Callable[[DataFrame], DataFrame]) -> None:
        """Clean the rows of ``batch`` and store them with their word counts, in place of an earlier delivery."""
        log = self._log()
        number = log[-1].number + 1 if log else 0
        folder = f"{self.root}/delivery-{number}-{uuid.uuid4().hex[:8]}"
        clean(rows).write.parquet(f"{folder}/rows")
        stored = self.spark.read.parquet(f"{folder}/rows")
        word_frequency(stored, self.text).write.parquet(f"{folder}/counts")
        line = self.spark.createDataFrame([(number, batch, folder)], LOG_SCHEMA)
        line.coalesce(1).write.mode("append").json(f"{self.root}/log")

    def _read(self, part: str, schema: str | None = None) -> DataFrame | None:
        """All latest deliveries' ``part``, with their ``batch``; None for an empty store."""
        folders = self.folders()
        if not folders:
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        rows = reader.parquet(*[f"{folder}/{part}" for folder in folders.values()])
        names = self.spark.createDataFrame(
            [(folder.rsplit("/", 1)[1], batch) for batch, folder in folders.items()], "__folder string, batch string"
        )
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -3)
        return rows.withColumn("__folder", folder).join(F.broadcast(names), "__folder").drop("__folder")

    def rows(self) -> DataFrame | None:
        """The cleaned rows of all batches; None for an empty store."""
        return self._read("rows")

    def batch_counts(self) -> DataFrame:
        """Occurrences of each word per batch."""
        counts = self._read("counts", COUNTS_SCHEMA)
        return self.spark.createDataFrame([], COUNTS_SCHEMA + ", batch string") if counts is None else counts

    def word_counts(self) -> DataFrame:
        """Occurrences of each word in the whole store."""
        return self.batch_counts().groupBy("word").agg(F.sum("count").alias("count"))
