"""Structured Streaming jobs over a folder of arriving Parquet files.

Sources read a folder with a declared schema, so no file is opened to infer
it and a malformed file cannot change the schema mid-stream. Row-wise jobs
append to a Parquet sink: the sink's commit log and the checkpoint make each
file's rows land exactly once, across stops and restarts.

Running counts use Spark's state store (``groupBy().count()`` in update mode),
kept in RocksDB so that its size is not bound by executor memory.
Each micro-batch's changed counts are written to a folder named by its batch
id, replacing that folder if the batch is replayed after a failure. Every so
many batches all counts are written together, and readers start from there.
"""

from __future__ import annotations

import re
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    max_files_per_trigger: int = 1000,
    glob: str | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``.

    Each micro-batch takes at most ``max_files_per_trigger`` new files, which
    bounds the work of one batch when a backlog has built up. ``glob`` limits
    the files to those whose name matches it, for a folder that also holds
    other tables.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def _finish(query: StreamingQuery, until_stopped: bool) -> StreamingQuery:
    if until_stopped:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name} failed: {exc}")
    return query


def append_to_parquet(
    stream: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every row of ``stream`` to a Parquet folder, exactly once.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it runs on the default trigger until everything present is
    processed, then is stopped. Either way a later run with the same
    checkpoint resumes after the last committed file.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _finish(writer.start(), until_stopped=not available_now)


def start_append(
    stream: DataFrame, output_dir: str | None, checkpoint_dir: str, name: str | None = None, sink: str = "parquet"
) -> StreamingQuery:
    """Start appending ``stream`` on the default trigger; runs until stopped.

    ``sink="parquet"`` appends to ``output_dir`` exactly once; ``sink="console"``
    prints each micro-batch on the driver, for watching a small stream.
    """
    writer = stream.writeStream.format(sink).outputMode("append").option("checkpointLocation", checkpoint_dir)
    if sink == "parquet":
        writer = writer.option("path", output_dir)
    elif sink == "console":
        writer = writer.option("truncate", "false")
    else:
        raise ValueError("sink must be 'parquet' or 'console'")
    if name:
        writer = writer.queryName(name)
    return writer.start()


def stop_after(query: StreamingQuery, batches: int, poll_seconds: float = 0.2) -> StreamingQuery:
    """Let a started query process at least ``batches`` micro-batches, or all there is, then stop it.

    A micro-batch that the stop interrupts is processed by the next query on the same checkpoint.
    """
    first = None
    while query.isActive:
        last = query.lastProgress
        if last is not None and last["numInputRows"] > 0:
            first = last["batchId"] if first is None else first
            if last["batchId"] - first + 1 >= batches:
                break
        if query.status["message"] == "Waiting for data to arrive":
            break
        time.sleep(poll_seconds)
    query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name} failed: {exc}")
    return query


def running_counts(
    stream: DataFrame,
    keys: list[str],
    output_dir: str,
    checkpoint_dir: str,
    name: str | None = None,
    available_now: bool = True,
    batches_per_total: int = 50,
) -> StreamingQuery:
    """Keep a running row count per key in the state store.

    Changed counts of micro-batch ``b`` go to ``output_dir/changes/batch_id=b``,
    and after every ``batches_per_total`` batches the counts of all keys to
    ``output_dir/totals/batch_id=b``; read the latest with :func:`latest_counts`.
    """
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/changes/batch_id={batch_id}")
        if (batch_id + 1) % batches_per_total == 0:
            # A replayed batch starts from the totals before its own, which it then replaces.
            totals = latest_counts(batch.sparkSession, output_dir, keys, batch.schema, before=batch_id)
            totals.write.mode("overwrite").parquet(f"{output_dir}/totals/batch_id={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    # A query takes its state store from the session when it starts, or from its checkpoint if it has one.
    conf = stream.sparkSession.conf
    usual = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()
    finally:
        conf.set(STATE_STORE, usual)
    return _finish(query, until_stopped=not available_now)


def transform_in_batches(
    stream: DataFrame,
    transform,
    output_dir: str,
    checkpoint_dir: str,
    name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply a batch-only ``transform`` to each micro-batch and append its rows.

    For models whose ``transform`` does not accept a streaming DataFrame (a
    one-versus-rest model, for one). Micro-batch ``b`` is written to
    ``output_dir/batch_id=b``, replacing that folder if the batch is replayed,
    so each row lands once; read the rows with :func:`read_batches`.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _finish(writer.start(), until_stopped=not available_now)


def read_batches(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Rows written by :func:`transform_in_batches`, without the batch id."""
    columns = [f.strip().split()[0] for f in schema.split(",")]
    try:
        return spark.read.parquet(output_dir).select(*columns)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _numbered_batches(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """The rows below ``folder`` with their ``batch_id``; none if nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0))


def latest_counts(
    spark: SparkSession, output_dir: str, keys: list[str], schema: str | StructType, before: int | None = None
) -> DataFrame:
    """The latest running count per key written by :func:`running_counts`.

    Reads the newest totals (with ``before``, the newest of an earlier batch)
    and the changes since; older folders are listed but not opened.
    """
    totals = _numbered_batches(spark, f"{output_dir}/totals", schema)
    written = {int(n) for file in totals.inputFiles() for n in re.findall(r"/batch_id=(\d+)/", file)}
    newest = max((n for n in written if before is None or n < before), default=-1)
    changes = _numbered_batches(spark, f"{output_dir}/changes", schema).where(F.col("batch_id") > newest)
    rows = changes.unionByName(totals.where(F.col("batch_id") == newest))
    return rows.groupBy(*keys).agg(F.max_by("count", "batch_id").alias("count"))


def read_sink(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Rows committed to a Parquet sink, or none if nothing was committed."""
    try:
        return spark.read.schema(schema).parquet(output_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
