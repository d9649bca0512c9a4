"""Streaming jobs over arriving abstracts.

The abstracts land as Parquet files in a folder; these jobs read the
``incoming_abstracts`` files of a data folder as that stream. Every job writes
to a sink under the run folder with its own checkpoint, and returns what the
sink holds once the files present have been processed. Running the job again
in the same run resumes from the checkpoint and adds only files not yet seen.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from qalam.functions import text as tx
from qalam.functions.stylometry import stylometric_features
from qalam.operators import features as fe
from qalam.operators import models as mo
from qalam.plans import corpus as cp
from qalam.plans import detection as dt
from qalam.plans import modeling as md
from qalam.plans.monitoring import utc_day
from qalam.plans.workspace import Workspace
from qalam.sources import tables
from qalam.streaming import jobs as js


def incoming_stream(spark: SparkSession, data_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """The incoming abstracts of ``data_dir`` read as a stream, with the columns of the batch table.

    The last letter stands in brackets to make the path a pattern: a stream then
    takes a table that is one file as well as one that is a folder of files.
    """
    path = tables.table_path(data_dir, "incoming_abstracts")
    schema = tables.read_table(spark, data_dir, "incoming_abstracts").schema
    return js.file_stream(spark, f"{path[:-1]}[{path[-1]}]", schema, files_per_batch)


def _paths(ws: Workspace, name: str) -> tuple[str, str]:
    return ws.path(f"streams/{name}/output"), ws.path(f"streams/{name}/checkpoint")


def _append(ws: Workspace, name: str, stream: DataFrame) -> DataFrame:
    out, ckpt = _paths(ws, name)
    schema = stream.schema
    js.append_to_parquet(stream, out, ckpt)
    return js.read_sink(ws.spark, out, schema)


def cleaned(stream: DataFrame, stop_words: list[str], column: str = "cleaned_text") -> DataFrame:
    """Add the cleaned, stop-word-free, stemmed text of each row's ``text``."""
    return stream.withColumn(column, tx.clean_and_stem("text", stop_words))


def score_methods(ws: Workspace, docs: DataFrame) -> DataFrame:
    """Rows with raw ``text`` scored by the corpus TF-IDF and the saved method forest."""
    featurizer = PipelineModel.load(md.corpus_featurizer_path(ws))
    forest = PipelineModel.load(md.model_path(ws, "forest"))
    featurized = featurizer.transform(cleaned(docs, cp.stop_words(ws), md.CLEANED))
    return forest.transform(featurized).withColumn("prediction", F.col(mo.PREDICTED))


def start_featurized_scoring(
    spark: SparkSession, folder: str, schema: StructType, model_path: str, output_dir: str, checkpoint_dir: str
):
    """Start scoring featurised rows landing in ``folder`` with a saved vector model.

    The query runs on the default trigger until stopped and appends the true
    method beside the predicted index to ``output_dir``. Returns the running
    query and the schema of its output.
    """
    stream = js.file_stream(spark, folder, schema)
    model = PipelineModel.load(model_path)
    scored = model.transform(stream).select("method", "prediction")
    return js.start_append(scored, output_dir, checkpoint_dir), scored.schema


# Queries.


def stream_ingest_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arriving abstract appended once to a Parquet table."""
    ws = Workspace.of(spark, data_dir)
    return _append(ws, "ingest", incoming_stream(spark, data_dir))


def stream_clean_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of each arriving abstract."""
    ws = Workspace.of(spark, data_dir)
    stream = cleaned(incoming_stream(spark, data_dir), cp.stop_words(ws)).select("event_id", "label", "cleaned_text")
    return _append(ws, "clean", stream)


def stream_stylometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six stylometric features of each arriving abstract."""
    ws = Workspace.of(spark, data_dir)
    stream = stylometric_features(incoming_stream(spark, data_dir).select("event_id", "label", "text"), "text")
    return _append(ws, "stylometry", stream.drop("text"))


def stream_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of cleaned words over all arriving abstracts."""
    ws = Workspace.of(spark, data_dir)
    words = cleaned(incoming_stream(spark, data_dir), cp.stop_words(ws)).select(
        F.explode(tx.cleaned_words("cleaned_text")).alias("word")
    )
    out, ckpt = _paths(ws, "word_counts")
    js.running_counts(words, ["word"], out, ckpt)
    return js.latest_counts(spark, out, ["word"], "word string, count bigint")


def stream_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts and corpus TF-IDF weights of each arriving abstract."""
    ws = Workspace.of(spark, data_dir)
    featurizer = PipelineModel.load(md.corpus_featurizer_path(ws))
    docs = cleaned(incoming_stream(spark, data_dir).select("event_id", "text"), cp.stop_words(ws), md.CLEANED)
    entries = fe.sparse_entries(featurizer.transform(docs), ["event_id"], "raw_counts", "tfidf_features")
    return _append(ws, "tfidf", entries.withColumn("bucket", F.col("bucket").cast("int")))


def stream_detect_human_ai(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved detector's prediction for each arriving abstract."""
    ws = Workspace.of(spark, data_dir)
    stream = incoming_stream(spark, data_dir).select("event_id", "event_time", "label", "text")
    scored = dt.score_incoming(ws, stream).select("event_id", "event_time", "label", "prediction")
    return _append(ws, "detect", scored)


def stream_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of arriving abstracts per true and predicted label."""
    ws = Workspace.of(spark, data_dir)
    stream = incoming_stream(spark, data_dir).select("event_id", "label", "text")
    scored = dt.score_incoming(ws, stream).select("label", "prediction")
    out, ckpt = _paths(ws, "prediction_counts")
    js.running_counts(scored, ["label", "prediction"], out, ckpt)
    return js.latest_counts(spark, out, ["label", "prediction"], "label string, prediction string, count bigint")


def stream_score_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved method forest's prediction for each arriving abstract."""
    ws = Workspace.of(spark, data_dir)
    stream = incoming_stream(spark, data_dir).select("event_id", "method", "text")
    scored = score_methods(ws, stream).select("event_id", "method", "prediction")
    return _append(ws, "score_methods", scored)


def daily_detections(scored: DataFrame, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Submissions and flagged ones per day and channel, over all that the stream has brought so far.

    A submission counts once, however often it is delivered, and on the UTC day
    it was submitted, however late it arrives. To tell redelivery from a new
    submission, the state store keeps every ``event_id``; no watermark drops
    late rows. ``scored`` is a stream with ``event_id``, ``event_time``,
    ``channel`` and ``prediction``; only these narrow columns are shuffled.
    """
    once = scored.select(
        "event_id", utc_day("event_time").alias("day"), "channel", "prediction"
    ).dropDuplicates(["event_id"])
    keys = ["day", "channel", "prediction"]
    js.running_counts(once, keys, output_dir, checkpoint_dir)
    schema = "day date, channel string, prediction string, count bigint"
    counts = js.latest_counts(scored.sparkSession, output_dir, keys, schema)
    flagged = F.when(F.col("prediction") == "ai", F.col("count")).otherwise(0)
    return counts.groupBy("day", "channel").agg(F.sum("count").alias("submissions"), F.sum(flagged).alias("predicted_ai"))


def stream_daily_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of submitted abstracts and of those the saved detector flags, per channel."""
    ws = Workspace.of(spark, data_dir)
    stream = incoming_stream(spark, data_dir).select("event_id", "event_time", "channel", "text")
    return daily_detections(dt.score_incoming(ws, stream), *_paths(ws, "daily_detections"))


def continue_detection(
    spark: SparkSession,
    data_dir: str,
    run_dir: str,
    arriving: str | None = None,
    batches: int | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Score arriving abstracts from where the last call with this ``run_dir`` has stopped.

    The first call trains the detector from the tables of ``data_dir``. It is
    kept below ``run_dir`` with results and checkpoint, so a later process needs
    no more than this folder to go on: it trains nothing and repeats no file.
    ``arriving`` is the folder where files land (the incoming abstracts of
    ``data_dir`` if not given). With ``batches`` the call ends after so many
    micro-batches, otherwise when all files present are scored. Returns all
    rows scored so far, by this call or earlier ones.
    """
    ws = Workspace(spark, data_dir, run_dir.rstrip("/"), lasting=True)
    if arriving is None:
        stream = incoming_stream(spark, data_dir, files_per_batch)
    else:
        stream = js.file_stream(spark, arriving, tables.INCOMING_SCHEMA, files_per_batch)
    scored = dt.score_incoming(ws, stream.select("event_id", "label", "text")).select("event_id", "label", "prediction")
    out, ckpt = _paths(ws, "detect")
    if batches is None:
        js.append_to_parquet(scored, out, ckpt)
    else:
        js.stop_after(js.start_append(scored, out, ckpt), batches)
    return js.read_sink(spark, out, scored.schema)
