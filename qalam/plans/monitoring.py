"""Watching submitted abstracts: how late they arrive, how they drift from the corpus, how the detector does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.functions.lexicon import WHITESPACE_CLASS
from qalam.operators.lateness import lateness_report
from qalam.plans import comparison
from qalam.plans import corpus as cp
from qalam.plans import detection as dt
from qalam.plans.workspace import Workspace
from qalam.session import written
from qalam.sources import tables

ALLOWED_LATENESS_S = 3600.0


def utc_day(time: str):
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def incoming_lateness_report(spark: SparkSession, data_dir: str, allowed_seconds: float = ALLOWED_LATENESS_S) -> DataFrame:
    """Per channel, how late submissions arrive and how many a stream would drop at the allowed lateness."""
    return lateness_report(tables.read_table(spark, data_dir, "incoming_abstracts"), "channel", allowed_seconds)


def drift(scored: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per ``week``: submissions, words, words missing from ``vocabulary`` and the detector's accuracy.

    Words are counted per week before they are looked up, so the lookup grows
    with the vocabulary of a week and not with its texts. ``scored`` is read twice.
    """
    known = vocabulary.select("word").distinct().withColumn("known", F.lit(True))
    words = scored.select("week", F.explode(tx.cleaned_words("cleaned_text")).alias("word"))
    counts = words.groupBy("week", "word").agg(F.count(F.lit(1)).alias("n")).join(known, "word", "left")
    per_week = counts.groupBy("week").agg(
        F.sum("n").alias("words"), F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("unseen_words")
    )
    right = F.count_if(F.col("prediction") == F.col("label"))
    weeks = scored.groupBy("week").agg(
        F.count(F.lit(1)).alias("submissions"), (right / F.count(F.lit(1))).alias("accuracy")
    )
    filled = weeks.join(per_week, "week", "left").na.fill(0, ["words", "unseen_words"])
    return filled.select("week", "submissions", "words", "unseen_words", "accuracy")


def weekly_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of submission: accuracy of the saved detector, and words that the corpus lacks."""
    ws = Workspace.of(spark, data_dir)
    incoming = tables.read_table(spark, data_dir, "incoming_abstracts").select("event_id", "event_time", "label", "text")
    scored = dt.score_incoming(ws, incoming.dropDuplicates(["event_id"]))
    week = F.trunc(utc_day("event_time"), "week").cast("date").alias("week")
    # The detector's own cleaning stage has the words already.
    scored = written(scored.select(week, "label", "prediction", "cleaned_text"), "scored-submissions")
    return drift(scored, spark.read.parquet(comparison.label_vocabulary_path(ws)))


def detector_by_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the saved detector on validation texts per journal; codes differing in case or outer blanks are one."""
    ws = Workspace.of(spark, data_dir)
    outer = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"
    code = F.lower(F.regexp_replace("journal_code", outer, ""))
    journals = spark.read.parquet(cp.cleaned_corpus_path(ws)).select(
        "record_id", F.when(code != "", code).alias("journal")
    ).dropDuplicates(["record_id"])
    texts = dt.detector_predictions(ws, "forest").dropDuplicates(["record_id", "label"])
    return texts.join(journals, "record_id", "left").groupBy("journal").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("prediction") == F.col("label")) / F.count(F.lit(1))).alias("accuracy"),
    )
