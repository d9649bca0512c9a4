"""How machine abstracts differ from human ones: features, words, reused passages, cut-off ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.functions.stylometry import FEATURE_COLUMNS
from qalam.operators import contrast
from qalam.operators.ordered import separation
from qalam.plans import corpus as cp
from qalam.plans import statistics
from qalam.plans.workspace import Workspace


def stylometry_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each stylometric feature alone tells machine from human abstracts, per method."""
    ws = Workspace.of(spark, data_dir)
    rows = spark.read.parquet(cp.labelled_features_path(ws)).where("has_words")
    return separation(rows, FEATURE_COLUMNS, "label", "human", "ai", by=["method"])


def machine_text_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words and three-word runs of each machine abstract, and those taken from the human one.

    The machine text is cleaned beside the stored human one and only the counts
    are deduplicated by record, so no text is shuffled.
    """
    ws = Workspace.of(spark, data_dir)
    records = spark.read.parquet(cp.cleaned_corpus_path(ws)).select(
        "record_id", "method", "fully_cleaned_abstract",
        tx.clean_and_stem("allam_generated_abstract", cp.stop_words(ws)).alias("machine"),
    )
    counts = contrast.text_reuse(records, "fully_cleaned_abstract", "machine", {"words": 1, "trigrams": 3})
    return counts.drop("fully_cleaned_abstract", "machine").dropDuplicates(["record_id"])


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned word with how strongly its frequency sets machine abstracts apart from human ones."""
    ws = Workspace.of(spark, data_dir)
    return contrast.log_likelihood(spark.read.parquet(label_vocabulary_path(ws)), "human", "ai")


def label_vocabulary_path(ws: Workspace) -> str:
    """Cleaned words of human and of machine texts with their counts, stored once per run."""
    return ws.stage(
        "word_counts_by_label", lambda path: statistics.word_frequency_by_label(ws.spark, ws.data_dir).write.parquet(path)
    )


def truncated_machine_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine abstracts that end within a word, per generation method."""
    return contrast.cut_off_texts(cp.labelled_rows(spark, data_dir).where(F.col("label") == "ai"), "method")
