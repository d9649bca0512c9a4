"""Approximate vocabulary and feature statistics of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.operators import approx as ap
from qalam.operators.stats import cleaned_word_rows
from qalam.plans import corpus as cp
from qalam.plans.workspace import Workspace

QUANTILE_FEATURES = ("f23_avg_syllables", "f86_lexical_density", "f107_formality_score")


def _corpus_words(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    cleaned = spark.read.parquet(cp.cleaned_corpus_path(ws)).select("fully_cleaned_abstract")
    return cleaned_word_rows(cleaned, "fully_cleaned_abstract")


def approx_type_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct cleaned words of the corpus."""
    est = ap.approx_distinct(_corpus_words(spark, data_dir), "word")
    return est.select(F.col("approx_distinct").alias("approx_types"))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned words holding at least 1% of all tokens, with estimated counts."""
    return ap.heavy_hitters(_corpus_words(spark, data_dir), "word")


def approx_vocabulary_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tokens with estimated types and ratio, for the corpus and each label."""
    ws = Workspace.of(spark, data_dir)
    labelled = spark.read.parquet(cp.labelled_features_path(ws)).select("label", "cleaned_text")
    words = labelled.where(F.col("cleaned_text") != "").select(
        "label", F.explode(tx.cleaned_words("cleaned_text")).alias("word")
    )
    per_scope = words.rollup("label").agg(
        F.grouping("label").alias("is_total"),
        F.count(F.lit(1)).alias("total_tokens"),
        F.approx_count_distinct("word", ap.DISTINCT_RSD).cast("double").alias("approx_types"),
    )
    scoped = per_scope.select(
        F.when(F.col("is_total") == 1, F.lit("all")).otherwise(F.col("label")).alias("scope"),
        "total_tokens",
        "approx_types",
    )
    everything = spark.range(1).select(F.lit("all").alias("scope"))
    out = everything.join(scoped, "scope", "full").select(
        "scope",
        F.coalesce("total_tokens", F.lit(0)).cast("bigint").alias("total_tokens"),
        F.coalesce("approx_types", F.lit(0.0)).alias("approx_types"),
    )
    ratio = F.coalesce(F.try_divide(F.col("approx_types"), F.col("total_tokens")), F.lit(0.0))
    return out.withColumn("approx_ratio", ratio)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of three features per label."""
    ws = Workspace.of(spark, data_dir)
    feats = spark.read.parquet(cp.labelled_features_path(ws)).where("has_words")
    return ap.approx_quantiles(feats, "label", QUANTILE_FEATURES)
