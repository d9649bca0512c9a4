"""Statistics jobs over the cleaned corpus and the cleaned labelled texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalam.operators import stats as st
from qalam.operators.corpus import spread
from qalam.operators import wordcount as wc
from qalam.plans import corpus as cp
from qalam.plans.workspace import Workspace
from qalam.sources import csv as csvio
from qalam.sources import tables

CLEANED = "fully_cleaned_abstract"


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    return spark.read.parquet(cp.cleaned_corpus_path(ws)).select(CLEANED)


def _cleaned_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    return spark.read.parquet(cp.labelled_features_path(ws)).select("method", "label", "cleaned_text")


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every cleaned, stemmed word, punctuation included."""
    return st.word_frequency(_cleaned(spark, data_dir), CLEANED)


def bigram_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of adjacent cleaned word pairs within documents."""
    return st.ngram_frequency(_cleaned(spark, data_dir), CLEANED, 2)


def trigram_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of runs of three adjacent cleaned words within documents."""
    return st.ngram_frequency(_cleaned(spark, data_dir), CLEANED, 3)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most frequent cleaned words."""
    return st.top_k(word_frequency(spark, data_dir), "word", 15)


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most frequent bigrams of cleaned words."""
    return st.top_k(bigram_frequency(spark, data_dir), "bigram", 10)


def vocabulary_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cleaned tokens, distinct types and their ratio."""
    return st.vocabulary_richness(word_frequency(spark, data_dir))


def eda_top_words_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics job: top words shown and exported, bigrams and richness reported.

    The word counts are written once and every report reads that table, so the
    corpus is split and counted a single time.
    """
    ws = Workspace.of(spark, data_dir)

    def build_counts(path: str) -> None:
        word_frequency(spark, data_dir).write.mode("overwrite").parquet(path)

    counts = spark.read.parquet(ws.stage("word_counts", build_counts))
    top100 = st.top_k(counts, "word", 100)
    top100.show(15, truncate=False)
    top_bigrams(spark, data_dir).show(10, truncate=False)
    richness = st.vocabulary_richness(counts).first()
    print(f"Total tokens: {richness.total_tokens}")
    print(f"Total types: {richness.total_types}")
    print(f"Type-token ratio: {richness.type_token_ratio:.4f}")

    def export(path: str) -> None:
        csvio.write_single_csv(top100.select("word", "count"), path, mode="overwrite")

    ws.stage("top_words_csv", export)
    return top100


def word_frequency_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of cleaned words separately for human and machine texts."""
    return st.word_frequency(_cleaned_labelled(spark, data_dir), "cleaned_text", by=["label"])


def top_words_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent cleaned words of each label."""
    return st.top_k_per_group(word_frequency_by_label(spark, data_dir), "label", "word", 20)


def vocabulary_richness_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, types and type-token ratio per method and label."""
    counts = st.word_frequency(_cleaned_labelled(spark, data_dir), "cleaned_text", by=["method", "label"])
    return st.vocabulary_richness(counts, by=["method", "label"])


def vocabulary_overlap_human_ai(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned word types shared by human and machine texts, and used by one side only."""
    return st.vocabulary_overlap(word_frequency_by_label(spark, data_dir))


def stop_word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each stop word per label, per thousand tokens."""
    ws = Workspace.of(spark, data_dir)
    return st.stop_word_usage(cp.labelled_rows(spark, data_dir), cp.stop_words(ws))


def document_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters, words, tokens and kept tokens of every labelled text."""
    ws = Workspace.of(spark, data_dir)
    labelled = cp.labelled_rows(spark, data_dir).drop("paper_id")
    return st.document_token_stats(labelled, cp.stop_words(ws))


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct kept token of the original abstracts with its stem and count."""
    ws = Workspace.of(spark, data_dir)
    return st.stem_vocabulary(cp.merged_rows(spark, data_dir), "original_abstract", cp.stop_words(ws))


def word_pos_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw word of the original abstracts, tagged, with its count."""
    return st.word_pos_tags(cp.merged_rows(spark, data_dir), "original_abstract")


def word_count_mapreduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every whitespace-separated word of all human and machine texts."""
    merged = cp.merged_rows(spark, data_dir)
    return wc.raw_word_count(merged, ["original_abstract", "allam_generated_abstract"])


def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of valid counts per word over all mapper output lines."""
    return wc.merge_word_counts(spread(tables.read_table(spark, data_dir, "count_lines")))


