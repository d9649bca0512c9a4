"""Corpus jobs: merge the subsets, round-trip them through CSV, clean, featurise.

Stage order, each written under the run folder:

1. ``merged_csv``: the three subsets tagged with their method, as a CSV folder.
2. ``cleaned_corpus``: the CSV read back, plus ``normalized_abstract`` and
   ``fully_cleaned_abstract``, as Parquet.
3. ``features``: the cleaned corpus plus six stylometric features, as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.functions.stylometry import FEATURE_COLUMNS, stylometric_features
from qalam.operators import corpus as co
from qalam.operators import split as sp
from qalam.plans.workspace import Workspace
from qalam.sources import csv as csvio
from qalam.sources import tables

MERGED_SCHEMA = tables.SUBSET_SCHEMA + ", method STRING"
MERGED_COLUMNS = [f.split()[0] for f in MERGED_SCHEMA.split(", ")]
# Each stage stores the texts again, and they take far less room so than with Parquet's usual compression.
COMPRESSION = "zstd"


def stop_words(ws: Workspace) -> list[str]:
    return ws.value("stop_words", lambda: tables.load_stop_words(ws.spark, ws.data_dir))


def merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged corpus straight from the subsets, in the merged column order."""
    merged = co.merge_subsets(tables.read_subsets(spark, data_dir))
    return co.spread(merged.select(*MERGED_COLUMNS))


def merged_csv_path(ws: Workspace) -> str:
    def build(path: str) -> None:
        csvio.write_csv(merged_rows(ws.spark, ws.data_dir), path, mode="overwrite", compression="gzip")

    return ws.stage("merged_csv", build)


def read_merged(ws: Workspace, infer: bool = False) -> DataFrame:
    """The merged corpus read back from its CSV folder."""
    path = merged_csv_path(ws)
    return csvio.read_csv(ws.spark, path, schema=None if infer else MERGED_SCHEMA)


def clean(df: DataFrame, stop: list[str]) -> DataFrame:
    """Add the diacritic-free and the fully cleaned text of the detected text column."""
    text = co.detect_text_column(df.columns)
    return df.withColumns(
        {
            "normalized_abstract": tx.strip_diacritics(f"`{text}`"),
            "fully_cleaned_abstract": tx.clean_and_stem(f"`{text}`", stop),
        }
    )


def cleaned_corpus_path(ws: Workspace) -> str:
    def build(path: str) -> None:
        clean(read_merged(ws), stop_words(ws)).write.mode("overwrite").parquet(path, compression=COMPRESSION)

    return ws.stage("cleaned_corpus", build)


def features_path(ws: Workspace) -> str:
    def build(path: str) -> None:
        cleaned = ws.spark.read.parquet(cleaned_corpus_path(ws))
        text = co.detect_text_column(cleaned.columns, skip_derived=True)
        stylometric_features(cleaned, text).write.mode("overwrite").parquet(path, compression=COMPRESSION)

    return ws.stage("features", build)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merged record as a human row and a machine row."""
    return co.stack_human_ai(merged_rows(spark, data_dir))


def labelled_features_path(ws: Workspace) -> str:
    """Labelled rows with cleaned text, six stylometric features and split.

    The human rows reuse the cleaned text and features that the features
    stage already computed for ``original_abstract``; only the machine texts
    are cleaned and featurised here, so no text is processed twice. (The
    CSV round trip may have turned an empty text into NULL; both clean to ''
    and have all-zero features.)
    """

    def build(path: str) -> None:
        feats = ws.spark.read.parquet(features_path(ws))
        keep = ["record_id", "paper_id", "method"]
        human = feats.select(
            *keep, F.lit("human").alias("label"), F.col("original_abstract").alias("text"),
            F.col("fully_cleaned_abstract").alias("cleaned_text"), *FEATURE_COLUMNS,
        )
        machine = feats.select(
            *keep, F.lit("ai").alias("label"), F.col("allam_generated_abstract").alias("text")
        ).withColumn("cleaned_text", tx.clean_and_stem("text", stop_words(ws)))
        machine = stylometric_features(machine, "text")
        labelled = human.unionByName(machine).withColumns(
            {"has_words": tx.has_non_whitespace("text"), "split": sp.split_label("record_id")}
        )
        labelled.write.mode("overwrite").parquet(path, compression=COMPRESSION)

    return ws.stage("labelled_features", build)


# Queries over the corpus.


def merge_generation_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged corpus of the three subsets; also written as a CSV folder."""
    ws = Workspace.of(spark, data_dir)
    merged_csv_path(ws)
    return merged_rows(spark, data_dir)


def load_merged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged corpus read back from CSV with inferred column types."""
    ws = Workspace.of(spark, data_dir)
    # Inference sees small ids as int and an empty column as string; the merged corpus has fixed types.
    wanted = {x.split()[0]: x.split()[1] for x in MERGED_SCHEMA.split(", ")}
    return read_merged(ws, infer=True).select(*[F.col(c).cast(wanted[c]).alias(c) for c in MERGED_COLUMNS])


def preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three merged rows with the smallest record_id, strings cut to 40 characters."""
    merged = merged_rows(spark, data_dir)
    merged.printSchema()
    sample = co.preview(merged, "record_id", n=3, width=40)
    return sample.orderBy("record_id")


def human_ai_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label after stacking the merged corpus read back from CSV."""
    ws = Workspace.of(spark, data_dir)
    merged = read_merged(ws, infer=True)
    merged.printSchema()
    co.preview(merged, "record_id").show(truncate=False)
    return co.label_counts(co.stack_human_ai(merged))


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned corpus table: merged rows plus normalized and cleaned text."""
    ws = Workspace.of(spark, data_dir)
    return spark.read.parquet(cleaned_corpus_path(ws))


def stylometric_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six stylometric features of each record's original text."""
    ws = Workspace.of(spark, data_dir)
    feats = spark.read.parquet(features_path(ws))
    return feats.select(
        "record_id", "method", "f2_letters_chars_ratio", "f23_avg_syllables", "f44_proper_nouns",
        "f65_accusatives", "f86_lexical_density", "f107_formality_score",
    )


def detect_text_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text column chosen for the merged, cleaned and labelled schemas."""
    merged = merged_rows(spark, data_dir)
    cleaned = clean(merged, [])
    labelled = co.stack_human_ai(merged)
    rows = [
        (source, skip, co.detect_text_column(df.columns, skip))
        for source, df in (("merged", merged), ("cleaned", cleaned), ("labelled", labelled))
        for skip in (False, True)
    ]
    return spark.createDataFrame(rows, "source string, skip_derived boolean, column_name string")


def stack_human_ai(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merged record as a human row and a machine row."""
    return labelled_rows(spark, data_dir)


def label_distribution_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows and rows with usable text per method and label."""
    return co.label_distribution(labelled_rows(spark, data_dir))


def cleaned_labelled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, stop-word-free, stemmed text of every human and machine text."""
    ws = Workspace.of(spark, data_dir)
    return spark.read.parquet(labelled_features_path(ws)).select("record_id", "method", "label", "cleaned_text")


def stylometry_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six stylometric features of every human and machine text."""
    ws = Workspace.of(spark, data_dir)
    return spark.read.parquet(labelled_features_path(ws)).select(
        "record_id", "method", "label", "f2_letters_chars_ratio", "f23_avg_syllables",
        "f44_proper_nouns", "f65_accusatives", "f86_lexical_density", "f107_formality_score",
    )


def stylometry_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each stylometric feature per method and label, over texts with words."""
    ws = Workspace.of(spark, data_dir)
    feats = spark.read.parquet(labelled_features_path(ws)).where("has_words")
    names = {"mean_f2": "f2_letters_chars_ratio", "mean_f23": "f23_avg_syllables", "mean_f44": "f44_proper_nouns",
             "mean_f65": "f65_accusatives", "mean_f86": "f86_lexical_density", "mean_f107": "f107_formality_score"}
    return feats.groupBy("method", "label").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(F.col(c).cast("double")).alias(alias) for alias, c in names.items()],
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subset: rows, distinct records, records delivered more than once, extra copies."""
    return co.delivery_counts(merged_rows(spark, data_dir), "record_id", by=["method"])


def paper_subset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers per set of subsets they appear in, with those whose original abstracts differ."""
    return co.subset_coverage(merged_rows(spark, data_dir))
