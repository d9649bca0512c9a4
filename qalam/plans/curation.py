"""Keeping the corpus: a leak-free training set, keywords, sources of machine texts, monthly additions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.operators import corpus as co
from qalam.operators.curation import curated_texts, labelled_candidates
from qalam.operators.keywords import keywords
from qalam.operators.tracing import trace_sources
from qalam.plans import corpus as cp
from qalam.plans.monitoring import utc_day
from qalam.plans.workspace import Workspace
from qalam.session import written
from qalam.sources.deliveries import DeliveredCorpus


def curated_path(ws: Workspace) -> str:
    """The curated texts in one folder per split; the texts set aside are stored beside them."""

    def build(path: str) -> None:
        candidates = written(labelled_candidates(cp.merged_rows(ws.spark, ws.data_dir)), "labelled-candidates")
        kept, set_aside = curated_texts(candidates)
        ws.stage("curated_set_aside", set_aside.write.parquet)
        kept.write.partitionBy("split").parquet(path)

    return ws.stage("curated", build)


def _curated(ws: Workspace) -> DataFrame:
    schema = "paper_id BIGINT, record_id BIGINT, label STRING, method STRING, text STRING, split STRING"
    return ws.spark.read.schema(schema).parquet(curated_path(ws))


def curated_detection_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts for the detector: each paper's human abstract once, its machine abstracts, all in one split."""
    return _curated(Workspace.of(spark, data_dir))


def paper_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best characterise each paper's human abstract against all others."""
    ws = Workspace.of(spark, data_dir)
    human = _curated(ws).where("label = 'human'")
    cleaned = human.select("paper_id", tx.clean_and_stem("text", cp.stop_words(ws)).alias("cleaned_text"))
    return keywords(written(cleaned, "cleaned-human-texts"), "paper_id", "cleaned_text")


def trace_machine_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine abstract, the paper whose human abstract it was reworded from; NULL if from none."""
    ws = Workspace.of(spark, data_dir)
    texts = spark.read.parquet(cp.labelled_features_path(ws)).where("has_words")
    machine = texts.where("label = 'ai'").select("record_id", "method", "cleaned_text").dropDuplicates(["record_id"])
    originals = texts.where("label = 'human'").select(F.col("paper_id").alias("source_paper_id"), "cleaned_text")
    found = trace_sources(machine, originals, "record_id", "source_paper_id")
    return machine.select("record_id", "method").join(found, "record_id", "left")


def corpus_by_month(ws: Workspace) -> DeliveredCorpus:
    """The cleaned corpus, to which each month's new records were added in turn."""

    def build(path: str) -> None:
        merged = cp.merged_rows(ws.spark, ws.data_dir)
        month = F.date_format(F.trunc(utc_day("generated_at"), "month"), "yyyy-MM-dd")
        schema = f"{cp.MERGED_SCHEMA}, month STRING"
        arrived = f"{path}/arrived"
        merged.withColumn("month", month).write.partitionBy("month").parquet(arrived)
        rows = ws.spark.read.schema(schema).parquet(arrived)
        store = DeliveredCorpus(ws.spark, f"{path}/store", "fully_cleaned_abstract")
        for (name,) in rows.select("month").distinct().orderBy("month").collect():
            batch = co.spread(rows.where(F.col("month") == name).drop("month"))
            store.add(name, batch, lambda new: cp.clean(new, cp.stop_words(ws)))

    return DeliveredCorpus(ws.spark, f"{ws.stage('corpus_by_month', build)}/store", "fully_cleaned_abstract")


def growth(store: DeliveredCorpus) -> DataFrame:
    """What each monthly batch of ``store`` brought: records, words, and words that no earlier month has."""
    rows, counts = store.rows(), store.batch_counts()
    if rows is None:
        schema = "month date, records bigint, words bigint, new_types bigint, types_so_far bigint"
        return store.spark.createDataFrame([], schema)
    words = counts.groupBy("batch").agg(F.sum("count").alias("words"))
    first = counts.groupBy("word").agg(F.min("batch").alias("batch"))
    new = first.groupBy("batch").agg(F.count(F.lit(1)).alias("new_types"))
    months = rows.groupBy("batch").agg(F.count(F.lit(1)).alias("records")).join(words, "batch", "left").join(new, "batch", "left")
    # One row per month reaches this window.
    so_far = F.sum("new_types").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return months.na.fill(0, ["words", "new_types"]).select(
        F.col("batch").cast("date").alias("month"), "records", "words", "new_types"
    ).withColumn("types_so_far", so_far)


def incremental_corpus_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each month's records to the stored corpus without cleaning earlier ones again; what each month brought."""
    return growth(corpus_by_month(Workspace.of(spark, data_dir)))
