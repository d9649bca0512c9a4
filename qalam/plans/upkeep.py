"""Keeping the detector useful: retraining on submissions, reach across methods, reasons for its verdicts."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.operators import metrics as me
from qalam.operators import models as mo
from qalam.operators.explain import word_contributions
from qalam.operators.features import tfidf_pipeline
from qalam.operators.split import split_label
from qalam.plans import corpus as cp
from qalam.plans import detection as de
from qalam.plans.workspace import Workspace
from qalam.session import written
from qalam.sources import tables

RETRAINING_CUTOFF = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _submissions(ws: Workspace) -> DataFrame:
    incoming = tables.read_table(ws.spark, ws.data_dir, "incoming_abstracts")
    return incoming.select("event_id", "event_time", "label", "text").dropDuplicates(["event_id"])


def retrain_detector(spark: SparkSession, data_dir: str, cutoff: dt.datetime = RETRAINING_CUTOFF) -> DataFrame:
    """Compare the saved detector with one that has also learnt from submissions before ``cutoff``.

    Both are judged by the submissions from then on. The better one by weighted
    F1, or the saved one on a tie, is marked as in use (:func:`detector_in_use`).
    """
    ws = Workspace.of(spark, data_dir)
    name = f"{cutoff.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    submissions = _submissions(ws)
    corpus = de.detection_docs(ws, "train", prepared=True).select("label", "cleaned_text")

    def prepare(path: str) -> None:
        early = submissions.where(F.col("event_time") < F.lit(cutoff))
        early.select("label", tx.clean_and_stem("text", cp.stop_words(ws)).alias("cleaned_text")).write.parquet(path)

    learnt = spark.read.parquet(ws.stage(f"retraining/{name}", prepare)).where("cleaned_text <> ''")

    def fit(path: str) -> None:
        docs = corpus.unionByName(learnt)
        mo.fit_text_classifier(docs, "text", "label", "forest", cp.stop_words(ws), prepared=True).write().save(path)

    sizes = {"saved": corpus.count()}
    sizes["retrained"] = sizes["saved"] + learnt.count()
    paths = {"saved": de.detector_path(ws, "forest"), "retrained": ws.stage(f"models/detect_retrained_{name}", fit)}
    late = submissions.where(F.col("event_time") >= F.lit(cutoff))
    results = []
    for model, path in paths.items():
        told = PipelineModel.load(path).transform(late)
        row = me.evaluation_metrics(told, "label", mo.PREDICTED).first()
        scores = (row.accuracy, row.weighted_f1) if row.pairs else (None, None)
        results.append((model, sizes[model], row.pairs, *scores))
    better = (results[1][4] or 0.0) > (results[0][4] or 0.0)
    chosen = paths["retrained" if better else "saved"]
    ws.stage(
        f"models/in_use_{name}",
        lambda path: spark.createDataFrame([(chosen,)], "path string").coalesce(1).write.text(path),
    )
    return spark.createDataFrame(
        results, "model string, train_documents bigint, rows bigint, accuracy double, weighted_f1 double"
    )


def detector_in_use(spark: SparkSession, data_dir: str, cutoff: dt.datetime = RETRAINING_CUTOFF) -> PipelineModel:
    """The detector that :func:`retrain_detector` has chosen for ``cutoff``, which is trained now if it wasn't yet."""
    ws = Workspace.of(spark, data_dir)
    name = f"{cutoff.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S%f}"

    def missing(path: str) -> None:
        raise LookupError("no detector was chosen")

    try:
        path = ws.stage(f"models/in_use_{name}", missing)
    except LookupError:
        retrain_detector(spark, data_dir, cutoff)
        path = ws.stage(f"models/in_use_{name}", missing)
    return PipelineModel.load(spark.read.text(path).first()[0])


def cross_method_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """What detectors trained on one generation method catch of each method, no paper being on both sides."""
    ws = Workspace.of(spark, data_dir)
    docs = spark.read.parquet(cp.labelled_features_path(ws)).where("cleaned_text <> ''")
    docs = docs.select("record_id", "method", "label", "cleaned_text", split_label("paper_id").alias("part"))
    train = docs.where("part = 'train'")
    held_out = written(docs.where("part = 'val'").dropDuplicates(["record_id", "label"]), "held-out-texts")
    both_labels = train.groupBy("method").agg(F.count_distinct("label").alias("labels")).where("labels = 2")
    is_human, flagged = F.col("label") == "human", F.col(mo.PREDICTED) == "ai"
    reports = spark.createDataFrame(
        [], "trained_on string, tested_on string, human_rows bigint, false_alarms bigint, ai_rows bigint, caught bigint"
    )
    for (method,) in both_labels.select("method").orderBy("method").collect():

        def fit(path: str, method: str = method) -> None:
            own = train.where(F.col("method") == method)
            featurizer = tfidf_pipeline("cleaned_text").fit(own)
            model = mo.fit_vector_classifier(featurizer.transform(own), "tfidf_features", "label", "forest")
            PipelineModel(stages=[*featurizer.stages, *model.stages]).write().save(path)

        told = PipelineModel.load(ws.stage(f"models/detect_from_{method}", fit)).transform(held_out)
        report = told.groupBy(F.lit(method).alias("trained_on"), F.col("method").alias("tested_on")).agg(
            F.count_if(is_human).alias("human_rows"), F.count_if(is_human & flagged).alias("false_alarms"),
            F.count_if(~is_human).alias("ai_rows"), F.count_if(~is_human & flagged).alias("caught"),
        )
        reports = reports.unionByName(report)
    return reports


def explain_submission_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each submission with what they add to the logistic detector's log-odds of machine authorship."""
    ws = Workspace.of(spark, data_dir)
    model = PipelineModel.load(de.detector_path(ws, "logistic"))
    return word_contributions(model, _submissions(ws), "event_id", "ai", "human")
