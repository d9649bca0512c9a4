"""Human-versus-machine detection and other raw-text classifiers.

Documents are labelled texts (one human and one machine row per record) with
non-empty cleaned text. Both texts of a record share the record's hash split,
so a paper never has one text in train and the other in validation. Each
detector is one saved ``PipelineModel`` from raw text to a decoded label:
cleaning, terms, hashed counts, IDF fitted on train only, optionally the six
stylometric features, the classifier and the decoder. The saved forest
detector scores incoming abstracts in batch and in the detection stream.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.functions.stylometry import FEATURE_COLUMNS
from qalam.operators import metrics as me
from qalam.operators import models as mo
from qalam.operators import tuning as tu
from qalam.operators.features import tfidf_pipeline
from qalam.plans import corpus as cp
from qalam.plans import modeling as md
from qalam.plans.workspace import Workspace
from qalam.sources import tables

DETECTORS = {
    "logistic": ("logistic", False),
    "forest": ("forest", False),
    "svm": ("svm", False),
    "forest_stylometry": ("forest", True),
}


def detection_docs(ws: Workspace, split: str, labels=None, prepared: bool = False) -> DataFrame:
    """Labelled texts of ``split`` with non-empty cleaned text.

    With ``prepared`` the stored cleaned text and stylometric features come
    along, for training; otherwise only the raw text, for scoring.
    """
    docs = ws.spark.read.parquet(cp.labelled_features_path(ws)).where(
        (F.col("cleaned_text") != "") & (F.col("split") == split)
    )
    if labels is not None:
        docs = docs.where(F.col("label").isin(list(labels)))
    extra = ["cleaned_text", *FEATURE_COLUMNS] if prepared else []
    return docs.select("record_id", "method", "label", "text", *extra)


def detector_tfidf(ws: Workspace) -> tuple[PipelineModel, DataFrame]:
    """The detectors' common TF-IDF, and the training rows it has transformed."""
    docs = detection_docs(ws, "train", prepared=True)

    def fit(path: str) -> None:
        tfidf_pipeline("cleaned_text").fit(docs).write().save(path)

    featurizer = PipelineModel.load(ws.stage("models/detector_tfidf", fit))

    def transform(path: str) -> None:
        rows = featurizer.transform(docs).select("label", "tfidf_features", *FEATURE_COLUMNS)
        rows.write.parquet(path, compression=cp.COMPRESSION)

    return featurizer, ws.spark.read.parquet(ws.stage("detector_vectors", transform))


def detector_path(ws: Workspace, name: str) -> str:
    kind, with_stylometry = DETECTORS[name]

    def build(path: str) -> None:
        featurizer, rows = detector_tfidf(ws)
        model = mo.fit_on_tfidf(rows, featurizer, "text", "label", kind, cp.stop_words(ws), with_stylometry)
        model.write().overwrite().save(path)

    return ws.stage(f"models/detect_{name}", build)


def detector_predictions(ws: Workspace, name: str) -> DataFrame:
    """Validation texts (repeats included) scored by the saved detector, once per run.

    Their cleaned form is stored already, so the detector's first stages are left out.
    """

    def build(path: str) -> None:
        model = mo.after_cleaning(PipelineModel.load(detector_path(ws, name)))
        scored = model.transform(detection_docs(ws, "val", prepared=True))
        scored.select("record_id", "label", F.col(mo.PREDICTED).alias("prediction")).write.mode(
            "overwrite"
        ).parquet(path)

    return ws.spark.read.parquet(ws.stage(f"predictions/detect_{name}/val", build))


def _detect(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    pred = detector_predictions(ws, name).dropDuplicates(["record_id", "label"])
    row = me.evaluation_metrics(pred, "label", "prediction").first()
    print(f"Detector {name} on validation: accuracy {row.accuracy:.4f}, weighted F1 {row.weighted_f1:.4f}")
    return pred


def detect_human_ai_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression telling human from machine abstracts; validation predictions."""
    return _detect(spark, data_dir, "logistic")


def detect_human_ai_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest telling human from machine abstracts; validation predictions."""
    return _detect(spark, data_dir, "forest")


def detect_human_ai_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVMs telling human from machine abstracts; validation predictions."""
    return _detect(spark, data_dir, "svm")


def detect_with_stylometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on TF-IDF plus stylometric features; validation predictions."""
    return _detect(spark, data_dir, "forest_stylometry")


def compare_human_ai_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows, accuracy and weighted F1 of the four detectors."""
    ws = Workspace.of(spark, data_dir)
    out = None
    for name in DETECTORS:
        m = me.evaluation_metrics(detector_predictions(ws, name), "label", "prediction")
        part = m.select(F.lit(name).alias("model"), F.col("pairs").alias("rows"), "accuracy", "weighted_f1")
        out = part if out is None else out.unionByName(part)
    return out


TUNED_PENALTIES = (0.0, 0.01, 0.1)


def cross_validate_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the logistic detector per L2 penalty and fold, all texts of a paper in one fold.

    The penalty that does best on average is then fitted on all documents and saved.
    """
    ws = Workspace.of(spark, data_dir)
    docs = spark.read.parquet(cp.labelled_features_path(ws)).where(F.col("cleaned_text") != "")

    def evaluate(path: str) -> None:
        results = tu.cross_validate(docs, "cleaned_text", "label", "paper_id", TUNED_PENALTIES)
        results.write.parquet(path)

    results = spark.read.parquet(ws.stage("reports/detector_folds", evaluate))
    penalty = tu.best_penalty(results)

    def fit(path: str) -> None:
        featurizer = tfidf_pipeline("cleaned_text").fit(docs)
        rows = featurizer.transform(docs)
        stop = cp.stop_words(ws)
        mo.fit_on_tfidf(rows, featurizer, "text", "label", "logistic", stop, penalty=penalty).write().save(path)

    if penalty is not None:
        print(f"Detector with penalty {penalty} fitted on all texts and saved at {ws.stage('models/detect_tuned', fit)}")
    return results


def calibrate_detector_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the logistic detector catches once at most 1 in 100 human validation texts is flagged.

    The threshold is taken from validation texts alone and saved with the
    detector; the test texts show what it does on texts it has never seen.
    """
    ws = Workspace.of(spark, data_dir)
    keys = ["split", "record_id", "label"]

    def score(path: str) -> None:
        model = PipelineModel.load(detector_path(ws, "logistic"))
        parts = [detection_docs(ws, s).withColumn("split", F.lit(s)) for s in ("val", "test")]
        tu.score_of(model, parts[0].unionByName(parts[1]), "ai").select(*keys, "score").dropDuplicates(keys).write.parquet(path)

    scores = spark.read.parquet(ws.stage("predictions/detect_logistic/scores", score))
    human = scores.where("split = 'val' AND label = 'human'")

    def calibrate(path: str) -> None:
        threshold = tu.false_alarm_threshold(human, "score")
        tu.save_calibrated(spark, PipelineModel.load(detector_path(ws, "logistic")), "ai", threshold, path)

    threshold = tu.saved_threshold(spark, ws.stage("models/detect_calibrated", calibrate))
    flagged = F.coalesce(F.col("score") > F.lit(threshold), F.lit(False))
    is_human = F.col("label") == "human"
    counts = scores.groupBy("split").agg(
        F.count_if(is_human).alias("human_rows"), F.count_if(is_human & flagged).alias("false_alarms"),
        F.count_if(~is_human).alias("ai_rows"), F.count_if(~is_human & flagged).alias("caught"),
    )
    both = spark.createDataFrame([("val", threshold), ("test", threshold)], "split string, threshold double")
    return both.join(counts, "split", "left").na.fill(0, ["human_rows", "false_alarms", "ai_rows", "caught"])


def score_incoming(ws: Workspace, incoming: DataFrame) -> DataFrame:
    """Incoming abstracts scored by the saved forest detector; NULL text is an empty document."""
    model = PipelineModel.load(detector_path(ws, "forest"))
    return model.transform(incoming).withColumn("prediction", F.col(mo.PREDICTED))


def batch_score_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted abstract scored by the saved detector, once per event.

    The model is kept, the scores are not: each call covers what has arrived by then.
    """
    ws = Workspace.of(spark, data_dir)
    incoming = tables.read_table(spark, data_dir, "incoming_abstracts").select("event_id", "channel", "label", "text")
    scored = score_incoming(ws, incoming.dropDuplicates(["event_id"]))
    return scored.select("event_id", "channel", "label", "prediction")


def incoming_detection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved detector's accuracy on submitted abstracts per channel."""
    scored = batch_score_incoming(spark, data_dir)
    return scored.groupBy("channel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("label") == "ai", 1)).cast("bigint").alias("ai_rows"),
        F.count(F.when(F.col("prediction") == "ai", 1)).cast("bigint").alias("predicted_ai"),
        (F.count(F.when(F.col("prediction") == F.col("label"), 1)) / F.count(F.lit(1))).alias("accuracy"),
    )


def _scored_records(ws: Workspace, name: str, model_path: str, docs: DataFrame) -> DataFrame:
    """Each record of ``docs`` scored once by a saved method model, and written for the report and the result."""

    def build(path: str) -> None:
        scored = PipelineModel.load(model_path).transform(docs.dropDuplicates(["record_id"]))
        scored.select("record_id", "method", F.col(mo.PREDICTED).alias("prediction")).write.parquet(path)

    return ws.spark.read.parquet(ws.stage(f"predictions/{name}/val", build))


def method_from_generated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest telling the generation method from the machine text; validation predictions."""
    ws = Workspace.of(spark, data_dir)

    def build(path: str) -> None:
        train = detection_docs(ws, "train", labels=["ai"], prepared=True)
        model = mo.fit_text_classifier(train, "text", "method", "forest", cp.stop_words(ws), prepared=True)
        model.write().overwrite().save(path)

    model = ws.stage("models/method_from_ai_text", build)
    pred = _scored_records(ws, "method_from_ai_text", model, detection_docs(ws, "val", labels=["ai"]))
    md.report(pred, "Method from machine text on validation")
    return pred


def fit_text_classifier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One saved model from a raw original abstract to its method, scored on validation.

    Trained on the train split of the merged corpus; the saved folder holds
    every stage, so loading it is enough to score raw text.
    """
    ws = Workspace.of(spark, data_dir)

    def build(path: str) -> None:
        cleaned = spark.read.parquet(cp.cleaned_corpus_path(ws))
        train = md.sp.assign_split(cleaned).where("split = 'train'").select(
            "record_id", "method", "original_abstract", F.col("fully_cleaned_abstract").alias("cleaned_text")
        )
        model = mo.fit_text_classifier(
            train, "original_abstract", "method", "forest", cp.stop_words(ws), prepared=True
        )
        model.write().overwrite().save(path)

    path = ws.stage("models/raw_text_method_forest", build)
    print(f"Saved raw-text method model at {path}")
    cleaned = spark.read.parquet(cp.cleaned_corpus_path(ws))
    val = md.sp.assign_split(cleaned).where("split = 'val'").select("record_id", "method", "original_abstract")
    pred = _scored_records(ws, "raw_text_method_forest", path, val)
    md.report(pred, "Raw-text method forest on validation")
    return pred
