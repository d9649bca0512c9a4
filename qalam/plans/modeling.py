"""TF-IDF, split and method-classifier jobs.

Stages, each written under the run folder:

* ``ml_table``: stylometric features of non-empty cleaned texts plus a
  5,000-bucket TF-IDF vector, with IDF fitted on the whole corpus; the fitted
  featurizer is saved beside it (``models/corpus_tfidf``). It is written once,
  partitioned by split, so each split is a folder that later reads prune to.
* ``models/<kind>``: a classifier from the TF-IDF vector to the method,
  fitted on the train split and saved with its decoder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.operators import features as fe
from qalam.operators import metrics as me
from qalam.operators import models as mo
from qalam.operators import split as sp
from qalam.operators.corpus import filter_nonempty
from qalam.plans import corpus as cp
from qalam.plans.workspace import Workspace

CLEANED = "fully_cleaned_abstract"
TARGET = "method"


def _documents(ws: Workspace) -> DataFrame:
    """Feature rows whose cleaned text is neither NULL nor ''."""
    return filter_nonempty(ws.spark.read.parquet(cp.features_path(ws)), CLEANED)


def corpus_featurizer_path(ws: Workspace) -> str:
    def build(path: str) -> None:
        fe.tfidf_pipeline(CLEANED).fit(_documents(ws)).write().overwrite().save(path)

    return ws.stage("models/corpus_tfidf", build)


def ml_table_path(ws: Workspace) -> str:
    def build(path: str) -> None:
        model = PipelineModel.load(corpus_featurizer_path(ws))
        table = sp.assign_split(model.transform(_documents(ws)).drop("terms", "raw_counts"))
        table.write.mode("overwrite").partitionBy("split").parquet(path, compression=cp.COMPRESSION)

    return ws.stage("ml_table", build)


def splits_path(ws: Workspace) -> str:
    """The train, validation and test tables: the ML table's folders."""
    return ml_table_path(ws)


def split_rows(ws: Workspace, name: str) -> DataFrame:
    return ws.spark.read.parquet(splits_path(ws)).where(F.col("split") == name)


def model_path(ws: Workspace, kind: str) -> str:
    def build(path: str) -> None:
        train = split_rows(ws, "train")
        model = mo.fit_vector_classifier(train, "tfidf_features", TARGET, kind)
        model.write().overwrite().save(path)
        ws.value(f"fitted/{kind}", lambda: model)

    return ws.stage(f"models/{kind}", build)


def predictions(ws: Workspace, kind: str, split: str = "val", model: PipelineModel | None = None) -> DataFrame:
    """All rows of ``split`` (repeats included) scored by the saved ``kind`` model.

    Scored once per run and written, so reports and metrics read the table.
    """

    def build(path: str) -> None:
        scorer = model or PipelineModel.load(model_path(ws, kind))
        scored = scorer.transform(split_rows(ws, split))
        scored.select("record_id", TARGET, F.col(mo.PREDICTED).alias("prediction")).write.mode(
            "overwrite"
        ).parquet(path)

    return ws.spark.read.parquet(ws.stage(f"predictions/{kind}/{split}", build))


def report(pred: DataFrame, what: str) -> DataFrame:
    metrics = me.evaluation_metrics(pred, TARGET, "prediction")
    row = metrics.first()
    print(f"{what}: accuracy {row.accuracy:.4f}, weighted F1 {row.weighted_f1:.4f} over {row.pairs} rows")
    return metrics


def distinct_records(pred: DataFrame) -> DataFrame:
    return pred.dropDuplicates(["record_id"])


def term_counts(ws: Workspace) -> DataFrame:
    """Each record's hashed term counts, once: copies of a record carry the same text.

    Hashing the cleaned text again takes less than storing the counts beside their weights.
    """
    texts = ws.spark.read.parquet(ml_table_path(ws)).select("record_id", CLEANED)
    hashed = fe.hashing(PipelineModel.load(corpus_featurizer_path(ws))).transform(texts)
    return hashed.select("record_id", "raw_counts").dropDuplicates(["record_id"])


def weighted_entries(counts: DataFrame, model: PipelineModel) -> DataFrame:
    """Bucket, tf and weight of every entry of ``raw_counts``, by the IDF of ``model``; other columns stay."""
    idf, keep = fe.idf_stage(model), [c for c in counts.columns if c != "raw_counts"]
    entries = fe.sparse_entries(idf.transform(counts), keep, "raw_counts", idf.getOutputCol())
    return entries.select(*keep, F.col("bucket").cast("int"), "tf", "weight")


# Queries.


def tfidf_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts and corpus TF-IDF weights per record and bucket."""
    ws = Workspace.of(spark, data_dir)
    return weighted_entries(term_counts(ws), PipelineModel.load(corpus_featurizer_path(ws)))


def split_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split of every document; writes the three split tables."""
    ws = Workspace.of(spark, data_dir)
    splits = spark.read.parquet(splits_path(ws))
    sp.split_counts(splits).show()
    return splits.select("record_id", "split").dropDuplicates(["record_id"])


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per split, plus the total, which is there even without documents."""
    ws = Workspace.of(spark, data_dir)
    documents = filter_nonempty(spark.read.parquet(cp.cleaned_corpus_path(ws)), CLEANED)
    return sp.split_counts(sp.assign_split(documents.select("record_id")).select("split"))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF of every bucket, fitted on the train split only."""
    ws = Workspace.of(spark, data_dir)
    model = train_only_featurizer(ws)
    return fe.idf_table(spark, model)


def train_only_featurizer(ws: Workspace) -> PipelineModel:
    def build(path: str) -> None:
        train = split_rows(ws, "train").select(CLEANED)
        fe.tfidf_pipeline(CLEANED, output_col="train_tfidf").fit(train).write().overwrite().save(path)

    return PipelineModel.load(ws.stage("models/train_tfidf", build))


def tfidf_train_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's term counts weighted by IDF fitted on train only."""
    ws = Workspace.of(spark, data_dir)
    return weighted_entries(sp.assign_split(term_counts(ws)), train_only_featurizer(ws)).select(
        "record_id", "split", "bucket", "tf", "weight"
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method-to-index mapping fitted on the train split."""
    ws = Workspace.of(spark, data_dir)
    train = split_rows(ws, "train").select(TARGET)
    return mo.label_index_table(train, TARGET, mo.fit_label_index(train, TARGET))


def export_training_matrix(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each document as a dense array of 5,000 weights with its split and numeric label, for training elsewhere.

    Written to ``output_dir``, or to a folder of the run if none is given. A
    method that the train split lacks gets the first number that no method has.
    """
    ws = Workspace.of(spark, data_dir)

    def build(path: str) -> None:
        index = mo.fit_label_index(split_rows(ws, "train").select(TARGET), TARGET)
        rows = index.transform(spark.read.parquet(splits_path(ws)).dropDuplicates(["record_id"]))
        rows.select(
            "record_id", "split", F.col(mo.LABEL_INDEX).alias("label"), vector_to_array("tfidf_features").alias("features_vec")
        ).write.parquet(path)

    if output_dir is not None:
        build(output_dir)
    return spark.read.parquet(output_dir or ws.stage("training_matrix", build))


def _train(spark: SparkSession, data_dir: str, kind: str, title: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    pred = distinct_records(predictions(ws, kind))
    report(pred, f"{title} on validation")
    return pred


def train_baseline_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression from TF-IDF to method; validation predictions."""
    return _train(spark, data_dir, "logistic", "Logistic regression")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest from TF-IDF to method; validation predictions."""
    return _train(spark, data_dir, "forest", "Random forest")


def train_linear_svm_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-versus-rest linear SVMs from TF-IDF to method; validation predictions."""
    return _train(spark, data_dir, "svm", "Linear SVM")


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows, accuracy and weighted F1 of the three method models."""
    ws = Workspace.of(spark, data_dir)
    parts = []
    for kind in ("logistic", "forest", "svm"):
        metrics = me.evaluation_metrics(predictions(ws, kind), TARGET, "prediction")
        parts.append(metrics.select(F.lit(kind).alias("model"), F.col("pairs").alias("rows"), "accuracy", "weighted_f1"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of each model before saving and after loading it back."""
    ws = Workspace.of(spark, data_dir)
    val = split_rows(ws, "val")
    parts = []
    for kind in ("logistic", "forest", "svm"):
        model_path(ws, kind)
        fitted = ws.value(
            f"fitted/{kind}", lambda: mo.fit_vector_classifier(split_rows(ws, "train"), "tfidf_features", TARGET, kind)
        )
        path = ws.path(f"roundtrip/{kind}")
        fitted.write().overwrite().save(path)
        loaded = PipelineModel.load(path)
        # One pass, no join: the loaded copy scores the rows the fitted one just scored.
        before = fitted.transform(val).select("record_id", "tfidf_features", F.col(mo.PREDICTED).alias("before"))
        both = loaded.transform(before).select("record_id", "before", F.col(mo.PREDICTED).alias("after"))
        parts.append(both.dropDuplicates(["record_id"]).select(F.lit(kind).alias("model"), "record_id", "before", "after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evaluation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of the forest on validation."""
    ws = Workspace.of(spark, data_dir)
    return me.evaluation_metrics(predictions(ws, "forest"), TARGET, "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows per true and predicted method for the forest."""
    ws = Workspace.of(spark, data_dir)
    conf = me.confusion_table(predictions(ws, "forest"), TARGET, "prediction")
    return conf.select(F.col("label").alias("method"), "prediction", "count")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of each method for the forest."""
    ws = Workspace.of(spark, data_dir)
    classes = me.per_class_metrics(predictions(ws, "forest"), TARGET, "prediction")
    return classes.select(F.col("label").alias("method"), "support", "precision", "recall", "f1")


def score_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved forest's predictions on the untouched test split."""
    ws = Workspace.of(spark, data_dir)
    model = PipelineModel.load(model_path(ws, "forest"))
    pred = distinct_records(predictions(ws, "forest", split="test", model=model))
    report(pred, "Random forest on test")
    return pred
