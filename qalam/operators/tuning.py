"""Choosing a detector's penalty by grouped cross-validation, and its threshold by its false alarms."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import IDF, IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.operators import models as mo
from qalam.operators.features import tfidf_pipeline
from qalam.operators.metrics import grouped_metrics
from qalam.operators.ordered import order_statistics
from qalam.operators.split import split_bucket
from qalam.session import written

THRESHOLD_SCHEMA = "positive string, threshold double"


def cross_validate(
    docs: DataFrame, text: str, target: str, group: str, penalties: Sequence[float], folds: int = 3, seed: int = 42
) -> DataFrame:
    """Score every document by models that have seen nothing of its group.

    The fold of a document is a hash of its ``group``, so all documents of a
    group are held out together. For each fold, inverse document frequencies
    and one logistic regression per penalty are fitted on the other folds.
    Terms are hashed once for all folds. Returns per penalty and fold that has
    documents: ``rows``, ``accuracy`` and ``weighted_f1``. Where the other folds
    hold no documents, nothing can be learnt and no prediction is right.
    """
    *hashing, idf = tfidf_pipeline(text).getStages()
    keyed = docs.select(target, text, split_bucket(group, seed, folds).cast("int").alias("fold"))
    hashed = Pipeline(stages=hashing).fit(keyed).transform(keyed)
    counts = written(hashed.select(target, "fold", idf.getInputCol()), "hashed-terms")
    scored = None
    for (fold,) in sorted(counts.select("fold").distinct().collect()):
        told = _held_out_predictions(counts, fold, idf, target, penalties)
        scored = told if scored is None else scored.unionByName(told)
    if scored is None:
        return docs.sparkSession.createDataFrame([], "penalty double, fold int, rows bigint, accuracy double, weighted_f1 double")
    return grouped_metrics(written(scored, "held-out-predictions"), ["penalty", "fold"], target, "prediction")


def _held_out_predictions(counts: DataFrame, fold: int, idf: IDF, target: str, penalties: Sequence[float]) -> DataFrame:
    """The documents of ``fold``, once per penalty, with the ``prediction`` of a model of the other folds."""
    train, held_out = counts.where(F.col("fold") != fold), counts.where(F.col("fold") == fold)
    told = []
    if not train.isEmpty():
        weights = idf.fit(train)
        features = idf.getOutputCol()
        estimators = [mo.classifier("logistic", features, penalty=p) for p in penalties]
        models = mo.fit_vector_classifiers(weights.transform(train), features, target, estimators)
        held_out = weights.transform(held_out)
        for k, model in enumerate(models):
            held_out = model.transform(held_out).withColumnRenamed(mo.PREDICTED, f"told_{k}")
            held_out = held_out.drop("prediction", "rawPrediction", "probability")
            told.append(F.col(f"told_{k}"))
    told = told or [F.lit(None).cast("string")] * len(penalties)
    # One pass over the fold scores it with all models.
    each = F.explode(F.array(*[F.struct(F.lit(float(p)).alias("penalty"), t.alias("prediction")) for p, t in zip(penalties, told)]))
    return held_out.select(target, "fold", each.alias("e")).select(target, "fold", "e.penalty", "e.prediction")


def best_penalty(results: DataFrame) -> float | None:
    """The penalty with the highest mean accuracy over the folds, the smaller one if tied; None without results."""
    means = results.groupBy("penalty").agg(F.avg("accuracy").alias("mean")).orderBy(F.col("mean").desc(), "penalty")
    best = means.first()
    return None if best is None else best.penalty


def score_of(model: PipelineModel, docs: DataFrame, value: str, name: str = "score") -> DataFrame:
    """``docs`` with the saved ``model``'s probability that its target is ``value``, a class seen in training."""
    labels = next(s for s in model.stages if isinstance(s, IndexToString)).getLabels()
    place = list(labels).index(value)
    return model.transform(docs).withColumn(name, vector_to_array("probability")[place])


def false_alarm_threshold(negatives: DataFrame, score: str, share: str = "0.01") -> float | None:
    """The smallest ``score`` in ``negatives`` that at most ``share`` of them exceed; None without rows."""
    points = written(negatives.groupBy(F.lit(0).alias("all"), score).agg(F.count(F.lit(1)).alias("n")), "scores")
    row = order_statistics(points, score, "n", ["all"], {"threshold": str(1 - Decimal(share))}).first()
    return None if row is None else row.threshold


def save_calibrated(spark: SparkSession, model: PipelineModel, positive: str, threshold: float | None, path: str) -> None:
    """Save ``model`` below ``path`` together with the score above which a text is flagged as ``positive``."""
    model.write().save(f"{path}/detector")
    spark.createDataFrame([(positive, threshold)], THRESHOLD_SCHEMA).coalesce(1).write.parquet(f"{path}/threshold")


def saved_threshold(spark: SparkSession, path: str) -> float | None:
    """The threshold of a detector saved by :func:`save_calibrated`."""
    return spark.read.schema(THRESHOLD_SCHEMA).parquet(f"{path}/threshold").first().threshold


def flag(docs: DataFrame, path: str) -> DataFrame:
    """Add ``score`` and ``flagged`` by a detector saved with its threshold; without a threshold nothing is flagged."""
    saved = docs.sparkSession.read.schema(THRESHOLD_SCHEMA).parquet(f"{path}/threshold").first()
    scored = score_of(PipelineModel.load(f"{path}/detector"), docs, saved.positive)
    return scored.withColumn("flagged", F.coalesce(F.col("score") > F.lit(saved.threshold), F.lit(False)))
