"""Classification metrics as aggregates over a confusion table.

The confusion table has one row per (true, predicted) pair that occurs, so it
is as small as the square of the class count however many rows were scored.
Every metric is derived from it with exact counts: accuracy, and per class
precision, recall and F1, weighted by true support. A NULL true value is its
own class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_table(pred: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per true and predicted value that occur together."""
    return pred.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count")
    )


def per_class_metrics(pred: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per true class: support, correct predictions (tp), precision, recall and F1.

    Precision is 0 when nothing was predicted as the class; F1 is 0 when
    precision and recall are both 0.
    """
    conf = confusion_table(pred, label, prediction)
    truth = conf.groupBy("label").agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("label").eqNullSafe(F.col("prediction")), F.col("count")).otherwise(0)).alias("tp"),
    )
    predicted = conf.groupBy(F.col("prediction").alias("p")).agg(F.sum("count").alias("predicted"))
    joined = truth.join(predicted, truth["label"].eqNullSafe(predicted["p"]), "left")
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    recall = F.col("tp").cast("double") / F.col("support")
    out = joined.select("label", F.col("support").cast("bigint").alias("support"), "tp",
                        precision.alias("precision"), recall.alias("recall"))
    f1 = F.when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
    )
    return out.withColumn("f1", f1)


def evaluation_metrics(pred: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: pairs, accuracy and support-weighted F1."""
    classes = per_class_metrics(pred, label, prediction)
    return classes.agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce(F.try_divide(F.sum("tp").cast("double"), F.sum("support")), F.lit(0.0)).alias("accuracy"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")), F.lit(0.0)).alias("weighted_f1"),
    )


def grouped_metrics(pred: DataFrame, by: Sequence[str], label: str, prediction: str) -> DataFrame:
    """Rows, accuracy and support-weighted F1 per group, as :func:`evaluation_metrics` gives for all rows."""
    counts = pred.groupBy(*by, F.col(label).alias("__true"), F.col(prediction).alias("__told")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    hit = F.when(F.col("__true").eqNullSafe(F.col("__told")), F.col("__n")).otherwise(0)
    # Each pair of the confusion table adds to the support of its true class and to the predictions of the other.
    sides = F.array(
        F.struct(F.col("__true").alias("of"), F.col("__n").alias("support"), F.lit(0).cast("bigint").alias("told"), hit.alias("hits")),
        F.struct(F.col("__told").alias("of"), F.lit(0).cast("bigint").alias("support"), F.col("__n").alias("told"), F.lit(0).cast("bigint").alias("hits")),
    )
    classes = counts.select(*by, F.explode(sides).alias("c")).groupBy(*by, "c.of").agg(
        F.sum("c.support").alias("support"), F.sum("c.told").alias("told"), F.sum("c.hits").alias("hits")
    )
    f1 = 2 * F.col("hits") / (F.col("support") + F.col("told"))
    return classes.groupBy(*by).agg(
        F.sum("support").alias("rows"),
        (F.sum("hits") / F.sum("support")).alias("accuracy"),
        (F.sum(f1 * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )
