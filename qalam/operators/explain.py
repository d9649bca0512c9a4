"""What each word of a text adds to a linear detector's verdict."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IDFModel, IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.operators.features import vector_struct


def _stage(model: PipelineModel, kind: type):
    for place, stage in enumerate(model.stages):
        if isinstance(stage, kind):
            return place, stage
    raise ValueError(f"the model has no {kind.__name__}")


def bucket_amounts(model: PipelineModel, positive: str, negative: str) -> list[float]:
    """What one occurrence of a term in each bucket adds to the log-odds of ``positive`` against ``negative``."""
    labels = list(_stage(model, IndexToString)[1].getLabels())
    weights = _stage(model, LogisticRegressionModel)[1].coefficientMatrix.toArray()
    if len(weights) == 1:  # Two classes share one row, which speaks for the second.
        weights = [-weights[0] / 2, weights[0] / 2]
    amounts = (weights[labels.index(positive)] - weights[labels.index(negative)]) * _stage(model, IDFModel)[1].idf.toArray()
    return (amounts + 0.0).tolist()


def word_contributions(model: PipelineModel, docs: DataFrame, key: str, positive: str, negative: str) -> DataFrame:
    """Per document and distinct term, its occurrences and what they add to the log-odds of ``positive``.

    ``model`` is a saved logistic detector that starts from raw text. Its own
    stages cut the terms and find their buckets, so the amounts are exactly
    those it adds up. ``key`` is unique. Documents without terms have no row.
    """
    place, hashing = _stage(model, HashingTF)
    terms = hashing.getInputCol()
    cut = PipelineModel(stages=model.stages[:place]).transform(docs)
    words = cut.select(key, F.explode(terms).alias("word")).groupBy(key, "word").agg(F.count(F.lit(1)).alias("occurrences"))
    hashed = hashing.transform(words.withColumn(terms, F.array("word")))
    bucket = vector_struct(hashing.getOutputCol()).getField("indices")[0]
    # One row per bucket of the model, whatever the number of documents.
    amounts = docs.sparkSession.createDataFrame(
        list(enumerate(bucket_amounts(model, positive, negative))), "bucket int, amount double"
    )
    return hashed.withColumn("bucket", bucket).join(F.broadcast(amounts), "bucket").select(
        key, "word", "occurrences", (F.col("occurrences") * F.col("amount")).alias("contribution")
    )
