"""Hashed TF-IDF features and access to the entries of sparse vectors.

Terms are the lower-cased text split at each ASCII whitespace character
(``Tokenizer``); each term is hashed into one of 5,000 buckets with
MurmurHash3 (``HashingTF``), and IDF weights ``ln((N + 1) / (df + 1))`` are
fitted with ``IDF``. The IDF fit is one tree aggregate of per-bucket document
counts, so what reaches the driver is a fixed 5,000-slot vector whatever the
corpus size. Vectors stay sparse throughout.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, IDFModel, SQLTransformer, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FEATURES = 5000


def tfidf_pipeline(
    text_col: str,
    terms_col: str = "terms",
    counts_col: str = "raw_counts",
    output_col: str = "tfidf_features",
    num_features: int = NUM_FEATURES,
) -> Pipeline:
    """Tokenize, hash into ``num_features`` buckets, weight by IDF.

    ``Tokenizer`` splits at each ASCII whitespace character, so inner empty
    terms stay; but it turns an empty text into one empty term. The second
    stage makes an empty text an empty document, with no terms at all.
    """
    return Pipeline(
        stages=[
            Tokenizer(inputCol=text_col, outputCol=terms_col),
            SQLTransformer(
                statement=(
                    f"SELECT * EXCEPT (`{terms_col}`), CASE WHEN `{text_col}` = '' "
                    f"THEN CAST(array() AS ARRAY<STRING>) ELSE `{terms_col}` END AS `{terms_col}` FROM __THIS__"
                )
            ),
            HashingTF(inputCol=terms_col, outputCol=counts_col, numFeatures=num_features),
            IDF(inputCol=counts_col, outputCol=output_col),
        ]
    )


def idf_stage(model: PipelineModel) -> IDFModel:
    for stage in model.stages:
        if isinstance(stage, IDFModel):
            return stage
    raise ValueError("pipeline has no fitted IDF stage")


def hashing(model: PipelineModel) -> PipelineModel:
    """What a fitted :func:`tfidf_pipeline` does before it weights the term counts."""
    return PipelineModel(stages=[stage for stage in model.stages if not isinstance(stage, IDFModel)])


def idf_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per bucket: bucket, df (documents with the bucket), idf.

    Built from the fitted model's fixed-size vectors (one entry per bucket).
    """
    idf = idf_stage(model)
    weights = idf.idf.toArray().tolist()
    doc_freq = list(idf.docFreq)
    rows = [(i, int(doc_freq[i]), float(weights[i])) for i in range(len(weights))]
    return spark.createDataFrame(rows, "bucket int, df bigint, idf double")


def to_dense(df: DataFrame, vector_col: str, output_col: str) -> DataFrame:
    """Copy a vector column to a dense vector column with the same values.

    Only for consumers that need dense input: a dense 5,000-slot row is 40 KB,
    while the sparse form holds just the document's buckets.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array

    return df.withColumn(output_col, array_to_vector(vector_to_array(F.col(vector_col))))


def vector_struct(col: str):
    """The stored form of an ML vector: type, size, indices and values."""
    return F.unwrap_udt(col)


def sparse_entries(df: DataFrame, keep: list[str], counts_col: str, weights_col: str | None = None) -> DataFrame:
    """One row per stored entry of a sparse vector: bucket, tf and optional weight.

    ``weights_col`` must be a vector with the same stored indices, such as the
    IDF-weighted form of ``counts_col``.
    """
    counts = vector_struct(counts_col)
    fields = [counts.getField("indices").alias("bucket"), counts.getField("values").alias("tf")]
    if weights_col is not None:
        fields.append(vector_struct(weights_col).getField("values").alias("weight"))
    zipped = F.arrays_zip(*fields)
    exploded = df.select(*keep, F.explode(zipped).alias("e"))
    return exploded.select(*keep, "e.*")
