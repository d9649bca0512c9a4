"""Classifiers over hashed TF-IDF features, saved as one scoring model each.

A scoring model is a ``PipelineModel`` whose last stage decodes the predicted
index back to the target's name, so a loaded model answers with names. The
target index is fitted on the training rows only (most frequent first, ties
alphabetical); values unseen in training get the extra index k.

Models that read raw text start with ``SQLTransformer`` stages holding the
cleaning (and, optionally, stylometry) expressions, so the saved folder is
enough to score new text in batch or in a stream, with no custom classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, StringIndexerModel, Tokenizer, VectorAssembler
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.functions.stylometry import FEATURE_COLUMNS, features_sql, word_counts_sql
from qalam.functions.text import clean_and_stem_sql, whitespace_words_sql
from qalam.operators.features import tfidf_pipeline

KINDS = ("logistic", "forest", "svm")
UNKNOWN_LABEL = "__unknown"
LABEL_INDEX = "label_index"
PREDICTED = "predicted_label"
# Copies of a training row that stay in one partition.
COPIES_TOGETHER = 1000
# Trees hold a number for every feature of a row, zeros too: 20 KB with 5,000 features, 100 MB for so many rows.
ROWS_PER_PARTITION = 5_000


def classifier(kind: str, features_col: str, label_col: str = LABEL_INDEX, seed: int = 42, penalty: float = 0.0):
    """The estimator for ``kind`` with this library's fixed settings.

    logistic: 10 iterations, L2 ``penalty`` (none by default), multinomial above two classes.
    forest: 20 trees, depth 5, Gini, 32 bins, fixed seed.
    svm: one linear SVM per class against the rest, 10 iterations each.
    """
    if kind == "logistic":
        return LogisticRegression(featuresCol=features_col, labelCol=label_col, maxIter=10, regParam=penalty)
    if kind == "forest":
        return RandomForestClassifier(
            featuresCol=features_col, labelCol=label_col, numTrees=20, maxDepth=5,
            impurity="gini", maxBins=32, seed=seed,
        )
    if kind == "svm":
        return OneVsRest(
            classifier=LinearSVC(maxIter=10), featuresCol=features_col, labelCol=label_col, parallelism=4
        )
    raise ValueError(f"unknown classifier kind {kind!r}; use one of {KINDS}")


def fit_label_index(train: DataFrame, target: str) -> StringIndexerModel:
    """Index of the target's values on the training rows, most frequent first."""
    return StringIndexer(
        inputCol=target, outputCol=LABEL_INDEX, handleInvalid="keep", stringOrderType="frequencyDesc"
    ).fit(train)


def label_index_table(train: DataFrame, target: str, index: StringIndexerModel) -> DataFrame:
    """One row per indexed value: value, its index and its training rows."""
    spark = train.sparkSession
    labels = spark.createDataFrame(
        [(v, float(i)) for i, v in enumerate(index.labels)], f"{target} string, label_index double"
    )
    counts = train.where(F.col(target).isNotNull()).groupBy(target).agg(F.count(F.lit(1)).alias("train_rows"))
    return labels.join(counts, target, "left").select(
        target, "label_index", F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows")
    )


def _indexed(train: DataFrame, index: StringIndexerModel) -> DataFrame:
    # Plain doubles without nominal metadata: each classifier then sees the
    # classes present in training, not an extra empty class for unseen values.
    out = index.transform(train)
    return out.withColumn(LABEL_INDEX, F.col(LABEL_INDEX).alias(LABEL_INDEX, metadata={}))


def decoder(index: StringIndexerModel, output_col: str = PREDICTED) -> IndexToString:
    return IndexToString(inputCol="prediction", outputCol=output_col, labels=list(index.labels) + [UNKNOWN_LABEL])


def in_fixed_order(rows: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``rows`` laid out by their content and number alone.

    Trees draw their samples partition by partition, so equal rows in another
    layout would give another forest. Equal rows are counted before they move
    and their copies dealt out again, so that many of them don't crowd one partition.
    """
    plain = [F.unwrap_udt(f.name) if isinstance(f.dataType, VectorUDT) else F.col(f.name) for f in rows.schema]
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__copies"))
    piece = F.explode(F.expr(f"sequence(0L, (__copies - 1) div {COPIES_TOGETHER})"))
    keyed = counted.withColumn("__order", F.xxhash64(*plain)).withColumn("__piece", piece)
    parts = rows.count() // rows_per_partition + 1
    dealt = keyed.repartition(parts, "__order", "__piece").sortWithinPartitions("__order", "__piece")
    copies = F.expr(f"sequence(1L, least({COPIES_TOGETHER}L, __copies - __piece * {COPIES_TOGETHER}))")
    return dealt.select(*rows.columns, F.explode(copies).alias("__copy")).drop("__copy")


def fit_vector_classifier(
    train: DataFrame, features_col: str, target: str, kind: str, seed: int = 42, penalty: float = 0.0
) -> PipelineModel:
    """Fit ``kind`` from a vector column to ``target``; the model decodes names."""
    return fit_vector_classifiers(train, features_col, target, [classifier(kind, features_col, seed=seed, penalty=penalty)])[0]


def fit_vector_classifiers(train: DataFrame, features_col: str, target: str, estimators: Sequence) -> list[PipelineModel]:
    """Fit several estimators of :func:`classifier` on the same rows; each model decodes names.

    The two needed columns are persisted while the estimators pass over them.
    """
    rows = in_fixed_order(train.select(target, features_col)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        index = fit_label_index(rows, target)
        indexed = _indexed(rows, index)
        return [PipelineModel(stages=[e.fit(indexed), decoder(index)]) for e in estimators]
    finally:
        rows.unpersist()


def cleaning_stage(text_col: str, stop_words: Sequence[str], output_col: str = "cleaned_text") -> SQLTransformer:
    """A pipeline stage adding the fully cleaned text of ``text_col``."""
    return SQLTransformer(
        statement=f"SELECT *, {clean_and_stem_sql(f'`{text_col}`', stop_words)} AS `{output_col}` FROM __THIS__"
    )


def stylometry_stage(text_col: str) -> SQLTransformer:
    """A pipeline stage adding the six stylometric features of ``text_col``."""
    words = whitespace_words_sql(f"`{text_col}`")
    counts = {k: f"`__sty_{k}`" for k in ("n", "nouns", "verbs", "lexical", "syllables")}
    inner_counts = ", ".join(f"{sql} AS `__sty_{k}`" for k, sql in word_counts_sql("`__sty_words`").items())
    feats = ", ".join(f"{sql} AS `{name}`" for name, sql in features_sql(f"`{text_col}`", counts).items())
    keep = "* EXCEPT (`__sty_words`, `__sty_n`, `__sty_nouns`, `__sty_verbs`, `__sty_lexical`, `__sty_syllables`)"
    return SQLTransformer(
        statement=(
            f"SELECT {keep}, {feats} FROM ("
            f"SELECT *, {inner_counts} FROM (SELECT *, {words} AS `__sty_words` FROM __THIS__))"
        )
    )


def fit_text_classifier(
    train: DataFrame,
    text_col: str,
    target: str,
    kind: str,
    stop_words: Sequence[str],
    with_stylometry: bool = False,
    seed: int = 42,
    prepared: bool = False,
) -> PipelineModel:
    """Fit a model from raw text to ``target`` and return it whole.

    Stages: cleaning, terms, hashed counts, IDF fitted on ``train`` only,
    optionally the six stylometric features appended to the TF-IDF slots, the
    classifier, and the decoder back to target names.

    With ``prepared``, ``train`` already holds ``cleaned_text`` (and the six
    features when ``with_stylometry``), computed by this library's cleaning
    and stylometry expressions, so training reads them instead of recomputing
    them; the returned model still starts from raw text.
    """
    rows = train
    if not prepared:
        rows = PipelineModel(stages=_text_stages(text_col, stop_words, with_stylometry)).transform(train)
    # Persist before filtering: a filter on the computed cleaned text would
    # otherwise be pushed below the cleaning and evaluate it twice.
    rows = rows.select(target, "cleaned_text", *(FEATURE_COLUMNS if with_stylometry else []))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        documents = rows.where(F.col("cleaned_text") != "")
        featurizer = tfidf_pipeline("cleaned_text").fit(documents)
        return fit_on_tfidf(
            featurizer.transform(documents), featurizer, text_col, target, kind, stop_words, with_stylometry, seed
        )
    finally:
        rows.unpersist()


def _text_stages(text_col: str, stop_words: Sequence[str], with_stylometry: bool) -> list[SQLTransformer]:
    return [cleaning_stage(text_col, stop_words), *([stylometry_stage(text_col)] if with_stylometry else [])]


def after_cleaning(model: PipelineModel) -> PipelineModel:
    """What a model from raw text does once ``cleaned_text`` and the features it uses are there."""
    first = next(place for place, stage in enumerate(model.stages) if isinstance(stage, Tokenizer))
    return PipelineModel(stages=model.stages[first:])


def fit_on_tfidf(
    rows: DataFrame,
    featurizer: PipelineModel,
    text_col: str,
    target: str,
    kind: str,
    stop_words: Sequence[str],
    with_stylometry: bool = False,
    seed: int = 42,
    penalty: float = 0.0,
) -> PipelineModel:
    """Fit ``kind`` on rows that ``featurizer`` has transformed; the returned model starts from raw text.

    Several models can so share one TF-IDF. ``rows`` need ``tfidf_features``,
    and the six features when ``with_stylometry``.
    """
    stages = [*_text_stages(text_col, stop_words, with_stylometry), *featurizer.stages]
    features_col = "tfidf_features"
    if with_stylometry:
        features_col = "all_features"
        assembler = VectorAssembler(inputCols=["tfidf_features", *FEATURE_COLUMNS], outputCol=features_col)
        rows = assembler.transform(rows)
        stages.append(assembler)
    fitted = fit_vector_classifier(rows, features_col, target, kind, seed, penalty)
    return PipelineModel(stages=[*stages, *fitted.stages])
