"""Language identification by naive Bayes over hashed character n-grams.

Spark counts the n-grams of a bounded number of labelled texts for each
language; their log-probabilities fit in one small matrix, which is broadcast.
Texts are scored in batches: each n-gram selects a row of the matrix, and the
rows of a text are summed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm.chars import code_points, lower_letters, text_slices
from qalam.llm.frames import text_batches
from qalam.operators.corpus import spread
from qalam.sources.tables import read_table

BUCKETS = 1 << 15
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    log_probabilities: np.ndarray  # a row for each n-gram bucket and a last one for the languages' shares


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams around each letter of all ``texts``, and where each text's begin.

    Case is folded and everything but letters is a word border.
    """
    chars, ends = code_points(texts)
    letters = lower_letters()[chars].astype(np.uint64)
    middle = np.flatnonzero(letters)
    mixed = letters[middle - 1] * np.uint64(0x9E3779B97F4A7C15) + letters[middle] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed + letters[middle + 1] * np.uint64(0x165667B19E3779F9)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(49)).astype(np.int64), np.searchsorted(middle, ends)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in text_batches(batches):
        languages = batch.column(0).to_pylist()
        at = 0
        for texts in text_slices(batch.column(1).to_pylist()):
            buckets, cuts = ngram_buckets(texts)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                own = counts.setdefault(languages[at], np.zeros(BUCKETS, dtype=np.int64))
                own += np.bincount(buckets[a:b], minlength=BUCKETS)
                at += 1
    for language, own in counts.items():
        filled = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(filled), pa.string()), pa.array(filled, pa.int32()), pa.array(own[filled])],
            ["lang", "bucket", "n"],
        )


def train_language_model(labelled: DataFrame, texts_per_language: int = 3000) -> LanguageModel:
    """Fit on ``lang`` and ``text``; rows where either is null are left out.

    About ``texts_per_language`` texts of each language are used, chosen by a
    hash of the text; languages with fewer give all of theirs. Copies of a text
    are taken together or not at all. Their n-grams are counted within tasks,
    so a text with very many copies costs time but no memory. Other columns are ignored.
    """
    labelled = labelled.select("lang", "text").dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0), dtype=np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, texts_per_language / n)])[F.col("lang")]
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counted = chosen.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    languages = sorted(sizes)
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[table["bucket"], [languages.index(x) for x in table["lang"]]] += table["n"].to_numpy(dtype=float)
    shares = np.array([[sizes[x] for x in languages]], dtype=float)
    return LanguageModel(languages, np.log(np.vstack([counts / counts.sum(axis=0), shares / shares.sum()])).astype(np.float32))


def _score(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = model.value
        for batch in text_batches(batches):
            names, scores = [], []
            for texts in text_slices(batch.column(1).to_pylist()):
                buckets, cuts = ngram_buckets(texts)
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    if a == b or not languages:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    logs = weights[buckets[a:b]].sum(axis=0, dtype=np.float64) + weights[-1]
                    best = int(logs.argmax())
                    names.append(languages[best])
                    scores.append(float(1 / np.exp(logs - logs[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores)], ["id", "lang_pred", "score"])

    return run


def predict_languages(docs: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``lang_pred`` and the model's certainty ``score`` for every row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model has seen no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    rows = spread(docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")))
    return rows.mapInArrow(_score(shared), "id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with a third of them held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    found = predict_languages(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
