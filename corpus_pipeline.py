"""From raw documents to packed training sequences, in five stages.

Low-quality documents go first, then exact and near copies; what stays has its
personal data masked and is packed into sequences. Each stage's result is
written to the shared run folder and read again by the next, so a lost
executor costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm.byte_bpe import RANKS_FILE
from qalam.llm.exact_dedup import deduplicate
from qalam.llm.frames import stored
from qalam.llm.line_quality import drop_low_quality
from qalam.llm.near_dedup import drop_near_duplicates
from qalam.llm.packing import pack_documents
from qalam.llm.personal_data import redact
from qalam.sources.tables import read_table

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 1000


def pass_few_texts(spark: SparkSession) -> None:
    """Let the session hand Python at most ``TEXTS_AT_ONCE`` rows in a batch.

    Every task holds its batch outside the heap and again in Python, so whole
    documents by Spark's usual 10,000 take much of an executor's memory.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_AT_ONCE:
        spark.conf.set(BATCH_ROWS, TEXTS_AT_ONCE)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines look like those of documents labelled as bad; a missing text is judged as an empty one."""
    pass_few_texts(spark)
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest doc_id of each distinct text; missing and empty texts are equal."""
    return deduplicate(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles, and every one without words."""
    pass_few_texts(spark)
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew where they are counted; a missing text stays so."""
    pass_few_texts(spark)
    masked = redact(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 1,024; the vocabulary lies in ``TOKENIZER_DIR``.

    A document without text is one end token.
    """
    pass_few_texts(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_copy),
    ("MinHash near-dedup", keep_one_version),
    ("PII", mask_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces with their ``token_ids``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, sf_dir)
