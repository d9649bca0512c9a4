"""Exact duplicates by progressive refinement, in DataFrame operations only.

Texts are compared after lower-casing A-Z. Rows are first grouped by length,
then those whose length repeats by a hash of their first characters, and only
those that still share both get a hash of their whole text. What repeats is
passed on as a small key filter, so texts don't move between machines; a
filter's false alarm costs one more hash and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm.frames import KeyFilter, key_filter, lower_ascii, stored, with_possible_keys
from qalam.sources.tables import read_table

PREFIX_CHARS = 200


def _repeated(rows: DataFrame, key: Column) -> KeyFilter:
    return key_filter(rows.groupBy(key.alias("_key")).count().where("count > 1"), "_key")


def _refined(docs: DataFrame, text: str) -> tuple[DataFrame, Column]:
    """``docs`` with ``_survives`` set where length and prefix repeat, and the short key."""
    content = F.coalesce(F.col(text), F.lit(""))
    length = F.xxhash64(F.octet_length(content))
    prefix = F.xxhash64(F.octet_length(content), lower_ascii(F.substring(content, 1, PREFIX_CHARS)))
    by_length = with_possible_keys(docs, length, _repeated(docs, length), "_length_repeats")
    short = F.when(F.col("_length_repeats"), prefix)
    shorts = by_length.where("_length_repeats").select(prefix.alias("_short"))
    by_prefix = with_possible_keys(by_length, short, _repeated(shorts, F.col("_short")), "_survives")
    return by_prefix, prefix


def mark_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, with ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest id stays. A null text counts as
    empty; a null id is smaller than any other; rows that repeat the staying
    row's id are all marked kept. An empty table gives an empty result. The
    three names are replaced if ``docs`` has them.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    refined, prefix = _refined(docs, text)
    content = F.coalesce(F.col(text), F.lit(""))
    # A text that shares neither length nor prefix needs no full hash: its short key is its own.
    group = F.when(F.col("_survives"), F.sha2(lower_ascii(content), 256)).otherwise(
        F.concat_ws(":", F.octet_length(content), prefix)
    )
    carried = [c for c in docs.columns if c != text]
    rows = stored(refined.select(*carried, group.alias("_group")), "exact-dedup")
    groups = rows.groupBy("_group").agg(F.max(id).alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, "_group").select(
        *carried, "keep_id", "group_size", F.col(id).eqNullSafe(F.col("keep_id")).alias("kept")
    )


def deduplicate(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest id.

    Only rows that may have a copy are shuffled. Rows that repeat an id and its
    text count as copies as well, so one of them stays.
    """
    refined, _ = _refined(docs, text)
    content = F.coalesce(F.col(text), F.lit(""))
    row = F.struct(*docs.columns)
    best = (
        refined.where("_survives")
        .groupBy(F.sha2(lower_ascii(content), 256).alias("_group"))
        .agg(F.max_by(row, F.struct(id)).alias("_row"))
        .select("_row.*")
    )
    return refined.where(~F.coalesce("_survives", F.lit(False))).select(*docs.columns).unionByName(best)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the exact duplicates among all documents and give each text's digest."""
    docs = read_table(spark, data_dir, "documents")
    digest = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    marked = mark_duplicates(docs.select("doc_id", "text", digest.alias("text_sha256")))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
