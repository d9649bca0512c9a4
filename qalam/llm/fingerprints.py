"""Document fingerprints: MinHash over word shingles, as short strings.

Each of ``HASHES`` universal hash functions gives the smallest value over a text's
shingles, of which one byte is kept. Two fingerprints agree in a place with the
probability of the texts' Jaccard similarity, or else by a chance of 1 in 256.

To find the documents similar to given ones, bands of the fingerprints are joined
and the pairs that share one are verified on the full shingle sets.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalam.llm.frames import key_filter, lower_ascii, stored, text_batches, with_possible_keys
from qalam.llm.near_dedup import band_rows
from qalam.llm.shingles import MinHasher, shingle_hasher

HASHES = 128


def fingerprint_texts(texts: list[str | None], width: int) -> list[str]:
    """The fingerprint of each text; all texts without words share one."""
    minima, out = MinHasher(HASHES, seed=2), []
    for _, hashes, offsets in shingle_hasher(width).slices(texts):
        out += [base64.b64encode(row.tobytes()).decode() for row in minima.signatures(hashes, offsets).astype(np.uint8)]
    return out


def _fingerprint(names: Mapping[str, str], width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 500):
            columns = {name: batch.column(name) for name in batch.schema.names if name not in names}
            prints = {new: pa.array(fingerprint_texts(batch.column(old).to_pylist(), width)) for old, new in names.items()}
            yield pa.RecordBatch.from_pydict(columns | prints)

    return run


def with_fingerprints(docs: DataFrame, names: Mapping[str, str], width: int = 5) -> DataFrame:
    """``docs`` with each text column in ``names`` replaced by its fingerprint under the given name.

    Null counts as empty. Texts are compared as ``width``-word shingles, lower-cased for A-Z.
    """
    kept = [f for f in docs.schema if f.name not in names]
    form = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{x}` string" for x in names.values())])
    return docs.mapInArrow(_fingerprint(names, width), form)


def agreement(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """The similarity of texts that their fingerprints imply, pair by pair, from 0 to 1."""
    x, y = (np.frombuffer(b"".join(map(base64.b64decode, prints)), np.uint8).reshape(-1, HASHES) for prints in (a, b))
    return np.maximum(((x == y).mean(1) - 1 / 256) / (1 - 1 / 256), 0.0)


def likeness(a: str, b: str) -> Column:
    """``agreement`` of two fingerprint columns."""
    compare = F.pandas_udf(lambda x, y: pd.Series(agreement(x, y)), "double")
    return compare(F.col(a), F.col(b))


def _distinct_prints(docs: DataFrame, width: int) -> DataFrame:
    """The fingerprint of each distinct text with words, under the largest doc_id that has it."""
    digest = F.sha2(lower_ascii(F.col("text")), 256)
    rows = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(F.col("doc_id").cast("long").alias("doc_id"), "text", digest.alias("digest"))
    prints = with_fingerprints(rows, {"text": "fingerprint"}, width).select("digest", "doc_id", F.unbase64("fingerprint").alias("minima"))
    return prints.groupBy("digest").agg(F.max(F.struct("doc_id", "minima")).alias("_last")).select("_last.*")


def _band(minima: str, band: Column, rows: int) -> Column:
    return F.substring(minima, band * rows + 1, F.lit(rows))


def _bands(prints: DataFrame, rows: int) -> DataFrame:
    bands = prints.select("doc_id", "minima", F.explode(F.sequence(F.lit(0), F.lit(HASHES // rows - 1))).alias("band"))
    return bands.withColumn("part", _band("minima", F.col("band"), rows))


def _jaccard(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 200):
            sets = [shingle_hasher(width).sets(batch.column(name).to_pylist()) for name in ("query_text", "text")]
            shares = []
            for a, b in zip(*sets, strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                shares.append(common / (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays(
                [batch.column("query_id"), batch.column("doc_id"), pa.array(shares, pa.float64())], ["query_id", "doc_id", "similarity"]
            )

    return run


def similar_documents(queries: DataFrame, docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents of ``docs`` whose shingle sets overlap with those of ``queries`` by ``threshold`` or more.

    Both have ``doc_id`` and ``text``. Returns ``query_id``, ``doc_id`` and the
    exact ``similarity``. Of equal texts only the row with the largest doc_id is
    compared, on either side; ``exact_dedup`` tells which rows it stands for.
    Null texts and texts without words are similar to nothing.
    """
    rows = band_rows(threshold)
    asked, offered = (_bands(stored(_distinct_prints(df, width), "similar-prints"), rows) for df in (queries, docs))
    asked, key = asked.withColumnsRenamed({"doc_id": "query_id", "minima": "asked"}), F.xxhash64("band", "part")
    # Most bands of ``docs`` are in no query, and aren't shuffled.
    offered = with_possible_keys(offered, key, key_filter(asked.select(key.alias("key")), "key"), "_wanted").where("_wanted")
    # Two texts that share several bands are a pair in the first of them only.
    places = F.sequence(F.lit(0), F.lit(HASHES // rows - 1))
    before = F.exists(places, lambda k: (k < asked["band"]) & (_band("asked", k, rows) == _band("minima", k, rows)))
    same = (asked["band"] == offered["band"]) & (asked["part"] == offered["part"])
    pairs = stored(asked.join(offered, same & ~before).select("query_id", "doc_id"), "similar-pairs")

    def texts(df: DataFrame, id: str, text: str) -> DataFrame:
        rows = df.select(F.col("doc_id").cast("long").alias(id), F.col("text").alias(text))
        wanted = key_filter(pairs.select(F.xxhash64(id).alias("key")), "key")
        return with_possible_keys(rows, F.xxhash64(id), wanted, "_wanted").where("_wanted").drop("_wanted")

    found = pairs.join(texts(queries, "query_id", "query_text"), "query_id").join(texts(docs, "doc_id", "text"), "doc_id")
    return found.mapInArrow(_jaccard(width), "query_id long, doc_id long, similarity double").where(F.col("similarity") >= threshold)
