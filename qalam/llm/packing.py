"""Best-fit packing of tokenised documents into sequences of fixed length.

The plan is made from the histogram of piece lengths, which has one entry for
each possible length whatever the number of documents: longest first, pieces go where the
least room is left, as many at once as fit alike. Spark then gives each piece
its rank among those of its length and looks its place up in the plan.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalam.llm.byte_bpe import RANKS_FILE, BytePairCodec, parse_ranks
from qalam.llm.frames import stored, text_batches
from qalam.operators.corpus import spread
from qalam.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Placement(NamedTuple):
    """Pieces ``first_rank`` to ``last_rank`` of one length, ``per_sequence`` side by side in each sequence."""

    length: int
    first_rank: int
    last_rank: int
    per_sequence: int
    first_sequence: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Best fit by counts: where the pieces of each length go.

    Sequences with the same room are kept as ranges of ids, so the work depends
    on the number of lengths, not of pieces.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # room left -> heap of (first sequence, number)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = min((r for r in room if r >= length), default=capacity)
            each = min(free // length, left)
            if free in room:
                first, number = heapq.heappop(room[free])
                if not room[free]:
                    del room[free]
            else:
                first, number = opened, left // each
                opened += number
            used = min(number, left // each)
            if used < number:
                heapq.heappush(room.setdefault(free, []), (first + used, number - used))
            plan.append(Placement(length, rank, rank + used * each - 1, each, first, capacity - free))
            if free > each * length:
                heapq.heappush(room.setdefault(free - each * length, []), (first, used))
            rank, left = rank + used * each, left - used * each
    return plan


@lru_cache(maxsize=2)
def _codec(path: str) -> BytePairCodec:
    """Token ids as the ``tokenizers`` library gives them; new words are encoded by ``tiktoken``."""
    with open(path, "rb") as file:
        ranks = parse_ranks(file.read())
    words = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
    return BytePairCodec(ranks, lambda piece: words.encode_ordinary(piece.decode("utf-8")))


def _cut(path: str, capacity: int, end_id: int, keep_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in text_batches(batches, 500):
            rows = []
            texts = batch.column(1).to_pylist()
            for doc, ids in zip(batch.column(0).to_pylist(), codec.encode_batch(texts), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                # Only the first piece may be short.
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    raw = ids[start:end].tobytes()
                    rows.append((doc, piece, start, end - start, zlib.crc32(raw), *([raw] if keep_ids else [])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["token_ids"] if keep_ids else [])]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=False)], names)

    return run


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length`` up to ``capacity``) with ``sequence_id`` and ``offset``.

    Ranks within a length are counted in shares and the shares' totals added
    up, so a length that very many pieces have is ranked by many tasks.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    spark = pieces.sparkSession
    plan = spark.createDataFrame(
        plan_packing(counts, capacity),
        "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long",
    )
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = shared.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("length", "_share", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_share").orderBy("doc_id", "piece")
    ranked = shared.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["length", "_share"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before")).alias("r")
    # The plan has a few entries for each length up to the capacity, whatever the number of pieces.
    found = (F.col("r.length") == F.col("p.length")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank"))
    step = F.col("_rank") - F.col("first_rank")
    return ranked.join(F.broadcast(plan.alias("p")), found).select(
        *[F.col(f"r.{c}") for c in pieces.columns],
        (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + step % F.col("per_sequence") * F.col("r.length")).alias("offset"),
    )


def pack_documents(
    docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False
) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Each text is followed by ``end_id``; a null text is empty and has only
    that. Longer ones are cut into full pieces, of which the first may be short.
    The vocabulary's special strings count as plain text. Repeated rows are
    packed as often as they occur, and other columns are left out.
    ``keep_ids`` adds each piece's ``token_ids`` (little-endian 32-bit integers).
    """
    rows = spread(docs.select(F.col("doc_id").cast("long"), "text"))
    form = PIECES + (", token_ids binary" if keep_ids else "")
    pieces = rows.mapInArrow(_cut(ranks_path, capacity, end_id, keep_ids), form)
    # Token ids take more room than their text; zstd saves much of it.
    return place_pieces(stored(pieces, "packing", "zstd"), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and its ``token_ids``: the pieces of ``pack_documents(keep_ids=True)`` end to end."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    joined = F.aggregate("_pieces", F.lit(b""), lambda all, x: F.concat(all, x["token_ids"]))
    return packed.groupBy("sequence_id").agg(pieces.alias("_pieces")).select("sequence_id", joined.alias("token_ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; ``ids_crc32`` is the checksum of the tokens as placed."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    packed = pack_documents(read_table(spark, data_dir, "documents"), path, keep_ids=True)
    return packed.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
