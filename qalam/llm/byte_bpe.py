"""Byte-level BPE as a finite-state transducer, and an incremental decoder.

A merge table turns each piece of text into the one token sequence whose
neighbours all stay apart when merged on their own. That allows encoding
from left to right: the transducer keeps the few positions at which a token
that is still being read may have begun, each with the tokens it implies, and emits
what all of them agree on. Its states are built when first reached and kept, up
to a limit, so most bytes cost one look-up.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm.chars import END, categories, code_points, random_values, text_slices
from qalam.llm.frames import text_batches
from qalam.llm.shingles import BASE, BASE_INVERSE, mix, powers
from qalam.operators.corpus import spread
from qalam.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
MAX_STATES = 250_000
NEVER = 1 << 60
WORD_SLOTS = 1 << 21
OTHER, LETTER, NUMBER, WHITE, BORDER = range(5)
WHITE_SPACE = [9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class _State:
    """Places where the token being read may have begun.

    Each is (node reached in the tree of tokens, token before it, tokens not yet
    emitted); in the last one, at the root, no token is open.
    """

    __slots__ = ("places", "tail", "step")

    def __init__(self, places: tuple):
        self.places = places
        self.tail: tuple[int, ...] = places[-1][2]
        self.step: dict[int, tuple[_State, tuple[int, ...]]] = {}


class BytePairTransducer:
    """Encodes pieces of text by the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self._edges: dict[int, dict[int, list[tuple[bytes, int]]]] = {0: {}, -1: {}}
        # The tree of tokens: node * 256 + byte leads to a node; node 0 is the root.
        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        inner = set()
        for token, i in ranks.items():
            node = 0
            for byte in token:
                inner.add(node)
                node = self._children.setdefault(node << 8 | byte, len(self._children) + 1)
            self._token_at[node] = i
        self._inner = inner
        self._reset()

    def _reset(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._start = self._state(((0, -1, ()),))

    def _state(self, places: tuple) -> _State:
        state = self._states.get(places)
        if state is None:
            state = self._states[places] = _State(places)
        return state

    def merge(self, raw: bytes, below: int) -> list[bytes]:
        """Merge the neighbours of lowest rank under ``below`` until none is left: the definition, for short inputs."""
        parts = [raw[i : i + 1] for i in range(len(raw))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, below) for a, b in zip(parts[:-1], parts[1:], strict=True)]
            lowest = min(ranks)
            if lowest >= below:
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at one end of a token while it is merged, each with the rank that ends it."""
        known = self._edges[side].get(token)
        if known is None:
            known, raw, rank = [], self.tokens[token], token
            known.append((raw, NEVER))
            while len(raw) > 1:
                raw = self.merge(raw, rank)[side]
                known.append((raw, rank))
                rank = self.ranks[raw]
            self._edges[side][token] = known = known[::-1]
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side come out of merging as they are.

        Follows the two parts that touch through the merges on either side and
        looks whether they would be merged with each other first. Of equal
        ranks the one further left is merged first.
        """
        if left < 0:
            return True
        ranks, a, b = self.ranks, self._edge(left, -1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            rank = ranks.get(x + y, NEVER)
            if rank < x_ends and rank <= y_ends and rank < NEVER:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _advance(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        """Read one more byte: which tokens may be open now, and what they all imply."""
        children, inner, token_at = self._children, self._inner, self._token_at
        places, closed = [], None
        for node, before, tokens in state.places:
            node = children.get(node << 8 | byte)
            if node is None:
                continue
            if node in inner:
                places.append((node, before, tokens))
            if closed is None and node in token_at and self._stay_apart(before, token_at[node]):
                closed = (0, token_at[node], (*tokens, token_at[node]))
        places.append(closed)
        agreed = places[0][2]
        for _, _, tokens in places:
            while agreed and tokens[: len(agreed)] != agreed:
                agreed = agreed[:-1]
        if agreed:
            places = [(node, before, tokens[len(agreed) :]) for node, before, tokens in places]
        state.step[byte] = result = (self._state(tuple(places)), agreed)
        return result

    def piece(self, piece: bytes) -> list[int]:
        """The token ids of one piece of the split pattern."""
        if len(self._states) > MAX_STATES:
            self._reset()
        state, out = self._start, []
        for byte in piece:
            following = state.step.get(byte)
            state, emitted = following if following is not None else self._advance(state, byte)
            if emitted:
                out += emitted
        out += state.tail
        return out


class PieceSplitter:
    """Splits texts the way the vocabulary's published pattern does, many characters at once.

    The pattern takes runs of letters, of numbers and of other characters, each
    with one blank before it; English contractions; and runs of white space,
    less the last character if something follows. ``END`` separates texts.
    """

    def __init__(self) -> None:
        self.kinds = np.zeros(END + 1, dtype=np.uint8)
        self.kinds[categories() == "L"] = LETTER
        self.kinds[categories() == "N"] = NUMBER
        self.kinds[WHITE_SPACE] = WHITE
        self.kinds[END] = BORDER

    def starts(self, chars: np.ndarray) -> np.ndarray:
        """Where pieces begin in ``chars``, which begins and ends with END; each END is a piece."""
        kinds = self.kinds[chars]
        start = np.ones(len(chars), dtype=bool)
        start[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == BORDER)
        last_white = np.flatnonzero((kinds[:-1] == WHITE) & (kinds[1:] != WHITE) & (kinds[1:] != BORDER))
        start[last_white] = True
        start[last_white[chars[last_white] == 32] + 1] = False
        quotes = np.flatnonzero((chars[:-1] == 39) & start[:-1] & (kinds[1:] == LETTER))
        for ending in CONTRACTIONS:
            found = quotes
            for k, letter in enumerate(ending, 1):
                found = found[chars[found + k] == ord(letter)]
            start[found + 1] = False
            after = found + len(ending) + 1
            start[after[kinds[after] == LETTER]] = True
        return np.flatnonzero(start)


class BytePairCodec:
    """Text to token ids and back, by the ranks of a vocabulary.

    Pieces seen before are looked up by a 64-bit hash in a table of fixed size,
    for a whole slice of text at once; only the others are encoded, by the transducer or by ``encode_piece``.
    """

    def __init__(self, ranks: dict[bytes, int], encode_piece: Callable[[bytes], Sequence[int]] | None = None):
        self.encode_piece = encode_piece or BytePairTransducer(ranks).piece
        self.splitter = PieceSplitter()
        self._values = random_values()
        self._up, self._down = powers(BASE, 1 << 16), powers(BASE_INVERSE, 1 << 16)
        sizes = np.zeros(max(ranks.values()) + 2, dtype=np.int64)
        for token, i in ranks.items():
            sizes[i + 1] = len(token)
        self._token_at = np.cumsum(sizes)
        self._token_bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), dtype=np.uint8)
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(WORD_SLOTS, dtype=np.uint64)
        self._places = np.zeros(WORD_SLOTS, dtype=np.int32)
        self._sizes = np.zeros(WORD_SLOTS, dtype=np.int32)
        self._ids = np.zeros(1 << 20, dtype="<u4")
        self._used = 0

    def _learn(self, slots: np.ndarray, keys: np.ndarray, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self.encode_piece(x.encode("utf-8", "replace")) for x in pieces]
        sizes = np.array([len(x) for x in encoded])
        flat = np.fromiter(chain.from_iterable(encoded), dtype="<u4", count=int(sizes.sum()))
        while self._used + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used : self._used + len(flat)] = flat
        places = self._used + np.cumsum(sizes) - sizes
        self._keys[slots], self._sizes[slots], self._places[slots] = keys, sizes, places
        self._used += len(flat)
        return places, sizes

    def encode_batch(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text, in order."""
        for group in text_slices(texts):
            yield from self._encode_slice(group)

    def _encode_slice(self, texts: list[str]) -> list[np.ndarray]:
        joined = "".join(texts)
        chars, _ = code_points(texts)
        if len(chars) > len(self._up):
            self._up, self._down = powers(BASE, 2 * len(chars)), powers(BASE_INVERSE, 2 * len(chars))
        starts = self.splitter.starts(chars)
        stops = np.append(starts[1:], len(chars))
        sums = np.zeros(len(chars) + 1, dtype=np.uint64)
        np.cumsum(self._values[chars] * self._up[: len(chars)], out=sums[1:])
        keys = mix((sums[stops] - sums[starts]) * self._down[starts] + (stops - starts).astype(np.uint64))
        is_end = chars[starts] == END
        if self._used > 1 << 24:
            self._forget()
        places, sizes = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        open_ = np.flatnonzero(~is_end)
        slots = (keys[open_] >> np.uint64(43)).astype(np.int64)
        for other in (0, 1):  # a piece is kept in either of two neighbouring slots
            at = slots ^ other
            known = self._keys[at] == keys[open_]
            places[open_[known]], sizes[open_[known]] = self._places[at[known]], self._sizes[at[known]]
            open_, slots = open_[~known], slots[~known]
        if len(open_):
            _, first, again = np.unique(keys[open_], return_index=True, return_inverse=True)
            new = open_[first]
            # The joined text lacks the END characters, one before each text begun so far.
            shift = np.searchsorted(starts[is_end], starts[new])
            pieces = [joined[a:b] for a, b in zip(starts[new] - shift, stops[new] - shift, strict=True)]
            slots = slots[first] ^ (self._keys[slots[first]] != 0)
            new_places, new_sizes = self._learn(slots, keys[new], pieces)
            places[open_], sizes[open_] = new_places[again], new_sizes[again]
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(places - total[:-1], sizes) + np.arange(total[-1])
        cuts = total[np.flatnonzero(is_end)]
        ids = self._ids[at]
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def token_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes of a run of token ids, which may end inside a character."""
        begin = self._token_at[ids]
        sizes = self._token_at[ids + 1] - begin
        total = np.cumsum(sizes)
        at = np.repeat(begin - total + sizes, sizes) + np.arange(total[-1] if len(total) else 0)
        return self._token_bytes[at].tobytes()

    def decode_stream(self, ids: np.ndarray, step: int = 1 << 15) -> Iterator[str]:
        """The text of ``ids``, ``step`` tokens at a time.

        The decoder is a UTF-8 state machine: bytes of an unfinished character wait for the next tokens.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), step):
            yield decoder.decode(self.token_bytes(ids[start : start + step].astype(np.int64)))
        yield decoder.decode(b"", final=True)


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """A rank file's tokens: base64, a blank and the rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=2)
def load_codec(path: str) -> BytePairCodec:
    """The codec of a rank file, one for each Python process."""
    with open(path, "rb") as file:
        return BytePairCodec(parse_ranks(file.read()))


def encode_texts(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over (id, text): the ids of each text as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in text_batches(batches, 500):
            ids = [x.tobytes() for x in codec.encode_batch(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "token_ids"])

    return run


def decode_ids(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over (id, token_ids): both, and the text they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in text_batches(batches, 500):
            raw = batch.column(1)
            texts = ["".join(codec.decode_stream(np.frombuffer(x.as_buffer(), "<u4"))) for x in raw]
            yield pa.RecordBatch.from_arrays([batch.column(0), raw, pa.array(texts, pa.string())], ["id", "token_ids", "text"])

    return run


def encode_documents(docs: DataFrame, ranks_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``token_ids`` (little-endian 32-bit integers) of every row.

    A null text counts as empty and has no tokens; every row, repeated or not, gives one row.
    """
    rows = spread(docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")))
    return rows.mapInArrow(encode_texts(ranks_path), "id long, token_ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encode_documents`` with the ``text`` that their ids decode to."""
    return encoded.mapInArrow(decode_ids(ranks_path), "id long, token_ids binary, text string")


def encode_and_decode(docs: DataFrame, ranks_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """What ``encode_documents`` and then ``decode_documents`` give, in one Python process for each task.

    The vocabulary and its tables are then in memory once instead of twice.
    """
    encode, decode = encode_texts(ranks_path), decode_ids(ranks_path)
    rows = spread(docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")))
    return rows.mapInArrow(lambda batches: decode(encode(batches)), "id long, token_ids binary, text string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and give the digests of both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_and_decode(read_table(spark, data_dir, "documents"), path).select(
        F.col("id").alias("doc_id"),
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
