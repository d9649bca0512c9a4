"""Word shingles as 64-bit hashes, and MinHash signatures over them, in numpy.

Texts are lower-cased for A-Z only and split at ASCII white space. A text's
shingles are its runs of ``width`` words; a shorter text has one shingle, its
whole word sequence, and a text without words has none. Words and shingles are
hashed to 64 bits, so two different shingles of one pair of texts are mistaken
for each other with a probability of about 1 in 10**12 even at a million words.

Work runs over slices of a few megabytes, so memory does not follow the size of
an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SLICE_BYTES = 1 << 18
LANE = 1 << 15

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class ShingleHasher:
    """Hashes the shingles of many texts at once.

    A word's hash is a polynomial over its bytes, read off running sums of the
    whole slice, so no Python loop touches single words.
    """

    def __init__(self, width: int):
        self.width = width
        self._up = powers(BASE, 1 << 16)
        self._down = powers(BASE_INVERSE, 1 << 16)
        rng = np.random.Generator(np.random.PCG64(width))
        self._place = rng.integers(0, 2**63, width, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def _reserve(self, n: int) -> None:
        if n > len(self._up):
            self._up, self._down = powers(BASE, 2 * n), powers(BASE_INVERSE, 2 * n)

    def _words(self, buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start offsets and hashes of the words of ``buffer``, which begins and ends with a space."""
        space = _IS_SPACE[buffer]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]
        self._reserve(len(buffer) + 1)
        sums = np.zeros(len(buffer) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[buffer] * self._up[: len(buffer)], out=sums[1:])
        lengths = (ends - starts).astype(np.uint64)
        return starts, mix((sums[ends] - sums[starts]) * self._down[starts] + lengths)

    def slices(self, texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (index of first text, shingle hashes, offsets per text) slice by slice."""
        first, parts, size = 0, [], 0
        for i, text in enumerate(texts):
            raw = (text or "").encode("utf-8", "surrogatepass").translate(LOWER)
            parts.append(raw)
            size += len(raw) + 1
            if size >= SLICE_BYTES:
                yield first, *self._slice(parts)
                first, parts, size = i + 1, [], 0
        if parts:
            yield first, *self._slice(parts)

    def _slice(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        buffer = np.frombuffer(b" " + b" ".join(parts) + b" ", dtype=np.uint8)
        begins = np.cumsum([1] + [len(p) + 1 for p in parts])
        starts, words = self._words(buffer)
        first_word = np.searchsorted(starts, begins)
        n_words = np.diff(first_word)
        n_shingles = np.where(n_words >= self.width, n_words - self.width + 1, np.minimum(n_words, 1))
        offsets = np.concatenate([[0], np.cumsum(n_shingles)])
        at = np.repeat(first_word[:-1] - offsets[:-1], n_shingles) + np.arange(offsets[-1])
        short = np.repeat(n_words < self.width, n_shingles)
        padded = np.concatenate([words, np.zeros(self.width, dtype=np.uint64)])
        out = np.zeros(len(at), dtype=np.uint64)
        left = np.repeat(n_words, n_shingles)
        for k in range(self.width):
            term = padded[at + k] * self._place[k]
            if short.any():
                term[short & (left <= k)] = 0
            out += term
        return mix(out), offsets

    def sets(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The sorted distinct shingle hashes of each text, in order."""
        for _, hashes, offsets in self.slices(texts):
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                yield np.unique(hashes[a:b])


class MinHasher:
    """MinHash signatures from ``n`` universal hash functions (odd multipliers, top 32 bits)."""

    def __init__(self, n: int, seed: int = 1):
        rng = np.random.Generator(np.random.PCG64(seed))
        self.factors = rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row of 32-bit minima per text; texts without shingles get all ones."""
        filled = np.flatnonzero(np.diff(offsets) > 0)
        out = np.full((len(offsets) - 1, len(self.factors)), 0xFFFFFFFF, dtype=np.uint32)
        at = 0
        while at < len(filled):
            start = offsets[filled[at]]
            end = max(at + 1, int(np.searchsorted(offsets[filled + 1], start + LANE, "right")))
            rows = filled[at:end]
            lane = hashes[start : offsets[rows[-1] + 1]]
            cuts = offsets[rows] - start
            for k, factor in enumerate(self.factors):
                out[rows, k] = np.minimum.reduceat(lane * factor, cuts) >> np.uint64(32)
            at = end
        return out


@lru_cache(maxsize=4)
def shingle_hasher(width: int) -> ShingleHasher:
    """One hasher for each Python process, since its tables take a moment to fill."""
    return ShingleHasher(width)
