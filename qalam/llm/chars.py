"""Texts as arrays of code points, for work on many characters at once."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

# Stands before the first text and after each one; beyond the last code point.
END = 0x110000
SLICE_CHARS = 1 << 18


@lru_cache(maxsize=1)
def categories() -> np.ndarray:
    """The first letter of each code point's Unicode category, and ``_`` for END."""
    return np.array([unicodedata.category(chr(i))[0] for i in range(END)] + ["_"])


@lru_cache(maxsize=1)
def lower_letters() -> np.ndarray:
    """Each letter's lower-case code point, and 0 for every other character."""
    out = np.zeros(END + 1, dtype=np.uint32)
    for i in np.flatnonzero(categories() == "L").tolist():
        low = chr(i).lower()
        out[i] = ord(low) if len(low) == 1 else i
    return out


@lru_cache(maxsize=1)
def random_values() -> np.ndarray:
    """A fixed random 64-bit value for each code point; their sums tell strings apart."""
    return np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, END + 1, dtype=np.uint64)


def text_slices(texts: Sequence[str | None]) -> Iterator[list[str]]:
    """Neighbouring texts, in groups of about ``SLICE_CHARS`` characters; null is empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= SLICE_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' code points with END around each, and where the ENDs are."""
    ends = np.cumsum([0, *map(len, texts)])
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.insert(chars, ends, END), ends + np.arange(len(ends))
