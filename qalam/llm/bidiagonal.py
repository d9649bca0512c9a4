"""Singular values and right singular vectors of a small triangular matrix, with high relative accuracy.

Householder reflections make the matrix bidiagonal. The qd algorithm with
shifts (dqds) then finds its squared singular values, and a twisted
factorisation gives the vector of each.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and ``right``: ``matrix @ right`` has the bidiagonal matrix's singular values and vectors."""
    a = np.array(matrix, dtype=float)
    n = a.shape[1]
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 1:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(q: np.ndarray, e: np.ndarray, shifted: float = 0.0) -> list[float]:
    """Squared singular values, in any order, from the squares of diagonal and upper diagonal (dqds).

    Every pass subtracts a shift that is proven to lie below the smallest value
    left, so all numbers stay positive and nothing cancels.
    """
    q, e = list(map(float, q)), list(map(float, e))
    found: list[float] = []
    while q:
        n = len(q)
        small = [k for k in range(n - 1) if e[k] <= EPS**2 * (shifted + q[k])]
        if n == 1 or small:
            if n == 1:
                return [*found, shifted + q[0]]
            k = small[-1] + 1
            found += squared_singular_values(q[k:], e[k:], shifted)
            q, e = q[:k], e[: k - 1]
            continue
        bound = _below_smallest(q, e)
        # A bolder shift is tried first; a negative number shows that it was too great.
        least = bound[1]
        for shift in (0.9 * least, 0.5 * least, bound[0], 0.0):
            if shift < bound[0] and shift:
                continue
            after = _pass(q, e, shift)
            if after is not None:
                break
        q, e = after
        shifted += shift
    return found


def _below_smallest(q: list[float], e: list[float]) -> tuple[float, float]:
    """A lower and an upper bound of the smallest squared singular value."""
    d, inverse, least = q[0], 0.0, q[0]
    for k in range(len(e)):
        if d <= 0:
            return 0.0, 0.0
        inverse += 1 / d
        d *= q[k + 1] / (d + e[k])
        least = min(least, d)
    return (0.0, 0.0) if d <= 0 else ((1 - 4 * len(q) * EPS) / (inverse + 1 / d), least)


def _pass(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One qd transformation, or None if ``shift`` exceeds the smallest squared singular value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        new_q.append(d + e[k])
        ratio = q[k + 1] / new_q[-1]
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """The unit right singular vector of a bidiagonal matrix for one squared singular value.

    The shifted matrix is factorised from the top and from the bottom; where
    the two meet with the smallest remainder, the vector is largest and starts.
    """
    n = len(diagonal)
    square = diagonal**2
    product, ratio = diagonal[:-1] * upper, upper / diagonal[:-1]
    tiny = EPS**2 * max(square.max(), value)
    top, lower = np.empty(n), np.empty(n - 1)
    top[0] = -value
    for k in range(n - 1):
        pivot = square[k] + top[k]
        lower[k] = product[k] / (pivot if abs(pivot) > tiny else tiny)
        top[k + 1] = lower[k] * ratio[k] * top[k] - value
    bottom, above = np.empty(n), np.empty(n - 1)
    bottom[-1] = square[-1] - value
    for k in range(n - 2, -1, -1):
        pivot = upper[k] ** 2 + bottom[k + 1]
        pivot = pivot if abs(pivot) > tiny else tiny
        above[k] = product[k] / pivot
        bottom[k] = bottom[k + 1] * square[k] / pivot - value
    start = int(np.argmin(np.abs(top + bottom + value)))
    vector = np.zeros(n)
    vector[start] = 1.0
    for k in range(start - 1, -1, -1):
        vector[k] = -lower[k] * vector[k + 1]
    for k in range(start, n - 1):
        vector[k + 1] = -above[k] * vector[k]
    return vector / np.linalg.norm(vector)


def right_singular(triangle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, greatest first, and the right vectors of the first ``count``, as columns.

    Where values all but coincide, their vectors are made orthogonal to each other.
    """
    diagonal, upper, right = bidiagonalise(triangle)
    n, scale = len(diagonal), np.abs(diagonal).max(initial=0.0) + np.abs(upper).max(initial=0.0)
    diagonal = np.where(np.abs(diagonal) > EPS * scale, diagonal, EPS * scale)
    breaks = [0, *(np.flatnonzero(np.abs(upper) <= EPS * scale) + 1), n]
    pairs = []
    for start, end in zip(breaks, breaks[1:]):
        values = squared_singular_values(diagonal[start:end] ** 2, upper[start : end - 1] ** 2)
        pairs += [(value, start, end) for value in values]
    pairs.sort(key=lambda p: -p[0])
    vectors = np.zeros((n, min(count, n)))
    for k, (value, start, end) in enumerate(pairs[:count]):
        vectors[start:end, k] = twisted_vector(diagonal[start:end], upper[start : end - 1], value) if end - start > 1 else 1.0
        for _ in range(2):
            close = [j for j in range(k) if pairs[j][0] - value <= 1e-6 * pairs[j][0]]
            vectors[:, k] -= vectors[:, close] @ (vectors[:, close].T @ vectors[:, k])
        vectors[:, k] /= np.linalg.norm(vectors[:, k])
    return np.array([p[0] for p in pairs]), right @ vectors
