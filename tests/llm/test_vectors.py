"""Nearest neighbours against all comparisons, and whitening against the covariance matrix."""

from __future__ import annotations

import os

import numpy as np
import pytest

from qalam.llm import nearest as nn
from qalam.llm.bidiagonal import right_singular
from qalam.llm.nearest import nearest, nearest_embeddings
from qalam.llm.whitening import whiten, whitened_embeddings
from qalam.sources.tables import read_table


def _vectors(rng, n, width=6):
    """Made-up vectors of different lengths, with repeats among them."""
    base = rng.normal(size=(n, width)) * rng.choice([0.1, 1, 5], size=(n, 1))
    base[n // 2 :] = base[rng.integers(0, n // 4, n - n // 2)]
    return base


def _brute(queries, vectors, k):
    out = {}
    for q, a in queries.items():
        scored = sorted((-(np.array(a) * np.array(b)).sum(), i) for i, b in vectors.items() if i != q)
        out[q] = [i for _, i in scored[:k]]
    return out


def _usable(rows):
    good = {i: v for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    return good


@pytest.mark.parametrize("shard", [150, 10_000])
def test_search_equals_all_comparisons(spark, monkeypatch, shard):
    monkeypatch.setattr(nn, "LEAF", 8)
    vectors = dict(enumerate(_vectors(np.random.default_rng(2), 600).tolist()))
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    rows = nearest(df.where("vec_id % 7 = 0"), df, k=9, rows_per_shard=shard).orderBy("query_id", "rank").collect()
    got = {}
    for r in rows:
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == _brute({i: v for i, v in vectors.items() if i % 7 == 0}, vectors, 9)


def test_greater_factor_finds_less_but_most(spark, monkeypatch):
    monkeypatch.setattr(nn, "LEAF", 8)
    rng = np.random.default_rng(4)
    # Clustered, as embeddings are.
    data = rng.normal(size=(20, 5))[rng.integers(0, 20, 1000)] + 0.1 * rng.normal(size=(1000, 5))
    df = spark.createDataFrame(list(enumerate(data.tolist())), "vec_id long, embedding array<double>")
    want = _brute(dict(list(enumerate(data))[:50]), dict(enumerate(data)), 5)
    found = {}
    for r in nearest(df.where("vec_id < 50"), df, k=5, factor=1.5).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert sum(len(found[q] & set(w)) for q, w in want.items()) >= 0.9 * 250


def test_search_leaves_out_what_has_no_direction(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, []),
            (20, [0.5, 0.5]), (6, [2.0, 1.0]), (7, [2.0, -1.0]), (8, [1.0, 2.0, 3.0]), (9, [float("inf"), 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, rank string")
    got = [tuple(r) for r in nearest(df.where("vec_id % 20 < 3"), df).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 6, 2.0), (0, 2, 7, 2.0), (0, 3, 20, 0.5), (20, 1, 6, 1.5), (20, 2, 0, 0.5), (20, 3, 7, 0.5)]
    assert nearest(df.limit(0), df).collect() == [] == nearest(df, df.limit(0)).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_embeddings(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    vectors = _usable([tuple(r) for r in read_table(spark, data, "embeddings").select("vec_id", "embedding").collect()])
    got = {}
    for r in nearest_embeddings(spark, data).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == _brute({i: v for i, v in vectors.items() if i % 20 == 0}, vectors, 20)


def _check_whitening(rows, got, components=16):
    x = {i: np.floor(np.array(v, dtype=float) * 64).astype(int) + 1_000_000 for i, v in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    width = min(components, int((values > 1e-9 * values[0]).sum()))
    assert len(got) == len(rows) * width
    by_id = {}
    for r in got:
        by_id.setdefault(r.vec_id, {})[r.component] = r
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - total) ** 2).sum())
        assert np.isclose(r.explained, values[r.component - 1] / np.trace(covariance), rtol=1e-9)
        assert r.identity_error < 1e-9
    ids = sorted(by_id)
    z = np.array([[by_id[i][c].whitened for c in range(1, width + 1)] for i in ids])
    whitened_fit = {tuple(x[i]): z[k] for k, i in enumerate(ids)}
    z_fit = np.array([whitened_fit[tuple(f)] for f in fit])
    assert np.allclose(z_fit.T @ z_fit / n, np.eye(width), atol=1e-9)
    # Each coordinate's products with the centred entries are sqrt(value) times a unit eigenvector.
    loadings = centred.T @ z_fit / n
    assert np.allclose(covariance @ loadings, loadings * values[:width], atol=1e-8 * values[0] ** 1.5)
    assert np.allclose(np.linalg.norm(loadings, axis=0), np.sqrt(values[:width]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whitened_embeddings(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    rows = [tuple(r) for r in read_table(spark, data, "embeddings").select("vec_id", "embedding").collect()]
    rows = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    _check_whitening(rows, whitened_embeddings(spark, data).collect())


def test_whitening_of_odd_vectors(spark):
    rng = np.random.default_rng(8)
    flat = rng.normal(size=(60, 3)) @ rng.normal(size=(3, 5))  # five entries, three directions before rounding
    rows = [(k, v) for k, v in enumerate(np.vstack([flat, flat[:20]]).tolist())]
    bad = [(100, None), (101, [None] * 5), (102, [float("inf")] * 5), (103, []), (104, [1.0]), (105, [1e300] * 5)]
    df = spark.createDataFrame([(*r, 1) for r in rows + bad], "vec_id long, embedding array<double>, n int")
    _check_whitening(rows, whiten(df).collect())
    assert whiten(df.where("vec_id = 3")).collect() == [] == whiten(df.limit(0)).collect()
    assert whiten(df.where("vec_id >= 100 AND vec_id < 104")).collect() == []


@pytest.mark.parametrize("case", ["random", "graded", "isotropic", "low rank", "zero"])
def test_right_singular_vectors(case):
    rng = np.random.default_rng(6)
    a = {
        "random": rng.normal(size=(90, 40)), "graded": rng.normal(size=(90, 20)) * np.logspace(0, -8, 20),
        "isotropic": 3 * np.linalg.qr(rng.normal(size=(12, 12))).Q, "low rank": rng.normal(size=(50, 3)) @ rng.normal(size=(3, 9)),
        "zero": np.zeros((9, 9)),
    }[case]
    values, vectors = right_singular(np.linalg.qr(a).R, 16)
    want = np.linalg.svd(a, compute_uv=False)
    assert np.allclose(np.sqrt(values), want, atol=1e-7 * want[0] if case == "low rank" else 1e-13 * (1 + want[0]), rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-10)
    assert np.allclose(a.T @ (a @ vectors), vectors * values[: vectors.shape[1]], atol=1e-12 * (1 + want[0] ** 2))
