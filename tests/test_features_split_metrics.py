"""Hashed TF-IDF, the hash split and the metrics, against brute-force Python."""

from __future__ import annotations

import collections
import hashlib
import math
import struct

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from qalam.operators import features as fe
from qalam.operators import metrics as me
from qalam.operators import models as mo
from qalam.operators import split as sp
from qalam.plans import corpus as cp
from qalam.plans import modeling
from qalam.plans.workspace import Workspace


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[: n * 4]):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n * 4:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(term: str) -> int:
    return murmur3_32(term.encode("utf-8")) % fe.NUM_FEATURES


def java_terms(text: str) -> list[str]:
    parts = text.lower()
    for ch in "\t\n\x0b\x0c\r":
        parts = parts.replace(ch, " ")
    pieces = parts.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_bucket_examples(spark):
    assert [bucket(t) for t in ("a", "abc", "abcd", "بحث")] == [1467, 2976, 2100, 156]
    df = spark.createDataFrame([("a abc abcd بحث",)], "t string")
    model = fe.tfidf_pipeline("t").fit(df)
    entries = fe.sparse_entries(model.transform(df), [], "raw_counts")
    assert sorted(r.bucket for r in entries.collect()) == [156, 1467, 2100, 2976]


def test_empty_text_is_an_empty_document(spark):
    df = spark.createDataFrame([("a",), ("",), ("  ",)], "t string")
    model = fe.tfidf_pipeline("t").fit(df)
    rows = {r.t: r.raw_counts.numNonzeros() for r in model.transform(df).collect()}
    assert rows == {"a": 1, "": 0, "  ": 0}


def test_idf_example(spark):
    df = spark.createDataFrame([("a a abc",), ("a",), ("a abcd",)], "t string")
    model = fe.tfidf_pipeline("t").fit(df)
    out = fe.sparse_entries(model.transform(df).limit(1), [], "raw_counts", "tfidf_features").collect()
    weights = {r.bucket: (r.tf, r.weight) for r in out}
    assert weights[1467] == (2.0, 0.0)
    assert math.isclose(weights[2976][1], math.log(2.0))


def test_tfidf_feature_job_brute_force(spark, sf001):
    ws = Workspace.of(spark, sf001)
    docs = (
        spark.read.parquet(cp.features_path(ws))
        .where("fully_cleaned_abstract <> ''")
        .select("record_id", "fully_cleaned_abstract")
        .collect()
    )
    n = len(docs)
    per_doc = {}
    df_count = collections.Counter()
    for r in docs:
        counts = collections.Counter(bucket(t) for t in java_terms(r.fully_cleaned_abstract))
        df_count.update(counts.keys())
        per_doc[r.record_id] = counts
    got = modeling.tfidf_feature_job(spark, sf001).collect()
    assert len(got) == sum(len(c) for c in per_doc.values())
    for r in got:
        tf = per_doc[r.record_id][r.bucket]
        assert r.tf == tf
        assert math.isclose(r.weight, tf * math.log((n + 1) / (df_count[r.bucket] + 1)), rel_tol=1e-12)


def test_idf_weights_fitted_on_train_only(spark, sf001):
    ws = Workspace.of(spark, sf001)
    train = modeling.split_rows(ws, "train").select("fully_cleaned_abstract").collect()
    df_count = collections.Counter()
    for r in train:
        df_count.update({bucket(t) for t in java_terms(r.fully_cleaned_abstract)})
    rows = {r.bucket: r for r in modeling.idf_weights(spark, sf001).collect()}
    assert len(rows) == fe.NUM_FEATURES
    n = len(train)
    for b, r in rows.items():
        assert r.df == df_count.get(b, 0)
        assert math.isclose(r.idf, math.log((n + 1) / (r.df + 1)), rel_tol=1e-12)


def python_split(key: int) -> str:
    h = int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 10000
    return "train" if h < 7000 else "val" if h < 8500 else "test"


def test_split_matches_python_and_ignores_partitioning(spark):
    keys = spark.range(0, 5000).select((F.col("id") * 7919 - 20000).alias("record_id"))
    a = {r.record_id: r.split for r in sp.assign_split(keys).collect()}
    b = {r.record_id: r.split for r in sp.assign_split(keys.repartition(13)).collect()}
    assert a == b
    assert all(python_split(k) == v for k, v in a.items())
    shares = collections.Counter(a.values())
    assert abs(shares["train"] / 5000 - 0.70) < 0.03 and abs(shares["val"] / 5000 - 0.15) < 0.03


def test_split_counts_has_total_without_rows(spark):
    empty = spark.createDataFrame([], "split string")
    assert [tuple(r) for r in sp.split_counts(empty).collect()] == [("all", 0)]


def test_split_dataset_job_laws(spark, sf001):
    splits = modeling.split_dataset_job(spark, sf001).collect()
    assert len({r.record_id for r in splits}) == len(splits)
    assert all(python_split(r.record_id) == r.split for r in splits)
    counts = {r.split: r["count"] for r in modeling.split_counts(spark, sf001).collect()}
    assert counts["all"] == counts["train"] + counts["val"] + counts["test"]
    stored = spark.read.parquet(modeling.splits_path(Workspace.of(spark, sf001)))
    features = spark.read.parquet(cp.features_path(Workspace.of(spark, sf001)))
    assert set(stored.columns) == {*features.columns, "tfidf_features", "split"}


def test_metrics_example(spark):
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 1.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    row = me.evaluation_metrics(df, "label", "prediction").first()
    assert row.pairs == 6
    assert math.isclose(row.accuracy, 0.5)
    assert math.isclose(row.weighted_f1, 7 / 15)
    spark_f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(df)
    assert math.isclose(row.weighted_f1, spark_f1)
    per_class = {r.label: r for r in me.per_class_metrics(df, "label", "prediction").collect()}
    assert per_class[2.0].precision == 0.0 and per_class[2.0].f1 == 0.0


def test_label_index_example(spark):
    train = spark.createDataFrame([("x",), ("x",), ("z",), ("y",)], "m string")
    index = mo.fit_label_index(train, "m")
    probe = spark.createDataFrame([("x",), ("y",), ("z",), ("w",)], "m string")
    got = [r.label_index for r in index.transform(probe).collect()]
    assert got == [0.0, 1.0, 2.0, 3.0]
    table = {r.m: (r.label_index, r.train_rows) for r in mo.label_index_table(train, "m", index).collect()}
    assert table == {"x": (0.0, 2), "y": (1.0, 1), "z": (2.0, 1)}


def test_to_dense_keeps_values(spark):
    df = spark.createDataFrame([("a abc a",)], "t string")
    out = fe.to_dense(fe.tfidf_pipeline("t").fit(df).transform(df), "raw_counts", "dense").first()
    assert out.dense.toArray().tolist() == out.raw_counts.toArray().tolist()
    assert out.dense.toArray()[1467] == 2.0


def test_split_tables_hash_and_random(spark):
    keys = spark.range(0, 2000).withColumnRenamed("id", "record_id")
    hashed = sp.split_tables(keys)
    assert sum(t.count() for t in hashed.values()) == 2000
    assert {r.record_id for r in hashed["val"].collect()} == {
        k for k in range(2000) if python_split(k) == "val"
    }
    drawn = sp.split_tables(keys, method="random")
    assert sum(t.count() for t in drawn.values()) == 2000


def test_tfidf_train_fit_brute_force(spark, sf001):
    ws = Workspace.of(spark, sf001)
    docs = spark.read.parquet(modeling.splits_path(ws)).select("record_id", "split", "fully_cleaned_abstract").collect()
    train = [r for r in docs if r.split == "train"]
    df_count = collections.Counter()
    for r in train:
        df_count.update({bucket(t) for t in java_terms(r.fully_cleaned_abstract)})
    n = len(train)
    per_doc = {r.record_id: (r.split, collections.Counter(bucket(t) for t in java_terms(r.fully_cleaned_abstract))) for r in docs}
    got = modeling.tfidf_train_fit(spark, sf001).collect()
    assert len(got) == sum(len(c) for _, c in per_doc.values())
    for r in got:
        split, counts = per_doc[r.record_id]
        assert r.split == split and r.tf == counts[r.bucket]
        assert math.isclose(r.weight, r.tf * math.log((n + 1) / (df_count.get(r.bucket, 0) + 1)), rel_tol=1e-12)
