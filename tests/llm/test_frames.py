"""Key filters of every size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from qalam.llm import frames
from qalam.llm.exact_dedup import deduplicate, mark_duplicates
from qalam.llm.frames import key_filter, with_possible_keys


def _passing(spark, wanted, n):
    others = spark.range(n).select((-F.col("id") - 1).alias("id"), F.lit("x").alias("_found"))
    return with_possible_keys(others, F.xxhash64("id"), wanted, "may").where("may").count()


def test_filter_grows_with_its_keys(spark):
    keys = spark.range(9_000_000).select(F.xxhash64("id").alias("key"))
    wanted = key_filter(keys, "key")
    assert _passing(spark, wanted, 100_000) < 10_000
    present = spark.range(0, 9_000_000, 1000)
    assert with_possible_keys(present, F.xxhash64("id"), wanted, "may").where("not may").count() == 0


def test_more_keys_than_a_filter_may_hold_are_joined(spark, monkeypatch):
    monkeypatch.setattr(frames, "MOST_BITS", 1 << 15)
    wanted = key_filter(spark.range(10_000).select(F.xxhash64("id").alias("key")), "key")
    assert wanted.bitmap is None and _passing(spark, wanted, 1000) == 0
    rows = spark.range(-5, 5).withColumn("key", F.when(F.col("id") % 2 == 0, F.xxhash64("id")))
    got = {r.id: r.may for r in with_possible_keys(rows, F.col("key"), wanted, "may").collect()}
    assert got == {i: i % 2 == 0 and i >= 0 for i in range(-5, 5)}


@pytest.mark.parametrize("most_bits", [1, 1 << 31])
def test_duplicates_do_not_depend_on_the_kind_of_filter(spark, monkeypatch, most_bits):
    monkeypatch.setattr(frames, "MOST_BITS", most_bits)
    docs = spark.createDataFrame([(1, "Same"), (2, "same"), (3, "sama"), (4, None), (5, ""), (6, "other")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in mark_duplicates(docs).collect()} == {1: 2, 2: 2, 3: 3, 4: 5, 5: 5, 6: 6}
    assert sorted(r.doc_id for r in deduplicate(docs).collect()) == [2, 3, 5, 6]
