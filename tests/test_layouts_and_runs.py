"""Results that must not depend on how tables are stored, how rows are dealt, or which process runs."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from qalam.operators import models as mo
from qalam.operators.corpus import preview
from qalam.operators.features import tfidf_pipeline
from qalam.operators.split import assign_split, split_counts
from qalam.operators.wordcount import merge_word_counts
from qalam.plans import streams
from qalam.plans.workspace import RUN_NAME, Workspace
from qalam.session import new_run_dir
from qalam.sources import tables
from qalam.streaming import jobs as js


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001):
    folder = new_run_dir(spark, "folder-table")
    incoming = tables.read_table(spark, sf0001, "incoming_abstracts")
    incoming.repartition(4).write.parquet(tables.table_path(folder, "incoming_abstracts"))
    for source in (folder, sf0001):
        landed = streams.stream_ingest_incoming(spark, source)
        assert landed.count() == incoming.count() > 0
        assert landed.exceptAll(incoming).count() == 0


def test_running_counts_start_from_the_newest_totals(spark, sf0001):
    run = new_run_dir(spark, "test-totals")
    incoming = tables.read_table(spark, sf0001, "incoming_abstracts")
    incoming.repartition(7).write.parquet(f"{run}/in")
    stream = js.file_stream(spark, f"{run}/in", incoming.schema, max_files_per_trigger=1)
    js.running_counts(stream, ["channel"], f"{run}/out", f"{run}/checkpoint", batches_per_total=3)
    # A made-up key among the changes that the totals already cover: it must not be read again.
    spark.createDataFrame([("stale", 9)], "channel string, count long").write.mode("append").parquet(f"{run}/out/changes/batch_id=1")
    counts = js.latest_counts(spark, f"{run}/out", ["channel"], "channel string, count long")
    expected = incoming.groupBy("channel").count()
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, expected.collect()))


def test_forest_does_not_depend_on_the_layout(spark, sf001):
    docs = tables.read_table(spark, sf001, "documents").select("doc_id", "lang", F.substring("text", 1, 300).alias("text"))
    docs = tfidf_pipeline("text").fit(docs).transform(docs).select("doc_id", "lang", "tfidf_features")
    found = []
    for rows in (docs.coalesce(1), docs.repartition(7, "lang")):
        model = mo.fit_vector_classifier(rows, "tfidf_features", "lang", "forest")
        found.append({r.doc_id: r.probability for r in model.transform(docs).select("doc_id", "probability").collect()})
    assert found[0] == found[1]


def test_many_equal_training_rows_are_dealt_out(spark):
    same, other = (Vectors.sparse(4, [1], [2.0]), "a"), (Vectors.dense([0.0, 1.0, 0.0, 3.0]), None)
    few = spark.createDataFrame([same, other, other], ["v", "t"])
    rows = few.join(spark.range(40_000), F.col("t") == "a", "left").select("v", "t")
    laid = mo.in_fixed_order(rows, rows_per_partition=5_000)
    assert sorted((r.t or "", r["count"]) for r in laid.groupBy("v", "t").count().collect()) == [("", 2), ("a", 40_000)]
    sizes = [r["count"] for r in laid.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 4 and max(sizes) <= 15_000


def test_training_rows_are_laid_out_in_small_partitions(spark):
    rows = spark.range(20_000).selectExpr("id", "string(id % 2) t")
    sizes = [r["count"] for r in mo.in_fixed_order(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 6_000


def test_preview_shows_each_key_once_and_keeps_empty_texts(spark):
    rows = [(3, "x" * 50), (1, ""), (1, ""), (2, None), (4, "four")]
    shown = preview(spark.createDataFrame(rows, "id int, t string"), "id").orderBy("id").collect()
    assert [tuple(r) for r in shown] == [(1, ""), (2, None), (3, "x" * 37 + "...")]


def test_split_counts_of_no_documents(spark):
    empty = assign_split(spark.createDataFrame([], "record_id long"))
    assert [tuple(r) for r in split_counts(empty).collect()] == [("all", 0)]


def test_counts_beyond_64_bits_cancel_or_raise(spark):
    big = "99999999999999999999"
    lines = spark.createDataFrame([("a\t2",), (f"a\t{big}",), (f"a\t-{big}",)], "line string")
    assert [tuple(r) for r in merge_word_counts(lines).collect()] == [("a", 2)]
    with pytest.raises(Exception, match="OVERFLOW|out of range"):
        merge_word_counts(lines.limit(2)).collect()


def test_named_run_finds_finished_stages_again(spark, sf0001):
    name, built = new_run_dir(spark, "x").rsplit("-", 1)[1], []

    def build(path: str) -> None:
        built.append(path)
        spark.range(3).write.parquet(path)

    spark.conf.set(RUN_NAME, name)
    try:
        first = Workspace.of(spark, sf0001)
        later = Workspace(spark, sf0001, first.root, lasting=True)  # as another process would make it
        assert first.stage("numbers", build) == later.stage("numbers", build) == built[0]
        assert len(built) == 1 and spark.read.parquet(built[0]).count() == 3
    finally:
        spark.conf.unset(RUN_NAME)
    assert Workspace.of(spark, sf0001).root != first.root
