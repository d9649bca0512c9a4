"""Classifiers, streams and sketches: laws they must keep."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from qalam.operators import models as mo
from qalam.plans import approximate, corpus, detection, modeling, statistics, streams
from qalam.plans.workspace import Workspace
from qalam.session import new_run_dir
from qalam.sources import tables
from qalam.streaming import jobs as js


def _majority_share(rows, label="label"):
    counts = collections.Counter(r[label] for r in rows)
    return max(counts.values()) / sum(counts.values())


@pytest.mark.parametrize("name", ["detect_human_ai_logistic", "detect_human_ai_forest",
                                  "detect_human_ai_svm", "detect_with_stylometry"])
def test_detectors_beat_majority(spark, sf001, name):
    rows = getattr(detection, name)(spark, sf001).collect()
    accuracy = sum(r.label == r.prediction for r in rows) / len(rows)
    assert accuracy > _majority_share(rows)
    assert {r.prediction for r in rows} <= {"human", "ai"}


def test_method_models_predict_seen_methods(spark, sf001):
    seen = {r.method for r in modeling.label_index(spark, sf001).collect()}
    for fn in (modeling.train_baseline_logistic, modeling.train_random_forest, modeling.train_linear_svm_ovr):
        rows = fn(spark, sf001).collect()
        assert rows and {r.prediction for r in rows} <= seen
        assert len({r.record_id for r in rows}) == len(rows)


def test_compare_classifiers_agrees_with_metrics(spark, sf001):
    table = {r.model: r for r in modeling.compare_classifiers(spark, sf001).collect()}
    forest = modeling.evaluation_metrics(spark, sf001).first()
    assert math.isclose(table["forest"].accuracy, forest.accuracy)
    assert len({r.rows for r in table.values()}) == 1
    conf = modeling.confusion_matrix(spark, sf001).collect()
    assert sum(r["count"] for r in conf) == forest.pairs
    diag = sum(r["count"] for r in conf if r.method == r.prediction)
    assert math.isclose(diag / forest.pairs, forest.accuracy)
    classes = modeling.per_class_metrics(spark, sf001).collect()
    weighted = sum(r.f1 * r.support for r in classes) / sum(r.support for r in classes)
    assert math.isclose(weighted, forest.weighted_f1)


def test_forest_repeats_with_seed(spark, sf001):
    ws = Workspace.of(spark, sf001)
    train = modeling.split_rows(ws, "train")
    val = modeling.split_rows(ws, "val")
    a = mo.fit_vector_classifier(train, "tfidf_features", "method", "forest").transform(val)
    b = mo.fit_vector_classifier(train, "tfidf_features", "method", "forest").transform(val)
    key = ["record_id", mo.PREDICTED]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))


def test_save_load_roundtrip(spark, sf001):
    rows = modeling.model_save_load_roundtrip(spark, sf001).collect()
    assert {r.model for r in rows} == {"logistic", "forest", "svm"}
    assert all(r.before == r.after for r in rows)


def test_saved_detector_reads_raw_text(spark, sf001):
    ws = Workspace.of(spark, sf001)
    model = PipelineModel.load(detection.detector_path(ws, "forest"))
    # Made-up inputs: a NULL text and an empty text are scored as empty documents.
    probe = spark.createDataFrame([(1, None), (2, ""), (3, "الدراسات في الجزائر")], "id int, text string")
    out = model.transform(probe).select("id", mo.PREDICTED).collect()
    assert len(out) == 3 and {r[mo.PREDICTED] for r in out} <= {"human", "ai"}


def test_batch_and_stream_detection_agree(spark, sf001):
    batch = {r.event_id: r.prediction for r in detection.batch_score_incoming(spark, sf001).collect()}
    stream = streams.stream_detect_human_ai(spark, sf001).collect()
    incoming = tables.read_table(spark, sf001, "incoming_abstracts").count()
    assert len(stream) == incoming
    assert all(batch[r.event_id] == r.prediction for r in stream)
    counts = streams.stream_prediction_counts(spark, sf001).collect()
    assert sum(r["count"] for r in counts) == incoming


def test_stream_method_scores_equal_batch(spark, sf001):
    ws = Workspace.of(spark, sf001)
    incoming = tables.read_table(spark, sf001, "incoming_abstracts").select("event_id", "method", "text")
    batch = {r.event_id: r.prediction for r in streams.score_methods(ws, incoming).collect()}
    rows = streams.stream_score_abstracts(spark, sf001).collect()
    assert len(rows) == incoming.count()
    assert all(batch[r.event_id] == r.prediction for r in rows)


def test_stream_restart_neither_loses_nor_repeats(spark, sf001):
    source = tables.read_table(spark, sf001, "incoming_abstracts")
    run = new_run_dir(spark, "test-stream")
    landing, out, ckpt = f"{run}/landing", f"{run}/out", f"{run}/ckpt"
    counts_out, counts_ckpt = f"{run}/counts", f"{run}/counts_ckpt"
    first = source.where(F.col("channel") == "portal")
    rest = source.where(F.col("channel") != "portal")
    first.repartition(2).write.parquet(landing)

    def run_once():
        stream = js.file_stream(spark, landing, tables.INCOMING_SCHEMA)
        js.append_to_parquet(stream, out, ckpt)
        words = js.file_stream(spark, landing, tables.INCOMING_SCHEMA).select("channel")
        js.running_counts(words, ["channel"], counts_out, counts_ckpt)

    run_once()
    assert js.read_sink(spark, out, tables.INCOMING_SCHEMA).count() == first.count()
    rest.repartition(3).write.mode("append").parquet(landing)
    run_once()
    run_once()
    got = js.read_sink(spark, out, tables.INCOMING_SCHEMA)
    assert got.count() == source.count()
    assert got.exceptAll(source).count() == 0 and source.exceptAll(got).count() == 0
    latest = {r.channel: r["count"] for r in js.latest_counts(spark, counts_out, ["channel"], "channel string, count bigint").collect()}
    want = {r.channel: r["count"] for r in source.groupBy("channel").count().collect()}
    assert latest == want


def test_stream_test_split_files_law(spark, sf001):
    from qalam.plans import modeling as md

    ws = Workspace.of(spark, sf001)
    test = spark.read.parquet(md.splits_path(ws)).where("split = 'test'")
    model = PipelineModel.load(md.model_path(ws, "forest"))
    batch = model.transform(test).select("method", "prediction")
    run = new_run_dir(spark, "test-landing")
    test.repartition(3).write.parquet(f"{run}/landing")
    query, schema = streams.start_featurized_scoring(
        spark, f"{run}/landing", test.schema, md.model_path(ws, "forest"), f"{run}/out", f"{run}/ckpt"
    )
    query.processAllAvailable()
    query.stop()
    got = js.read_sink(spark, f"{run}/out", schema)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_approx_type_count_within_bound(spark, sf001):
    exact = statistics.vocabulary_richness(spark, sf001).first().total_types
    approx = approximate.approx_type_count(spark, sf001).first().approx_types
    assert abs(approx - exact) <= 0.05 * exact


def test_approx_top_words_bounds(spark, sf001):
    counts = {r.word: r["count"] for r in statistics.word_frequency(spark, sf001).collect()}
    n = sum(counts.values())
    got = {r.word: r.approx_count for r in approximate.approx_top_words(spark, sf001).collect()}
    assert {w for w, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[w] >= 0.005 * n for w in got)
    assert all(abs(c - counts[w]) <= 0.001 * n for w, c in got.items())


def test_approx_vocabulary_richness_bounds(spark, sf001):
    rows = {r.scope: r for r in approximate.approx_vocabulary_richness(spark, sf001).collect()}
    by_label = statistics.word_frequency_by_label(spark, sf001).collect()
    exact_types = {
        "all": len({r.word for r in by_label}),
        "human": sum(1 for r in by_label if r.label == "human"),
        "ai": sum(1 for r in by_label if r.label == "ai"),
    }
    exact_tokens = {"all": sum(r["count"] for r in by_label)}
    assert rows["all"].total_tokens == exact_tokens["all"]
    for scope, t in exact_types.items():
        assert abs(rows[scope].approx_types - t) <= 0.05 * t


def test_approx_vocabulary_richness_empty(spark):
    from qalam.operators import approx as ap

    empty = spark.createDataFrame([], "word string")
    row = ap.approx_distinct(empty, "word").first()
    assert row.total == 0 and row.approx_distinct == 0.0


def test_approx_quantile_ranks(spark, sf001):
    feats = corpus.stylometry_labelled(spark, sf001)
    ws = Workspace.of(spark, sf001)
    has_words = spark.read.parquet(corpus.labelled_features_path(ws)).where("has_words")
    values = collections.defaultdict(list)
    for r in has_words.select("label", *approximate.QUANTILE_FEATURES).collect():
        for f in approximate.QUANTILE_FEATURES:
            values[(r.label, f)].append(float(r[f]))
    assert feats.count() > 0
    for r in approximate.approx_feature_quantiles(spark, sf001).collect():
        vals = sorted(values[(r.label, r.feature)])
        n = len(vals)
        assert r.value in vals
        lo = math.floor((r.q - 0.01) * n)
        hi = math.ceil((r.q + 0.01) * n)
        first = vals.index(r.value) + 1
        last = n - vals[::-1].index(r.value)
        assert first <= hi and last >= lo


def test_stream_tfidf_equals_batch_and_skips_empty_texts(spark, sf001):
    from qalam.functions import text as tx
    from qalam.operators import features as fe
    from qalam.plans import modeling as md

    ws = Workspace.of(spark, sf001)
    incoming = tables.read_table(spark, sf001, "incoming_abstracts").select("event_id", "text")
    cleaned = incoming.withColumn(md.CLEANED, tx.clean_and_stem("text", corpus.stop_words(ws)))
    featurizer = PipelineModel.load(md.corpus_featurizer_path(ws))
    batch = fe.sparse_entries(featurizer.transform(cleaned), ["event_id"], "raw_counts", "tfidf_features")
    batch = batch.withColumn("bucket", F.col("bucket").cast("int"))
    got = streams.stream_tfidf_features(spark, sf001)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    empty_ids = {r.event_id for r in cleaned.where(F.col(md.CLEANED) == "").collect()}
    assert empty_ids, "the incoming table should hold texts that clean to nothing"
    assert not empty_ids & {r.event_id for r in got.select("event_id").distinct().collect()}


def test_incoming_accuracy_recounts_scored_rows(spark, sf001):
    scored = detection.batch_score_incoming(spark, sf001).collect()
    assert len({r.event_id for r in scored}) == len(scored)
    per_channel = collections.defaultdict(list)
    for r in scored:
        per_channel[r.channel].append(r)
    got = {r.channel: r for r in detection.incoming_detection_accuracy(spark, sf001).collect()}
    assert set(got) == set(per_channel)
    for channel, rows in per_channel.items():
        g = got[channel]
        assert g.rows == len(rows)
        assert g.ai_rows == sum(r.label == "ai" for r in rows)
        assert g.predicted_ai == sum(r.prediction == "ai" for r in rows)
        assert math.isclose(g.accuracy, sum(r.label == r.prediction for r in rows) / len(rows))


def test_test_split_row_scores_do_not_depend_on_other_rows(spark, sf001):
    from qalam.plans import modeling as md

    ws = Workspace.of(spark, sf001)
    full = {r.record_id: r.prediction for r in md.score_test_split(spark, sf001).collect()}
    model = PipelineModel.load(md.model_path(ws, "forest"))
    alone = model.transform(md.split_rows(ws, "test").where(F.col("method") == "title"))
    for r in alone.select("record_id", mo.PREDICTED).collect():
        assert full[r.record_id] == r[mo.PREDICTED]


def test_method_from_machine_text_beats_majority(spark, sf001):
    rows = detection.method_from_generated_text(spark, sf001).collect()
    accuracy = sum(r.method == r.prediction for r in rows) / len(rows)
    assert accuracy > _majority_share(rows, "method")


def test_raw_text_training_equals_training_on_stored_cleaning(spark, sf001):
    ws = Workspace.of(spark, sf001)
    raw = mo.fit_text_classifier(detection.detection_docs(ws, "train"), "text", "label", "forest", corpus.stop_words(ws))
    saved = PipelineModel.load(detection.detector_path(ws, "forest"))
    val = detection.detection_docs(ws, "val")
    a = sorted(map(tuple, raw.transform(val).select("record_id", "label", mo.PREDICTED).collect()))
    b = sorted(map(tuple, saved.transform(val).select("record_id", "label", mo.PREDICTED).collect()))
    assert a == b


def test_svm_scores_a_stream_in_micro_batches(spark, sf001):
    from qalam.functions import text as tx
    from qalam.plans import modeling as md

    ws = Workspace.of(spark, sf001)
    featurizer = PipelineModel.load(md.corpus_featurizer_path(ws))
    svm = PipelineModel.load(md.model_path(ws, "svm"))

    def featurize(df):
        return featurizer.transform(df.withColumn(md.CLEANED, tx.clean_and_stem("text", corpus.stop_words(ws))))

    def score(batch):
        return svm.transform(batch).select("event_id", F.col(mo.PREDICTED).alias("prediction"))

    run = new_run_dir(spark, "test-svm-stream")
    stream = featurize(js.file_stream(spark, sf001, tables.INCOMING_SCHEMA, glob="incoming_abstracts.parquet"))
    js.transform_in_batches(stream, score, f"{run}/out", f"{run}/ckpt")
    js.transform_in_batches(stream, score, f"{run}/out", f"{run}/ckpt")
    got = js.read_batches(spark, f"{run}/out", "event_id bigint, prediction string")
    batch = score(featurize(tables.read_table(spark, sf001, "incoming_abstracts")))
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_heavy_hitters_edge_cases(spark):
    from qalam.operators import approx as ap

    empty = spark.createDataFrame([], "word string")
    assert ap.heavy_hitters(empty, "word").count() == 0
    # Made-up words: one holds 60% of the rows, one 1%, the rest are rare.
    rows = [("hot",)] * 600 + [("warm",)] * 10 + [(f"w{i}",) for i in range(390)]
    got = {r.word: r.approx_count for r in ap.heavy_hitters(spark.createDataFrame(rows, "word string"), "word").collect()}
    assert got == {"hot": 600, "warm": 10}
