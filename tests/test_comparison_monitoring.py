"""Reports on how the two kinds of abstract differ, how the corpus drifts, and how detectors are tuned."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import unicodedata

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from qalam.operators import contrast
from qalam.operators import metrics as me
from qalam.operators import tuning as tu
from qalam.plans import comparison, corpus, detection, monitoring, statistics, streams
from qalam.plans.workspace import Workspace
from qalam.session import new_run_dir
from qalam.sources import tables

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def _words(text):
    return [w for w in (text or "").split(" ") if w]


def _runs(text, n):
    words = _words(text)
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)}


@FOLDERS
def test_text_reuse_equals_sets(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    texts = {(r.record_id, r.label): r.cleaned_text for r in corpus.cleaned_labelled_text(spark, data).collect()}
    rows = comparison.machine_text_reuse(spark, data).collect()
    assert sorted(r.record_id for r in rows) == sorted({i for i, _ in texts})
    for r in rows:
        for n, own, reused in ((1, r.ai_words, r.reused_words), (3, r.ai_trigrams, r.reused_trigrams)):
            ai, human = (_runs(texts[r.record_id, side], n) for side in ("ai", "human"))
            assert (own, reused) == (len(ai), len(ai & human))


def test_text_reuse_of_short_and_missing_texts(spark):
    rows = [("a b c a b c", "a b c"), ("a b", "a b"), (None, "x"), ("x", None), ("", "")]
    df = spark.createDataFrame(rows, "source string, derived string")
    got = contrast.text_reuse(df, "source", "derived", {"words": 1, "trigrams": 3}).drop("source", "derived")
    assert [tuple(r) for r in got.collect()] == [(3, 3, 1, 1), (2, 2, 0, 0), (1, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]


@FOLDERS
def test_distinctive_words(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    counts = statistics.word_frequency_by_label(spark, data)
    table = collections.defaultdict(dict)
    for r in counts.collect():
        table[r.word][r.label] = r["count"]
    total = {side: sum(t.get(side, 0) for t in table.values()) for side in ("human", "ai")}
    rows = comparison.distinctive_words(spark, data).collect()
    assert {r.word for r in rows} == set(table) and len(rows) == len(table)
    for r in rows:
        a, b = table[r.word].get("human", 0), table[r.word].get("ai", 0)
        share = (a + b) / (total["human"] + total["ai"])
        g2 = 2 * sum(x * math.log(x / (total[side] * share)) for x, side in ((a, "human"), (b, "ai")) if x)
        assert (r.human_count, r.ai_count) == (a, b) and math.isclose(r.log_likelihood, g2, abs_tol=2e-6, rel_tol=1e-9)
        lean = a * total["ai"] - b * total["human"]
        assert r.leans == (None if lean == 0 else "human" if lean > 0 else "ai")
        assert r.log_likelihood >= 0 and (r.leans or r.log_likelihood == 0)
    swapped = counts.withColumn("label", F.when(F.col("label") == "ai", "human").otherwise("ai"))
    other = {None: None, "human": "ai", "ai": "human"}
    got = {r.word: (r.log_likelihood, r.leans) for r in contrast.log_likelihood(swapped, "human", "ai").collect()}
    assert got == {r.word: (r.log_likelihood, other[r.leans]) for r in rows}


@FOLDERS
def test_truncated_machine_texts(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    want = collections.defaultdict(lambda: [0, 0])
    for r in corpus.stack_human_ai(spark, data).where("label = 'ai'").collect():
        usable = bool((r.text or "").strip())
        in_word = usable and (r.text[-1] == "_" or unicodedata.category(r.text[-1])[0] in "LMN")
        want[r.method][0] += usable
        want[r.method][1] += in_word
    for r in comparison.truncated_machine_texts(spark, data).collect():
        usable, cut = want.pop(r.method)
        assert (r.usable_rows, r.cut_off_rows) == (usable, cut) and math.isclose(r.cut_off_share, cut / usable if usable else 0)
    assert not want


@FOLDERS
def test_weekly_drift(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    known = {r.word for r in statistics.word_frequency_by_label(spark, data).select("word").distinct().collect()}
    told = {r.event_id: r.label == r.prediction for r in detection.batch_score_incoming(spark, data).collect()}
    stop = corpus.stop_words(Workspace.of(spark, data))
    incoming = tables.read_table(spark, data, "incoming_abstracts").dropDuplicates(["event_id"])
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in streams.cleaned(incoming, stop).withColumn("day", F.date_format("event_time", "yyyy-MM-dd")).collect():
        day = dt.date.fromisoformat(r.day)
        week = want[day - dt.timedelta(days=day.weekday())]
        words = _words(r.cleaned_text)
        for k, n in enumerate((1, len(words), sum(w not in known for w in words), told[r.event_id])):
            week[k] += n
    got = {r.week: (r.submissions, r.words, r.unseen_words, r.accuracy) for r in monitoring.weekly_drift_report(spark, data).collect()}
    assert set(got) == set(want)
    for week, (n, words, unseen, right) in want.items():
        assert got[week][:3] == (n, words, unseen) and math.isclose(got[week][3], right / n)


def test_words_the_corpus_lacks_are_unseen(spark):
    # Made-up words: only the last one is missing from the vocabulary.
    day = dt.date(2025, 1, 6)
    scored = spark.createDataFrame([(day, "ai", "ai", "w v w new"), (day, "ai", "human", "")], "week date, label string, prediction string, cleaned_text string")
    vocabulary = spark.createDataFrame([("w",), ("v",), ("w",)], "word string")
    assert [tuple(r) for r in monitoring.drift(scored, vocabulary).collect()] == [(day, 2, 4, 1, 0.5)]


def test_accuracy_by_journal(spark, sf001):
    rows = detection.detect_human_ai_forest(spark, sf001).collect()
    codes = {r.record_id: (r.journal_code or "").strip().lower() or None for r in corpus.merged_rows(spark, sf001).collect()}
    want = collections.defaultdict(list)
    for r in rows:
        want[codes[r.record_id]].append(r.label == r.prediction)
    got = monitoring.detector_by_journal(spark, sf001).collect()
    assert {r.journal: r.rows for r in got} == {j: len(x) for j, x in want.items()} and len(got) == len(want)
    assert all(math.isclose(r.accuracy, sum(want[r.journal]) / r.rows) for r in got)


def test_grouped_metrics_equal_those_of_each_group(spark):
    rows = [(g, "abc"[k % 3], "abn"[k % (3 + g) % 3] if k % 7 else None) for g in (0, 1) for k in range(40)]
    pred = spark.createDataFrame(rows, "g int, label string, prediction string")
    for r in me.grouped_metrics(pred, ["g"], "label", "prediction").collect():
        one = me.evaluation_metrics(pred.where(F.col("g") == r.g), "label", "prediction").first()
        assert r.rows == one.pairs and math.isclose(r.accuracy, one.accuracy) and math.isclose(r.weighted_f1, one.weighted_f1)


def test_cross_validation_holds_out_whole_papers(spark, sf001, monkeypatch):
    seen = []
    fit = tu.mo.fit_vector_classifiers

    def spy(train, *rest):
        if "fold" in train.columns:
            seen.append({r.fold for r in train.select("fold").distinct().collect()})
        return fit(train, *rest)

    monkeypatch.setattr(tu.mo, "fit_vector_classifiers", spy)
    results = detection.cross_validate_detector(spark, sf001).collect()
    assert seen == [{1, 2}, {0, 2}, {0, 1}]
    docs = corpus.cleaned_labelled_text(spark, sf001).where("cleaned_text != ''")
    assert {p for p in (r.penalty for r in results)} == {0.0, 0.01, 0.1} and len(results) == 9
    for penalty in (0.0, 0.01, 0.1):
        assert sum(r.rows for r in results if r.penalty == penalty) == docs.count()
    assert all(r.accuracy > 0.55 for r in results)
    saved = Workspace.of(spark, sf001).stage("models/detect_tuned", lambda path: pytest.fail("the chosen model was not saved"))
    # A made-up text: the saved model starts from raw text.
    told = PipelineModel.load(saved).transform(spark.createDataFrame([("الدراسات",)], "text string")).first()
    assert told.predicted_label in ("human", "ai")


def test_cross_validation_without_other_folds(spark):
    one = spark.createDataFrame([("w v", "ai", 7), ("w", "human", 7)], "text string, label string, paper long")
    row = tu.cross_validate(one, "text", "label", "paper", [0.1]).collect()
    assert [(r.rows, r.accuracy, r.weighted_f1) for r in row] == [(2, 0.0, 0.0)]
    assert tu.cross_validate(one.limit(0), "text", "label", "paper", [0.1]).collect() == []


def test_best_penalty_prefers_the_smaller_of_equals(spark):
    rows = [(0.1, 0, 0.9), (0.1, 1, 0.7), (0.01, 0, 0.8), (0.01, 1, 0.8), (0.0, 0, 0.7), (0.0, 1, 0.8)]
    assert tu.best_penalty(spark.createDataFrame(rows, "penalty double, fold int, accuracy double")) == 0.01


@pytest.mark.parametrize("n, ties", [(1, 1), (99, 1), (100, 1), (101, 1), (250, 4)])
def test_false_alarm_threshold(spark, n, ties):
    scores = [(k // ties) / n for k in range(n)]
    got = tu.false_alarm_threshold(spark.createDataFrame([(s,) for s in scores], "score double"), "score")
    allowed = [t for t in scores if sum(s > t for s in scores) * 100 <= n]
    assert got == min(allowed)


def test_calibrated_detector(spark, sf001):
    rows = {r.split: r for r in detection.calibrate_detector_threshold(spark, sf001).collect()}
    assert set(rows) == {"val", "test"} and rows["val"].threshold == rows["test"].threshold
    assert 0 <= rows["val"].threshold <= 1 and rows["val"].false_alarms * 100 <= rows["val"].human_rows
    ws = Workspace.of(spark, sf001)
    saved = ws.stage("models/detect_calibrated", lambda path: pytest.fail("the threshold was not saved"))
    for split in ("val", "test"):
        flagged = tu.flag(detection.detection_docs(ws, split), saved).dropDuplicates(["record_id", "label"])
        counts = {r.label: (r.n, r.f) for r in flagged.groupBy("label").agg(F.count("*").alias("n"), F.count_if("flagged").alias("f")).collect()}
        r = rows[split]
        assert counts == {"human": (r.human_rows, r.false_alarms), "ai": (r.ai_rows, r.caught)}
    assert rows["test"].caught > 0


def test_no_threshold_without_human_texts(spark):
    assert tu.false_alarm_threshold(spark.createDataFrame([], "score double"), "score") is None


def test_training_matrix_holds_the_stored_weights(spark, sf0001):
    from qalam.plans import modeling

    folder = new_run_dir(spark, "matrix")
    matrix = {r.record_id: r for r in modeling.export_training_matrix(spark, sf0001, folder).collect()}
    assert spark.read.parquet(folder).count() == len(matrix)
    splits = {r.record_id: r.split for r in modeling.split_dataset_job(spark, sf0001).collect()}
    assert {i: r.split for i, r in matrix.items()} == splits
    weights = collections.defaultdict(dict)
    for r in modeling.tfidf_feature_job(spark, sf0001).where("weight != 0").collect():
        weights[r.record_id][r.bucket] = r.weight
    index = {r.method: r.label_index for r in modeling.label_index(spark, sf0001).collect()}
    methods = {r.record_id: r.method for r in corpus.merged_rows(spark, sf0001).collect()}
    for i, r in matrix.items():
        assert len(r.features_vec) == 5000 and {b: w for b, w in enumerate(r.features_vec) if w} == weights[i]
        assert r.label == index.get(methods[i], float(len(index)))
