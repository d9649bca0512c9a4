"""The curated corpus and what is built on it, monthly additions, and the detector's upkeep."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from qalam.operators import models as mo
from qalam.operators.curation import curated_texts, labelled_candidates
from qalam.operators.keywords import keywords
from qalam.operators.tracing import trace_sources
from qalam.plans import corpus, curation, detection, statistics, upkeep
from qalam.plans.workspace import Workspace
from qalam.session import new_run_dir
from qalam.sources.deliveries import DeliveredCorpus

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_curated_corpus_equals_plain_python(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    records = {r.record_id: r for r in corpus.merged_rows(spark, data).collect()}
    human, texts = {}, []
    for r in sorted(records.values(), key=lambda r: (r.generated_at, r.record_id)):
        if (r.original_abstract or "").strip():
            human[r.paper_id] = (r.paper_id, r.record_id, "human", None, r.original_abstract)
        if (r.allam_generated_abstract or "").strip():
            texts.append((r.paper_id, r.record_id, "ai", r.method, r.allam_generated_abstract))
    texts += human.values()
    seen = collections.defaultdict(set)
    for paper, _, label, _, text in texts:
        seen[text].add((paper, label))
    sides = {t: (len({p for p, _ in s}), len({x for _, x in s})) for t, s in seen.items()}
    want = {t for t in texts if sides[t[4]] == (1, 1)}
    rows = curation.curated_detection_corpus(spark, data).collect()
    assert len(rows) == len(want) and {tuple(r)[:5] for r in rows} == want
    splits = collections.defaultdict(set)
    for r in rows:
        splits[r.paper_id].add(r.split)
    assert all(len(s) == 1 for s in splits.values())
    aside = spark.read.parquet(Workspace.of(spark, data).stage("curated_set_aside", None))
    assert {tuple(r) for r in aside.collect()} == set(texts) - want


def test_contradictory_texts_are_set_aside(spark):
    day = dt.datetime(2024, 3, 1)
    rows = [
        (1, 10, "polishing", "own words", "machine words", day),
        (2, 10, "title", "later words", "shared words", day + dt.timedelta(1)),
        (3, 11, "title", "shared words", "x", day),
        (4, 12, "title", " ", "x", day),
        (5, 13, "title", None, None, day),
    ]
    schema = "record_id long, paper_id long, method string, original_abstract string, allam_generated_abstract string, generated_at timestamp"
    kept, aside = curated_texts(labelled_candidates(spark.createDataFrame(rows + rows[:2], schema)))
    assert sorted((r.record_id, r.label, r.text) for r in kept.collect()) == [
        (1, "ai", "machine words"), (2, "human", "later words"),
    ]
    assert sorted((r.record_id, r.label) for r in aside.collect()) == [(2, "ai"), (3, "ai"), (3, "human"), (4, "ai")]


def test_keywords_equal_brute_force(spark):
    texts = {1: "a b b c , 12", 2: "a c c d", 3: "a", 4: "", 5: ", 7", **{k: f"a w{k}" for k in range(6, 300)}}
    df = spark.createDataFrame(list(texts.items()), "id long, cleaned string")
    words = {k: [w for w in t.split(" ") if any(c.isalpha() for c in w)] for k, t in texts.items()}
    size = sum(t != "" for t in texts.values())
    df_of = collections.Counter(w for ws in words.values() for w in set(ws))
    want = set()
    for k, ws in words.items():
        scored = [(-round(n * math.log((size + 1) / (df_of[w] + 1)), 6), w) for w, n in collections.Counter(ws).items()]
        want |= {(k, i, w, -s) for i, (s, w) in enumerate(sorted(scored)[:2], 1)}
    assert {tuple(r) for r in keywords(df, "id", "cleaned", k=2).collect()} == want


@FOLDERS
def test_reworded_texts_name_their_source(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    merged = corpus.merged_rows(spark, data)
    has_original = {r[0] for r in merged.where("trim(original_abstract) <> ''").select("paper_id").collect()}
    paper = {r.record_id: r.paper_id for r in merged.collect()}
    rows = curation.trace_machine_texts(spark, data).collect()
    assert len({r.record_id for r in rows}) == len(rows)
    polished = [r for r in rows if r.method == "polishing" and paper[r.record_id] in has_original]
    titled = [r for r in rows if r.method == "title"]
    assert sum(r.source_paper_id == paper[r.record_id] for r in polished) >= 0.95 * len(polished)
    assert sum(r.source_paper_id is not None for r in titled) <= 0.05 * len(titled)


def test_stock_phrases_name_no_source(spark):
    originals = [(k, f"in this study we x{k} y{k} z{k} v{k}") for k in range(8)] + [(9, "in this study we x3 y3 z3 v3")]
    texts = [("a", "x3 y3 z3 v3 and more"), ("b", "in this study we show"), ("c", ""), ("d", None), ("e", "x1 y1")]
    got = trace_sources(
        spark.createDataFrame(texts, "id string, cleaned_text string"),
        spark.createDataFrame(originals, "paper long, cleaned_text string"), "id", "paper", stock_phrase=5,
    )
    assert [tuple(r) for r in got.collect()] == [("a", 3)]


@FOLDERS
def test_months_add_up_to_the_corpus(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    rows = sorted(curation.incremental_corpus_update(spark, data).collect())
    total = statistics.vocabulary_richness(spark, data).first()
    assert sum(r.records for r in rows) == corpus.merged_rows(spark, data).count()
    assert (sum(r.words for r in rows), rows[-1].types_so_far) == (total.total_tokens, total.total_types)
    running = 0
    for r in rows:
        running += r.new_types
        assert r.types_so_far == running and r.month.day == 1
    stored = curation.corpus_by_month(Workspace.of(spark, data)).word_counts()
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, statistics.word_frequency(spark, data).collect()))


def test_a_batch_delivered_again_replaces_the_earlier_one(spark):
    store = DeliveredCorpus(spark, new_run_dir(spark, "store"), "clean")
    assert curation.growth(store).collect() == []
    cleaned = []

    def add(month, *texts):
        def clean(rows):
            cleaned.append(month)
            return rows.withColumn("clean", F.lower("text"))

        store.add(month, spark.createDataFrame([(t,) for t in texts], "text string"), clean)

    add("2024-02-01", "A b", "b")
    add("2024-03-01", "b C", None)
    add("2024-04-01", "")
    want = [("2024-02-01", 2, 3, 2, 2), ("2024-03-01", 2, 2, 1, 3), ("2024-04-01", 1, 0, 0, 3)]
    report = lambda: [(str(r[0]), *r[1:]) for r in sorted(curation.growth(store).collect())]
    assert report() == want
    add("2024-02-01", "A b", "b")
    assert report() == want
    add("2024-02-01", "d")
    assert report() == [("2024-02-01", 1, 1, 1, 1), ("2024-03-01", 2, 2, 2, 3), ("2024-04-01", 1, 0, 0, 3)]
    assert cleaned == ["2024-02-01", "2024-03-01", "2024-04-01", "2024-02-01", "2024-02-01"]


def test_retrained_detector_is_judged_by_later_submissions(spark, sf001):
    saved, retrained = upkeep.retrain_detector(spark, sf001).collect()
    events = {r.event_id: r for r in spark.read.parquet(f"{sf001}/incoming_abstracts.parquet").collect()}
    cutoff = dt.datetime(2025, 3, 1)
    late = {k for k, r in events.items() if r.event_time >= cutoff}
    told = [r for r in detection.batch_score_incoming(spark, sf001).collect() if r.event_id in late]
    assert saved.rows == retrained.rows == len(late) > 0
    assert saved.accuracy == pytest.approx(sum(r.prediction == r.label for r in told) / len(told))
    early = sum(bool((r.text or "").strip()) for k, r in events.items() if k not in late)
    assert 0 < retrained.train_documents - saved.train_documents <= early
    better = retrained.weighted_f1 > saved.weighted_f1
    ws = Workspace.of(spark, sf001)
    name = "models/detect_retrained_20250301T000000000000" if better else "models/detect_forest"
    assert upkeep.detector_in_use(spark, sf001).uid == PipelineModel.load(ws.stage(name, None)).uid


def test_without_later_submissions_the_saved_detector_stays(spark, sf0001):
    end = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    rows = upkeep.retrain_detector(spark, sf0001, end).collect()
    assert [(r.rows, r.accuracy, r.weighted_f1) for r in rows] == [(0, None, None)] * 2
    saved = PipelineModel.load(detection.detector_path(Workspace.of(spark, sf0001), "forest"))
    assert upkeep.detector_in_use(spark, sf0001, end).uid == saved.uid


def test_cross_method_detection(spark, sf001):
    rows = upkeep.cross_method_detection(spark, sf001).collect()
    assert {(r.trained_on, r.tested_on) for r in rows} == {
        (a, b) for a in ("polishing", "title", "content") for b in ("polishing", "title", "content")
    }
    assert len({(r.tested_on, r.human_rows, r.ai_rows) for r in rows}) == 3
    for r in rows:
        if r.trained_on == r.tested_on:
            right = r.human_rows - r.false_alarms + r.caught
            assert right > max(r.human_rows, r.ai_rows)


@FOLDERS
def test_contributions_add_up_to_the_verdict(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    rows = upkeep.explain_submission_scores(spark, data).collect()
    assert len({(r.event_id, r.word) for r in rows}) == len(rows)
    sums, amounts = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        sums[r.event_id] += r.contribution
        amounts[r.word].append(r.contribution / r.occurrences)
    assert all(max(a) - min(a) < 1e-9 for a in amounts.values())
    model = PipelineModel.load(detection.detector_path(Workspace.of(spark, data), "logistic"))
    events = spark.read.parquet(f"{data}/incoming_abstracts.parquet").dropDuplicates(["event_id"])
    scored = model.transform(events).select("event_id", F.col(mo.PREDICTED).alias("told"), F.size("terms").alias("n")).collect()
    assert {r.event_id for r in scored if r.n > 0} == set(sums)
    flagged = [sums[r.event_id] for r in scored if r.told == "ai"]
    passed = [sums[r.event_id] for r in scored if r.told == "human"]
    assert flagged and passed and min(flagged) > max(passed)
