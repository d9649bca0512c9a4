"""Running aggregates, order statistics, rank comparisons and lateness against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from qalam.functions.stylometry import FEATURE_COLUMNS
from qalam.operators import lateness, ordered
from qalam.plans import comparison, corpus, monitoring
from qalam.plans.workspace import Workspace
from qalam.sources import tables


def test_running_sum_and_maximum(spark):
    rng = random.Random(5)
    rows = [(g, v, rng.randrange(100)) for g in ("a", None) for v in rng.sample(range(-500, 500), 200)]
    points = spark.createDataFrame(rows, "g string, v long, n long")
    for combine, plain in ((F.sum, sum), (F.max, max)):
        got = {(r.g, r.v): r.earlier for r in ordered.earlier(points, "v", "n", combine, ["g"]).collect()}
        want = {(g, v): plain(x) if (x := [c for h, w, c in rows if h == g and w < v]) else None for g, v, _ in rows}
        assert got == want


def test_running_sum_of_nothing(spark):
    empty = spark.createDataFrame([], "g string, v long, n long")
    assert ordered.earlier(empty, "v", "n", F.sum, ["g"]).collect() == []


@pytest.mark.parametrize("size", [1, 2, 99, 100, 101, 250])
def test_order_statistics_with_ties(spark, size):
    values = [random.Random(size + k).randrange(40) for k in range(size)]
    points = spark.createDataFrame([("x", v) for v in values], "g string, v int").groupBy("g", "v").count()
    row = ordered.order_statistics(points, "v", "count", ["g"], {"half": "0.5", "most": "0.99", "all": "1"}).first()
    ranked = sorted(values)
    assert (row.half, row.most, row.all) == (ranked[-(-size // 2) - 1], ranked[-(-size * 99 // 100) - 1], ranked[-1])


def _share_of_pairs(low, high):
    won = sum((h > l) + (h == l) / 2 for h in high for l in low)
    return won / len(low) / len(high)


def test_separation_equals_all_pairs(spark):
    rng = random.Random(3)
    rows = [(m, rng.choice(["human", "ai"]), rng.randrange(9) / 4, 1.5) for m in "pq" for _ in range(80)]
    rows += [("one-sided", "human", 1.0, 1.0), ("p", "human", None, 1.5)]
    df = spark.createDataFrame(rows, "method string, label string, x float, constant double")
    got = {(r.method, r.feature): r for r in ordered.separation(df, ["x", "constant"], "label", "human", "ai", ["method"]).collect()}
    assert set(got) == {(m, f) for m in "pq" for f in ("x", "constant")}
    swapped = ordered.separation(df, ["x"], "label", "ai", "human", ["method"])
    back = {r.method: r.separation for r in swapped.collect()}
    for m in "pq":
        side = {k: [r[2] for r in rows if r[:2] == (m, k) and r[2] is not None] for k in ("human", "ai")}
        assert math.isclose(got[m, "x"].separation, _share_of_pairs(side["human"], side["ai"]))
        assert math.isclose(got[m, "x"].separation + back[m], 1)
        assert got[m, "constant"].separation == 0.5
        assert got[m, "x"].human_rows == len(side["human"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stylometry_separation_of_the_corpus(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    rows = spark.read.parquet(corpus.labelled_features_path(Workspace.of(spark, data))).where("has_words").collect()
    got = comparison.stylometry_separation(spark, data).collect()
    assert len(got) == 6 * len({r.method for r in rows})
    for r in got:
        side = {k: [x[r.feature] for x in rows if (x.method, x.label) == (r.method, k)] for k in ("human", "ai")}
        assert math.isclose(r.separation, _share_of_pairs(side["human"], side["ai"])) and r.feature in FEATURE_COLUMNS


def _plain_lateness(rows, allowed):
    """Per channel: rows, median, 99th percentile, maximum, dropped rows; ``rows`` are (channel, event, arrival)."""
    out = {}
    for channel in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == channel]
        delays = sorted((a - e).total_seconds() for _, e, a in own)
        dropped = 0
        for _, e, a in own:
            seen = [x for _, x, b in rows if b < a]
            dropped += bool(seen) and e < max(seen) - dt.timedelta(seconds=allowed)
        n = len(own)
        out[channel] = (n, delays[-(-n // 2) - 1], delays[-(-n * 99 // 100) - 1], delays[-1], dropped)
    return out


@pytest.mark.parametrize("hot_share", [2, 1000])
def test_lateness_with_tied_arrivals(spark, monkeypatch, hot_share):
    monkeypatch.setattr(lateness, "HOT_SHARE", hot_share)
    rng, start = random.Random(11), dt.datetime(2025, 1, 1)
    rows = []
    for k in range(300):
        event = start + dt.timedelta(seconds=rng.randrange(20_000), microseconds=rng.randrange(3))
        # A third of the rows arrives at one instant.
        arrival = start + dt.timedelta(seconds=30_000) if k % 3 == 0 else event + dt.timedelta(seconds=rng.choice([0, 5, 4_000]))
        rows.append((rng.choice(["api", "portal"]), event, arrival))
    df = spark.createDataFrame(rows, "channel string, event_time timestamp, arrival_time timestamp")
    before = None
    for allowed in (0, 60.5, 3600):
        got = {r.channel: tuple(r)[1:] for r in lateness.lateness_report(df.repartition(5), "channel", allowed).collect()}
        assert got == _plain_lateness(rows, allowed)
        dropped = sum(r[-1] for r in got.values())
        assert before is None or dropped <= before
        before = dropped
    assert before > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lateness_of_submissions(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    rows = tables.read_table(spark, data, "incoming_abstracts").select("channel", "event_time", "arrival_time").collect()
    got = {r.channel: tuple(r)[1:] for r in monitoring.incoming_lateness_report(spark, data).collect()}
    assert got == _plain_lateness([tuple(r) for r in rows], 3600)


def test_lateness_of_nothing(spark):
    empty = spark.createDataFrame([], "channel string, event_time timestamp, arrival_time timestamp")
    assert lateness.lateness_report(empty, "channel").collect() == []
