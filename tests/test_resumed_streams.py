"""Streams that stop part-way and go on in another process."""

from __future__ import annotations

import json
import os
import random
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from qalam.plans import streams
from qalam.session import new_run_dir
from qalam.sources import tables
from qalam.streaming import jobs as js

ROOT = Path(__file__).resolve().parent.parent

PROCESS = """
import json, sys
from pyspark.sql import SparkSession
from qalam.plans import streams
from qalam.sources import tables
from qalam.streaming import jobs as js

data, run, batches = sys.argv[1], sys.argv[2], json.loads(sys.argv[3])
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", run + "/scratch").getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
rows = streams.continue_detection(spark, data, run + "/kept", run + "/arriving", batches, files_per_batch=1)
rows = rows.collect()
arriving = js.file_stream(spark, run + "/arriving", tables.INCOMING_SCHEMA).withColumnRenamed("label", "prediction")
days = streams.daily_detections(arriving, run + "/days", run + "/days-checkpoint").collect()
print(json.dumps({"scored": [list(r) for r in rows], "days": [[str(r.day), *list(r)[1:]] for r in days]}))
"""


def _in_new_process(data, run, batches):
    env = os.environ | {"PYTHONPATH": str(ROOT)}
    command = [sys.executable, "-c", PROCESS, data, run, json.dumps(batches)]
    done = subprocess.run(command, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    return json.loads(done.stdout.splitlines()[-1])


def _plain_days(rows):
    """Per UTC day and channel, distinct submissions and flagged ones; every channel spelt as given."""
    out = {}
    for event, day, channel, flagged in {(r.event_id, r.day, r.channel, r.label == "ai") for r in rows}:
        n, ai = out.get((day, channel), (0, 0))
        out[day, channel] = (n + 1, ai + flagged)
    return out


def test_second_process_goes_on_without_training(spark, sf0001):
    run = new_run_dir(spark, "two-processes")
    incoming = tables.read_table(spark, sf0001, "incoming_abstracts")
    parts = incoming.randomSplit([0.5, 0.5], seed=1)
    parts[0].repartition(3).write.parquet(f"{run}/arriving")
    first = _in_new_process(sf0001, run, 1)
    assert 0 < len(first["scored"]) <= parts[0].count()
    parts[1].repartition(2).write.mode("append").parquet(f"{run}/arriving")
    # This folder holds no corpus, so the second process couldn't train if it tried.
    second = _in_new_process(f"{run}/no-tables", run, None)
    assert sorted((i, t) for i, t, _ in second["scored"]) == sorted(tuple(r) for r in incoming.select("event_id", "label").collect())
    kept = {(i, p) for i, _, p in first["scored"]}
    assert kept <= {(i, p) for i, _, p in second["scored"]}
    assert len({i for i, _, _ in second["scored"]}) == len({(i, p) for i, _, p in second["scored"]})

    rows = incoming.select("event_id", "channel", "label", F.date_format("event_time", "yyyy-MM-dd").alias("day")).collect()
    assert {(d, c): (n, ai) for d, c, n, ai in second["days"]} == _plain_days(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_daily_counts_do_not_depend_on_files(spark, sf0001, seed):
    incoming = tables.read_table(spark, sf0001, "incoming_abstracts")
    run, rng = new_run_dir(spark, "days"), random.Random(seed)
    files = rng.sample(range(5), 5)
    dealt = incoming.withColumn("file", F.pmod(F.xxhash64("event_id", "arrival_time", F.lit(seed)), F.lit(5)))
    for k in files:
        # Every submission is delivered again with a later file.
        again = dealt.where(F.col("file") == files[0]).drop("file")
        dealt.where(F.col("file") == k).drop("file").unionByName(again).write.mode("append").parquet(f"{run}/in")
        stream = js.file_stream(spark, f"{run}/in", tables.INCOMING_SCHEMA, 1).withColumnRenamed("label", "prediction")
        days = streams.daily_detections(stream, f"{run}/out", f"{run}/checkpoint")
    rows = incoming.select("event_id", "channel", "label", F.date_format("event_time", "yyyy-MM-dd").alias("day")).collect()
    assert {(str(r.day), r.channel): (r.submissions, r.predicted_ai) for r in days.collect()} == _plain_days(rows)
