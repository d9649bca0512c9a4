"""Word counting against plain-Python versions of the same rules."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq

from qalam.operators import wordcount as wc
from qalam.plans import statistics


def python_merge(lines):
    totals = collections.Counter()
    for line in lines:
        s = line.strip()
        if "\t" not in s:
            continue
        word, rest = s.split("\t", 1)
        try:
            value = int(rest)
        except ValueError:
            continue
        totals[word] += value
    return dict(totals)


# Made-up mapper lines covering every malformed shape the parser must skip or accept.
ODD_LINES = [
    "a\t2", "b\t1", "junk", "a\t3", "c\tx", "d\t1\t2", "", "   ", "e\t", "\t5", "f \t4", "g\t 7 ",
    "h\t+2", "h\t-1", "i\t1_000", "j\t1__0", "k\t_1", "l\t1.5", "m\t٣٤", "n\t۵", "  o\t1 \r",
    "None\t0", "p\t１２", "q\t+ 3", "r\t9999999999", "s\t\x1c5", "t\t\u30005", "u\t\x855", "v\t5\u200b",
]


def test_merge_word_counts_odd_lines(spark):
    df = spark.createDataFrame([(x,) for x in ODD_LINES], "line string")
    got = {r.word: r["count"] for r in wc.merge_word_counts(df).collect()}
    assert got == python_merge(ODD_LINES)


def test_merge_word_counts_example(spark):
    lines = ["a\t2", "junk", "a\t3", "c\tx", "d\t1\t2"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.word: r["count"] for r in wc.merge_word_counts(df).collect()} == {"a": 5}


def test_merge_word_counts_table(spark, sf001):
    lines = pq.read_table(os.path.join(sf001, "count_lines.parquet")).column("line").to_pylist()
    got = {r.word: r["count"] for r in statistics.merge_word_counts(spark, sf001).collect()}
    assert got == python_merge(lines)


def test_merge_word_counts_empty(spark):
    df = spark.createDataFrame([], "line string")
    assert wc.merge_word_counts(df).count() == 0


def test_raw_word_count_matches_str_split(spark, sf001):
    texts = []
    for name in ("by_polishing", "from_title", "from_title_and_content"):
        t = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        for col in ("original_abstract", "allam_generated_abstract"):
            texts += [x for x in t.column(col).to_pylist() if x is not None]
    want = collections.Counter(w for x in texts for w in x.split())
    got = {r.word: r["count"] for r in statistics.word_count_mapreduce(spark, sf001).collect()}
    assert got == dict(want)


def test_raw_word_count_lines_law(spark):
    # Made-up text: splitting it into lines first must not change the counts.
    text = "ab  cd ef\nab gh \u001c ij"
    one = spark.createDataFrame([(text,)], "t string")
    lines = spark.createDataFrame([(x,) for x in text.splitlines()], "t string")
    a = {r.word: r["count"] for r in wc.raw_word_count(one, ["t"]).collect()}
    b = {r.word: r["count"] for r in wc.raw_word_count(lines, ["t"]).collect()}
    assert a == b == dict(collections.Counter(text.split()))
