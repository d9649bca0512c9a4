"""Cleaning and stylometry on hand-derived Arabic cases."""

from __future__ import annotations

import math

import pytest

from qalam.functions import text as tx
from qalam.functions.stylometry import FEATURE_COLUMNS, is_noun, is_verb, stylometric_features

STOP = ["في", "من", "على", "هذا"]

CLEANING_CASES = [
    ("الدِّرَاسَةُ في الجزائر.", "دراس جزائر ."),
    ("البحث، والبحث", "بحث ، بحث"),
    ("وعلى على", "على"),
    ("العربية الاقتصادية", "عرب اقتصاد"),
    ("قانون تحليل", "قان تحليل"),
    ('نص.." (بحث)', 'نص .." ( بحث )'),
    ("في من", ""),
    ("", ""),
    (None, ""),
]


def test_clean_and_stem_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING_CASES)], "id int, t string")
    got = dict(df.select("id", tx.clean_and_stem("t", STOP).alias("c")).collect())
    for i, (_, expected) in enumerate(CLEANING_CASES):
        assert got[i] == expected, (CLEANING_CASES[i], got[i])


def test_strip_diacritics_idempotent_and_null(spark):
    df = spark.createDataFrame([("الدِّرَاسَةُ",), (None,)], "t string")
    rows = df.select(tx.strip_diacritics("t").alias("a")).select(
        "a", tx.strip_diacritics("a").alias("b")
    ).collect()
    assert [r.a for r in rows] == ["الدراسة", ""]
    assert all(r.a == r.b for r in rows)


def test_split_and_whitespace_words(spark):
    df = spark.createDataFrame([("A  b ",)], "t string")
    row = df.select(tx.split_tokens("t").alias("s"), tx.whitespace_words("t").alias("w")).first()
    assert row.s == ["A", "", "b", ""]
    assert row.w == ["A", "b"]


def test_ngrams(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],)], "a array<string>")
    rows = df.select(tx.ngrams("a", 2).alias("g2"), tx.ngrams("a", 3).alias("g3")).collect()
    assert rows[0].g2 == ["a b", "b c"] and rows[0].g3 == ["a b c"]
    assert rows[1].g2 == [] and rows[2].g3 == []


def test_light_stem_single_tokens(spark):
    cases = {"والبحث": "بحث", "وال": "وال", "ولد": "ولد", "مدرستها": "مدرست", "الدراسات": "دراس"}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = dict(df.select("t", tx.light_stem("t").alias("s")).collect())
    assert got == cases


F_CASES = [
    ("الطالب يكتب الدرس", (15 / 17, 4 / 3, 0, 0, 2 / 3, 350 / 3)),
    ("الدراسات", (1, 3, 0, 0, 1, 50)),
    ("كتابًا", (5 / 6, 2, 0, 1, 0, 50)),
    ("كتاباً", (5 / 6, 2, 0, 0, 1, 150)),
    ("سيكتب كتبوا", (10 / 11, 3 / 2, 0, 0, 1, -50)),
    ("مدرسة.", (5 / 6, 1, 0, 0, 0, 50)),
    (" ".join(["مدرسة"] * 10), (50 / 59, 1, 1, 0, 1, 150)),
    ("hello world", (0, 1, 0, 0, 0, 50)),
    ("أسأل", (1, 1, 0, 0, 0, 50)),
    ("بًبًب", (3 / 5, 1, 0, 2, 0, 50)),
    ("حقًّا", (3 / 5, 1, 0, 0, 0, 50)),
    ("الطالب الدرس", (11 / 12, 3 / 2, 0, 0, 1, 150)),
    (None, (0, 0, 0, 0, 0, 0)),
    ("", (0, 0, 0, 0, 0, 0)),
    ("  \n ", (0, 0, 0, 0, 0, 0)),
]


@pytest.mark.parametrize("case", range(len(F_CASES)))
def test_stylometry_cases(spark, case):
    text, expected = F_CASES[case]
    df = spark.createDataFrame([(text,)], "t string")
    row = stylometric_features(df, "t").first()
    for name, want in zip(FEATURE_COLUMNS, expected):
        got = row[name]
        assert math.isclose(got, want, rel_tol=1e-6, abs_tol=1e-6), (text, name, got, want)


def test_stylometry_types(spark):
    df = stylometric_features(spark.createDataFrame([("x",)], "t string"), "t")
    types = dict(df.dtypes)
    assert types["f2_letters_chars_ratio"] == "float" and types["f44_proper_nouns"] == "int"


def test_text_plans_have_no_python(spark):
    df = spark.createDataFrame([("x",)], "t string")
    out = stylometric_features(df.withColumn("c", tx.clean_and_stem("t", STOP)), "t")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_stems_count_characters_beyond_16_bits_once(spark):
    # Made-up tokens: two characters remain before the suffix in the first and third, one in the second.
    rows = spark.createDataFrame([("ب𝒳ي",), ("𝒳ي",), ("𝒳𝒳ي ب𝒳ها",)], "t string")
    assert [r.s for r in rows.select(tx.light_stem("t").alias("s")).collect()] == ["ب𝒳", "𝒳ي", "𝒳𝒳 ب𝒳"]


def test_words_are_told_apart_by_their_ends_alone(spark):
    df = spark.createDataFrame([("البحث",), ("وا",), ("ستكتبين",), ("نص",), ("",), (None,)], "w string")
    told = df.select("w", is_noun("w").alias("noun"), is_verb("w").alias("verb"))
    assert [(r.noun, r.verb) for r in told.collect()] == [
        (True, False), (False, True), (True, True), (False, False), (False, False), (False, False)
    ]
    # A pattern match per word took most of the time that the features need.
    assert "RLIKE" not in told._jdf.queryExecution().optimizedPlan().toString()


def test_words_split_at_any_whitespace(spark):
    text = "　بحث  \u0085علمي\t\n جديد \u001c"
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tx.whitespace_words("t").alias("w")).first().w == text.split()
