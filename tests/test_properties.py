"""Generated texts: Spark's native expressions against plain-Python versions of the same rules.

Each example is a batch of generated strings scored in one Spark job. The
alphabet mixes Arabic letters, diacritics, tatweel, digits of two scripts,
Latin letters, punctuation and several kinds of whitespace.
"""

from __future__ import annotations

import math
import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from qalam.functions import text as tx
from qalam.functions.stylometry import FEATURE_COLUMNS, stylometric_features

STOP = ["في", "من", "على", "هذا", "أن"]
ALPHABET = (
    [chr(c) for c in range(0x0621, 0x064B)]
    + [chr(c) for c in range(0x064B, 0x0653)]
    + ["ـ", "،", "؛", "؟", "٣", "٧", "a", "B", "7", "_", ".", ",", '"', "(", ")", "«", "»", "-"]
    + [" ", " ", " ", "\n", "\t", " ", "\u001c", " "]
)
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1, max_size=60)

WS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_" + regex.escape(WS) + r"]+")


def py_stem(w: str) -> str:
    if w.startswith("و") and len(w) - 1 >= 3:
        w = w[1:]
    for p in ("وال", "بال", "كال", "فال", "ال", "لل"):
        if w.startswith(p):
            if len(w) - len(p) >= 2:
                w = w[len(p):]
            break
    for s in ("ها", "ان", "ات", "ون", "ين", "يه", "ية", "ه", "ة", "ي"):
        if w.endswith(s) and len(w) - len(s) >= 2:
            w = w[: -len(s)]
    return w


def py_clean(t: str | None) -> str:
    if t is None:
        return ""
    t = re.sub("[ً-ْ]", "", t)
    return " ".join(py_stem(w) for w in TOKEN.findall(t) if w not in STOP)


NOUN = (("ال", "بال", "كال", "فال", "لل"), ("ة", "ً", "ٌ", "ٍ", "ات", "ين", "ون"))
VERB = (("سي", "ست", "سن", "سأ", "يت", "يست"), ("وا", "تم", "نا", "ت"))
VOWELS = set("اويىآإئؤ")
FATHATAN = "\u064b"


def expected_features(text: str | None) -> tuple:
    """The six features from one pass over the characters and one over the words."""
    text = text or ""
    if not text:
        return (0.0, 0.0, 0, 0, 0.0, 0.0)
    in_word = [c.isalnum() or c == "_" for c in text]
    enclosed = sum(c == FATHATAN and in_word[i - 1] and in_word[i + 1] for i, c in enumerate(text[:-1]) if i)
    letters = sum("\u0621" <= c <= "\u064a" for c in text) / len(text)
    total = {"words": 0, "nouns": 0, "verbs": 0, "either": 0, "syllables": 0}
    for word in text.split():
        noun, verb = (word.startswith(head) or word.endswith(tail) for head, tail in (NOUN, VERB))
        vowels = len([c for c in word if c in VOWELS])
        for name, value in zip(total, (1, noun, verb, noun or verb, vowels or 1), strict=True):
            total[name] += value
    n = total["words"]
    if n == 0:
        return (letters, 0.0, 0, enclosed, 0.0, 0.0)
    formality = 50 + 100 * (total["nouns"] - total["verbs"]) / n
    return (letters, total["syllables"] / n, total["nouns"] // 10, enclosed, total["either"] / n, formality)


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, t string")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_cleaning_matches_python(spark, values):
    rows = _frame(spark, values).select(
        "id", tx.clean_and_stem("t", STOP).alias("c"), tx.strip_diacritics("t").alias("n")
    ).select("id", "c", "n", tx.strip_diacritics("n").alias("nn")).collect()
    for r in rows:
        assert r.c == py_clean(values[r.id]), values[r.id]
        assert r.n == r.nn


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_stylometry_matches_python(spark, values):
    rows = stylometric_features(_frame(spark, values), "t").collect()
    for r in rows:
        want = expected_features(values[r.id])
        got = tuple(r[c] for c in FEATURE_COLUMNS)
        for g, w in zip(got, want):
            assert math.isclose(g, w, rel_tol=1e-6, abs_tol=1e-6), (values[r.id], got, want)
        assert 0.0 <= r.f2_letters_chars_ratio <= 1.0 and 0.0 <= r.f86_lexical_density <= 1.0
        assert -50.0 <= r.f107_formality_score <= 150.0 or r.f107_formality_score == 0.0
