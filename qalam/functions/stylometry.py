"""Six stylometric features of raw Arabic text, as native Spark expressions.

Words are whitespace-separated runs, so attached punctuation stays part of a
word and can hide a suffix. Every feature is 0 for NULL, empty or
whitespace-only text. Values are computed in double precision and stored as
float (ratios and scores) or int (counts).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalam.functions import lexicon as lx
from qalam.functions.sqltext import regex_quote, sql_literal
from qalam.functions.text import whitespace_words_sql

FEATURE_COLUMNS = (
    "f2_letters_chars_ratio",
    "f23_avg_syllables",
    "f44_proper_nouns",
    "f65_accusatives",
    "f86_lexical_density",
    "f107_formality_score",
)

VOWEL_PATTERN = "[" + "".join(regex_quote(c) for c in lx.VOWEL_LETTERS) + "]"
# The rare mark comes first and what stands before it is looked up only then.
_MARK = regex_quote(lx.FATHATAN)
ACCUSATIVE_PATTERN = f"{_MARK}(?<=[{lx.WORD_CHAR_CLASS}]{_MARK})(?=[{lx.WORD_CHAR_CLASS}])"


def _has_affix_sql(word: str, prefixes: Iterable[str], suffixes: Iterable[str]) -> str:
    """True when ``word`` begins or ends so; comparing its ends is cheaper than matching a pattern."""
    tests = [f"startswith({word}, {sql_literal(p)})" for p in prefixes]
    tests += [f"endswith({word}, {sql_literal(s)})" for s in suffixes]
    return f"coalesce({' OR '.join(tests)}, false)"


def is_noun_sql(word: str) -> str:
    return _has_affix_sql(word, lx.NOUN_PREFIXES, lx.NOUN_SUFFIXES)


def is_verb_sql(word: str) -> str:
    return _has_affix_sql(word, lx.VERB_PREFIXES, lx.VERB_SUFFIXES)


def is_noun(word: str) -> Column:
    """Word has a noun prefix or suffix."""
    return F.expr(is_noun_sql(word))


def is_verb(word: str) -> Column:
    """Word has a verb prefix or suffix."""
    return F.expr(is_verb_sql(word))


def word_counts_sql(words: str) -> dict[str, str]:
    """Per-text counts the features share, from an array of words."""
    return {
        "n": f"size({words})",
        "nouns": f"size(filter({words}, sw -> {is_noun_sql('sw')}))",
        "verbs": f"size(filter({words}, sw -> {is_verb_sql('sw')}))",
        "lexical": f"size(filter({words}, sw -> {is_noun_sql('sw')} OR {is_verb_sql('sw')}))",
        "syllables": (
            f"aggregate({words}, 0L, (acc, sw) -> acc + "
            f"greatest(1, regexp_count(sw, {sql_literal(VOWEL_PATTERN)})))"
        ),
    }


def features_sql(text: str, counts: dict[str, str]) -> dict[str, str]:
    """The six features from the raw text and the shared counts."""
    n, nouns, verbs = counts["n"], counts["nouns"], counts["verbs"]
    return {
        "f2_letters_chars_ratio": (
            f"CAST(CASE WHEN coalesce(length({text}), 0) = 0 THEN 0D "
            f"ELSE length(regexp_replace({text}, {sql_literal(lx.NO_ARABIC_LETTERS)}, '')) / length({text}) END AS FLOAT)"
        ),
        "f23_avg_syllables": (
            f"CAST(CASE WHEN {n} = 0 THEN 0D ELSE {counts['syllables']} / {n} END AS FLOAT)"
        ),
        "f44_proper_nouns": f"CAST({nouns} DIV 10 AS INT)",
        "f65_accusatives": (
            f"CAST(coalesce(regexp_count({text}, {sql_literal(ACCUSATIVE_PATTERN)}), 0) AS INT)"
        ),
        "f86_lexical_density": (
            f"CAST(CASE WHEN {n} = 0 THEN 0D ELSE {counts['lexical']} / {n} END AS FLOAT)"
        ),
        "f107_formality_score": (
            f"CAST(CASE WHEN {n} = 0 THEN 0D ELSE (({nouns} - {verbs}) / {n}) * 100 + 50 END AS FLOAT)"
        ),
    }


def stylometric_features(df: DataFrame, text: str, prefix: str = "") -> DataFrame:
    """Append the six features of ``text`` (a column name) to every row.

    The word array is projected once and the shared counts once, so each text
    is split a single time however many features use it.
    """
    words_col, count_cols = "__sty_words", {k: f"__sty_{k}" for k in ("n", "nouns", "verbs", "lexical", "syllables")}
    staged = df.withColumn(words_col, F.expr(whitespace_words_sql(f"`{text}`")))
    staged = staged.withColumns(
        {count_cols[k]: F.expr(v) for k, v in word_counts_sql(words_col).items()}
    )
    feats = features_sql(f"`{text}`", count_cols)
    staged = staged.withColumns({prefix + name: F.expr(sql) for name, sql in feats.items()})
    return staged.drop(words_col, *count_cols.values())
