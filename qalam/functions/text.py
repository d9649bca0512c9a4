"""Text operators: diacritic removal, tokenising, stop words, light stemming.

Each operator is a native Spark SQL expression, so it runs inside the JVM with
no Python worker. The ``*_sql`` builders take the SQL text of their input (a
column name or any expression) and return SQL text; that form also goes into
``SQLTransformer`` stages of saved models. The Column-returning wrappers are
what DataFrame code calls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from qalam.functions import lexicon as lx
from qalam.functions.sqltext import alternation, regex_quote, sql_literal

# A token inside a space-joined token string has no character but a space
# before its start and after its end.
_TOKEN_START = r"(?<![^\x20])"
_TOKEN_END = r"(?![^\x20])"


def _rest(least: int, most: int | None = None) -> str:
    return r"[^\x20]{" + f"{least},{most or least}" + "}"


def strip_diacritics_sql(x: str) -> str:
    """Remove Arabic diacritics (U+064B-U+0652); NULL becomes ''."""
    return f"regexp_replace(coalesce({x}, ''), {sql_literal(lx.DIACRITIC_PATTERN)}, '')"


def tokenize_sql(x: str) -> str:
    """Word tokens and punctuation-run tokens, in order; whitespace is dropped."""
    return f"regexp_extract_all(coalesce({x}, ''), {sql_literal(lx.TOKEN_PATTERN)}, 0)"


def remove_stopwords_sql(tokens: str, stop_words: Iterable[str]) -> str:
    """Drop every token exactly equal to a stop word, keeping repeats of the others."""
    words = sorted(set(stop_words))
    if not words:
        return tokens
    listed = ", ".join(sql_literal(w) for w in words)
    return f"filter({tokens}, stop_tok -> NOT stop_tok IN ({listed}))"


def light_stem_sql(x: str) -> str:
    """Light-stem every token of a space-joined token string.

    Applied to a single token it stems that token. Steps: the conjunction waw,
    then one article-like prefix, then each suffix in order, each only when
    enough characters remain. Each pattern matches the affix alone and looks
    around it, which spares matching and copying every token.
    """
    conjunction = regex_quote(lx.STEM_CONJUNCTION)
    affixes = [
        f"{conjunction}(?<![^\\x20]{conjunction})(?={_rest(lx.STEM_CONJUNCTION_MIN_REST)})",
        f"{_TOKEN_START}{alternation(lx.STEM_PREFIXES)}(?={_rest(lx.STEM_PREFIX_MIN_REST)})",
    ]
    # Looking back, Java takes a character beyond U+FFFF for two, so the length there is a range.
    before = _rest(lx.STEM_SUFFIX_MIN_REST, 2 * lx.STEM_SUFFIX_MIN_REST)
    for suffix in map(regex_quote, lx.STEM_SUFFIXES):
        affixes.append(f"{suffix}{_TOKEN_END}(?<={before}{suffix})")
    expr = x
    for affix in affixes:
        expr = f"regexp_replace({expr}, {sql_literal(affix)}, '')"
    return expr


def kept_tokens_sql(x: str, stop_words: Iterable[str]) -> str:
    """Diacritic-free tokens of ``x`` with stop words removed, before stemming."""
    return remove_stopwords_sql(tokenize_sql(strip_diacritics_sql(x)), stop_words)


def clean_and_stem_sql(x: str, stop_words: Iterable[str]) -> str:
    """Full cleaning: diacritics, tokens, stop words, stems, joined by one space."""
    return light_stem_sql(f"array_join({kept_tokens_sql(x, stop_words)}, ' ')")


def whitespace_words_sql(x: str) -> str:
    """Python ``str.split()``: runs of non-whitespace; NULL gives []."""
    spaced = f"regexp_replace(coalesce({x}, ''), {sql_literal(lx.OTHER_WHITESPACE_PATTERN)}, ' ')"
    return f"array_remove(split({spaced}, ' '), '')"


def split_tokens_sql(x: str) -> str:
    """Split on each single space, keeping empty pieces."""
    return f"split({x}, ' ', -1)"


def ngrams_sql(tokens: str, n: int) -> str:
    """Adjacent runs of ``n`` tokens joined by one space; [] below ``n`` tokens.

    ``tokens`` should name a column (or another cheap expression): it is read
    once per shifted copy, and each copy is zipped with the previous ones.
    """
    if n < 1:
        raise ValueError("n must be positive")
    if n == 1:
        return tokens
    length = f"size({tokens}) - {n - 1}"
    grams = f"slice({tokens}, 1, {length})"
    for shift in range(2, n + 1):
        grams = (
            f"zip_with({grams}, slice({tokens}, {shift}, {length}), "
            f"(gram_left, gram_right) -> concat(gram_left, ' ', gram_right))"
        )
    return f"CASE WHEN size({tokens}) >= {n} THEN {grams} ELSE CAST(array() AS ARRAY<STRING>) END"


def has_non_whitespace_sql(x: str) -> str:
    """True when ``x`` is not NULL and holds a non-whitespace character."""
    return f"coalesce({x} RLIKE {sql_literal('[^' + lx.WHITESPACE_CLASS + ']')}, false)"


# Column wrappers. ``x`` is a column name or a SQL expression.


def strip_diacritics(x: str) -> Column:
    return F.expr(strip_diacritics_sql(x))


def tokenize(x: str) -> Column:
    return F.expr(tokenize_sql(x))


def remove_stopwords(tokens: str, stop_words: Iterable[str]) -> Column:
    return F.expr(remove_stopwords_sql(tokens, stop_words))


def light_stem(x: str) -> Column:
    return F.expr(light_stem_sql(x))


def kept_tokens(x: str, stop_words: Iterable[str]) -> Column:
    return F.expr(kept_tokens_sql(x, stop_words))


def clean_and_stem(x: str, stop_words: Iterable[str]) -> Column:
    return F.expr(clean_and_stem_sql(x, stop_words))


def whitespace_words(x: str) -> Column:
    return F.expr(whitespace_words_sql(x))


def split_tokens(x: str) -> Column:
    return F.expr(split_tokens_sql(x))


def ngrams(tokens: str, n: int) -> Column:
    return F.expr(ngrams_sql(tokens, n))


def has_non_whitespace(x: str) -> Column:
    return F.expr(has_non_whitespace_sql(x))


def cleaned_words(x: str) -> Column:
    """Words of a cleaned text: split on single spaces, empty pieces dropped."""
    return F.expr(f"filter({split_tokens_sql(x)}, cw -> cw != '')")
