"""Word counting in the map-and-reduce style, as grouped aggregates.

``raw_word_count`` is the mapper and reducer in one job: split text on
whitespace and count each surface word. ``merge_word_counts`` sums
``word<TAB>count`` lines written by many mappers, skipping malformed lines.
Both are a partial aggregate per task, one shuffle on the word and a final
sum; no input order is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.functions import lexicon as lx
from qalam.functions import text as tx

_EDGE_WHITESPACE = f"^[{lx.WHITESPACE_CLASS}]+|[{lx.WHITESPACE_CLASS}]+$"
_NUMBER_EDGE_WHITESPACE = f"^[{lx.INT_WHITESPACE_CLASS}]+|[{lx.INT_WHITESPACE_CLASS}]+$"
# An integer as Python's int() reads it, once digits are ASCII: an optional
# sign, then digits with single underscores allowed between them.
_INTEGER = r"^[+-]?[0-9](?:_?[0-9])*$"


def raw_word_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Occurrences of each whitespace-separated word over the given text columns.

    Case, diacritics and attached punctuation are kept; NULL texts add nothing.
    """
    words = F.flatten(F.array(*[tx.whitespace_words(f"`{c}`") for c in columns]))
    return df.select(F.explode(words).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


def parse_count_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse ``word<TAB>count`` lines into (word, value), dropping bad lines.

    The line is stripped of whitespace at both ends and cut at its first tab.
    The rest must be an integer as Python's ``int`` reads it: whitespace
    around it (not U+001C-U+001F), an optional sign, decimal digits of any
    script, single underscores between digits.
    """
    source, target = lx.decimal_digits()
    stripped = F.regexp_replace(F.col(f"`{column}`"), _EDGE_WHITESPACE, "")
    parts = lines.select(F.split(stripped, "\t", 2).alias("parts"))
    rest = F.regexp_replace(F.get(F.col("parts"), 1), _NUMBER_EDGE_WHITESPACE, "")
    digits = F.translate(rest, source, target)
    parsed = parts.select(
        F.get(F.col("parts"), 0).alias("word"),
        F.when(digits.rlike(_INTEGER), F.regexp_replace(digits, "_", "").cast("decimal(38,0)")).alias("value"),
    )
    return parsed.where(F.col("value").isNotNull())


def merge_word_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """Sum the valid counts per word; a word may total 0 or less.

    Single counts may have up to 38 digits; a longer one, or a total beyond 64 bits, is an error.
    """
    return parse_count_lines(lines, column).groupBy("word").agg(F.sum("value").cast("bigint").alias("count"))
