"""What sets two sides of a labelled corpus apart: reused passages, telling words, cut-off texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.functions.lexicon import WORD_CHARS


def text_reuse(records: DataFrame, source: str, derived: str, sizes: dict[str, int]) -> DataFrame:
    """Add how many distinct word runs of ``derived`` there are and how many of them ``source`` holds too.

    ``sizes`` maps names to run lengths: ``{"words": 1}`` adds ``ai_words`` and
    ``reused_words``. Both texts are cleaned ones, with words between single
    spaces. Everything happens within a row, so nothing is shuffled.
    """
    staged = records.withColumns(
        {"__source": tx.cleaned_words(f"coalesce(`{source}`, '')"), "__derived": tx.cleaned_words(f"coalesce(`{derived}`, '')")}
    )
    for name, n in sizes.items():
        grams = F.array_distinct(tx.ngrams("__derived", n))
        staged = staged.withColumn("__grams", grams).withColumns(
            {
                f"ai_{name}": F.size("__grams"),
                f"reused_{name}": F.size(F.array_intersect("__grams", tx.ngrams("__source", n))),
            }
        )
    return staged.drop("__source", "__derived", "__grams")


def log_likelihood(counts: DataFrame, first: str, second: str, word: str = "word") -> DataFrame:
    """Per word its counts in both labels, how far they differ beyond chance, and which label it leans to.

    ``counts`` hold ``label``, the word and ``count``. The statistic compares
    each count with what the word would have if both labels used it equally
    often; it is 0 then, and grows with the evidence for a difference.
    """
    table = counts.groupBy(word).agg(
        *[F.coalesce(F.sum(F.when(F.col("label") == x, F.col("count"))), F.lit(0)).alias(f"{x}_count") for x in (first, second)]
    )
    sizes = {r.label: r.n for r in counts.groupBy("label").agg(F.sum("count").alias("n")).collect()}
    n_first, n_second = sizes.get(first, 0), sizes.get(second, 0)
    a, b = F.col(f"{first}_count"), F.col(f"{second}_count")

    def term(seen: Column, size: int) -> Column:
        expected = F.lit(float(size)) * (a + b) / (n_first + n_second)
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    # Exact products: with large corpora they pass 64 bits.
    left, right = (x.cast("decimal(19,0)") * F.lit(n).cast("decimal(19,0)") for x, n in ((a, n_second), (b, n_first)))
    score = F.round(F.greatest(2 * (term(a, n_first) + term(b, n_second)), F.lit(0.0)), 6)
    return table.select(
        word, a, b,
        F.when(left == right, 0.0).otherwise(score).alias("log_likelihood"),
        F.when(left > right, first).when(left < right, second).alias("leans"),
    )


def cut_off_texts(texts: DataFrame, by: str, text: str = "text") -> DataFrame:
    """Per group, the texts with words and those whose last character belongs to a word."""
    usable = tx.has_non_whitespace(text)
    cut_off = usable & F.coalesce(F.right(text, F.lit(1)).rlike(f"[{WORD_CHARS}]"), F.lit(False))
    sums = texts.groupBy(by).agg(F.count_if(usable).alias("usable_rows"), F.count_if(cut_off).alias("cut_off_rows"))
    return sums.withColumn(
        "cut_off_share", F.coalesce(F.try_divide("cut_off_rows", "usable_rows"), F.lit(0.0)).cast("double")
    )
