"""The words that characterise a document against all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.operators.stats import top_k_per_group, word_frequency
from qalam.session import written


def keywords(docs: DataFrame, key: str, text: str, k: int = 10) -> DataFrame:
    """Per document the ``k`` words with the highest score: ``key``, ``rank``, ``word`` and ``score``.

    ``text`` is a cleaned text and ``key`` is unique. Only words with a letter
    count. A word scores its occurrences in the document times
    ``ln((documents + 1) / (documents with the word + 1))``, rounded to 6
    decimals; ties go to the smaller word. Documents without text aren't
    counted, and those without words have no row.
    """
    size = docs.where(F.col(text) != "").count()
    has_letter = F.col("word").rlike(r"\p{L}")
    counts = written(word_frequency(docs, text, [key]).where(has_letter), "document-words")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    # A word of every hundredth document would crowd one task. There are at most
    # a hundred times as many such words as an average document has, so they are broadcast.
    common = F.col("df") * 100 >= size
    usual = counts.join(F.broadcast(spread.where(common)), "word")
    rare = counts.join(F.broadcast(spread.where(common)), "word", "left_anti").join(spread.where(~common), "word")
    score = F.round(F.col("count") * F.ln((F.lit(size) + 1) / (F.col("df") + 1)), 6)
    scored = usual.unionByName(rare).select(key, "word", score.alias("score"))
    return top_k_per_group(scored, key, "word", k, "score")
