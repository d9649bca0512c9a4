"""Corpus statistics: word, n-gram and vocabulary counts and their rankings.

Every count is an ``explode`` followed by a ``groupBy``, which Spark runs as a
map-side partial aggregate, one shuffle on the key and a final aggregate. A
word that holds a large share of all tokens (the Arabic comma often does) is
collapsed to one row per task before the shuffle, so it cannot skew a reducer.
Rankings are top-k operators: a global top-k is ``TakeOrderedAndProject`` and a
per-group top-k is a ``row_number`` filter, which Spark pre-limits per task
(``WindowGroupLimit``) before its shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.functions.stylometry import is_noun, is_verb


def cleaned_word_rows(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per word of a cleaned text (split on spaces, empties dropped).

    NULL and '' texts give no words, so no filter is needed; a filter on a
    computed text column would be pushed below the projection and make Spark
    evaluate the whole cleaning expression twice.
    """
    return df.select(*keep, F.explode(tx.cleaned_words(f"`{column}`")).alias("word"))


def word_frequency(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each cleaned word, optionally per group."""
    return cleaned_word_rows(df, column, by).groupBy(*by, "word").agg(
        F.count(F.lit(1)).alias("count")
    )


def ngram_frequency(df: DataFrame, column: str, n: int = 2, name: str | None = None) -> DataFrame:
    """Occurrences of each run of ``n`` adjacent tokens within one document.

    Tokens come from splitting on single spaces with empty pieces kept; no
    n-gram spans two documents. NULL texts give no tokens; a '' text gives
    one empty token, so no n-gram of two or more; neither needs a filter.
    """
    if n < 2:
        raise ValueError("n-grams start at two tokens; use word_frequency for single words")
    name = name or {2: "bigram", 3: "trigram"}.get(n, f"gram{n}")
    tokens = df.select(tx.split_tokens(f"`{column}`").alias("gram_tokens"))
    return (
        tokens.select(F.explode(tx.ngrams("gram_tokens", n)).alias(name))
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_k(counts: DataFrame, key: str, k: int, count: str = "count") -> DataFrame:
    """The ``k`` rows with the highest count, ties by key ascending, ranked from 1."""
    order = [F.col(count).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, count
    )


def top_k_per_group(counts: DataFrame, group: str, key: str, k: int, count: str = "count") -> DataFrame:
    """Per group, the ``k`` rows with the highest count, ties by key, ranked from 1."""
    w = Window.partitionBy(group).orderBy(F.col(count).desc(), F.col(key).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", key, count)


def vocabulary_richness(counts: DataFrame, by: Sequence[str] = (), count: str = "count") -> DataFrame:
    """Tokens, types and type-token ratio from a word-count table.

    Without groups there is always one row, with zeros for no tokens.
    """
    tokens = F.coalesce(F.sum(count), F.lit(0)).cast("bigint")
    types = F.count(F.lit(1)).cast("bigint")
    agg = counts.groupBy(*by).agg(tokens.alias("total_tokens"), types.alias("total_types"))
    ratio = F.coalesce(F.try_divide(F.col("total_types"), F.col("total_tokens")), F.lit(0.0))
    return agg.withColumn("type_token_ratio", ratio.cast("double"))


def vocabulary_overlap(counts_by_label: DataFrame, first: str = "human", second: str = "ai") -> DataFrame:
    """Word types used by both labels, and by only one of them."""
    per_word = counts_by_label.groupBy("word").agg(
        F.max(F.col("label") == first).alias("in_first"),
        F.max(F.col("label") == second).alias("in_second"),
    )
    both = F.col("in_first") & F.col("in_second")
    return per_word.agg(
        F.count(F.when(both, 1)).cast("bigint").alias("shared_types"),
        F.count(F.when(F.col("in_first") & ~F.col("in_second"), 1)).cast("bigint").alias(f"{first}_only_types"),
        F.count(F.when(F.col("in_second") & ~F.col("in_first"), 1)).cast("bigint").alias(f"{second}_only_types"),
    )


def stop_word_usage(
    labelled: DataFrame,
    stop_words: Iterable[str],
    labels: Sequence[str] = ("human", "ai"),
    text: str = "text",
) -> DataFrame:
    """Occurrences of each stop word per label, per thousand tokens of that label.

    Tokens are diacritic-free cleaning tokens before stop words are removed.
    Each text is tokenized once and emits one row per stop-word hit plus one
    row carrying its token count (word NULL), so hits and label totals come
    from a single aggregate with one shuffle.
    """
    stop = sorted(set(stop_words))
    spark = labelled.sparkSession
    tokens = tx.tokenize(tx.strip_diacritics_sql(f"`{text}`"))
    per_row = labelled.select("label", tokens.alias("tokens"))
    hits = F.transform(F.filter("tokens", lambda t: t.isin(stop)), lambda w: F.struct(w.alias("word"), F.lit(1).alias("n")))
    total = F.array(F.struct(F.lit(None).cast("string").alias("word"), F.size("tokens").alias("n")))
    sums = (
        per_row.select("label", F.explode(F.concat(hits, total)).alias("e"))
        .groupBy("label", F.col("e.word").alias("word"))
        .agg(F.sum("e.n").cast("bigint").alias("n"))
    )
    # One row per label, with a map no longer than the stop list, so the texts are read once.
    per_label = sums.groupBy("label").agg(
        F.sum(F.when(F.col("word").isNull(), F.col("n"))).alias("label_tokens"),
        F.map_from_entries(F.collect_list(F.when(F.col("word").isNotNull(), F.struct("word", "n")))).alias("hits"),
    )
    # The grid holds one row per requested label and stop word: both bounded lists.
    grid = spark.createDataFrame([(lab, w) for lab in labels for w in stop], "label string, word string")
    out = (
        grid.join(per_label, "label", "left")
        .select(
            "label",
            "word",
            F.coalesce(F.col("hits")[F.col("word")], F.lit(0)).cast("bigint").alias("occurrences"),
            F.coalesce("label_tokens", F.lit(0)).cast("bigint").alias("label_tokens"),
        )
    )
    per_thousand = F.coalesce(F.try_divide(F.col("occurrences") * 1000.0, F.col("label_tokens")), F.lit(0.0))
    return out.withColumn("per_thousand", per_thousand.cast("double"))


def document_token_stats(labelled: DataFrame, stop_words: Iterable[str], text: str = "text") -> DataFrame:
    """Characters, words, tokens and kept tokens of every text, row by row.

    The token array is projected once and both token counts read it.
    """
    t = f"coalesce(`{text}`, '')"
    keep = [c for c in labelled.columns if c != text]
    staged = labelled.select(
        *keep,
        F.char_length(F.expr(t)).cast("int").alias("chars"),
        F.size(tx.whitespace_words(t)).cast("int").alias("words"),
        tx.tokenize(tx.strip_diacritics_sql(t)).alias("__tokens"),
    )
    return staged.select(
        *keep,
        "chars",
        "words",
        F.size("__tokens").cast("int").alias("tokens"),
        F.size(tx.remove_stopwords("__tokens", list(stop_words))).cast("int").alias("kept_tokens"),
    )


def stemmed_word_frequency(df: DataFrame, text: str, stop_words: Iterable[str]) -> DataFrame:
    """Occurrences of each cleaned, stemmed word, straight from raw text.

    Equal to :func:`word_frequency` over the fully cleaned text, but the
    surface tokens are counted first and each distinct token is stemmed once,
    so the stemming work follows the vocabulary instead of the corpus; the
    second aggregate runs over the vocabulary only.
    """
    return (
        stem_vocabulary(df, text, stop_words)
        .groupBy(F.col("stem").alias("word"))
        .agg(F.sum("occurrences").cast("bigint").alias("count"))
    )


def stem_vocabulary(df: DataFrame, text: str, stop_words: Iterable[str]) -> DataFrame:
    """Every distinct kept token with its stem and occurrences.

    Tokens are counted first and each distinct token is stemmed once, so the
    stemming work follows the vocabulary, not the corpus.
    """
    tokens = tx.kept_tokens(f"`{text}`", list(stop_words))
    counts = df.select(F.explode(tokens).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counts.select("token", tx.light_stem("token").alias("stem"), "occurrences")


def word_pos_tags(df: DataFrame, text: str) -> DataFrame:
    """Every distinct raw whitespace word, tagged noun-like and verb-like, with its count."""
    counts = df.select(F.explode(tx.whitespace_words(f"`{text}`")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counts.select("word", is_noun("word").alias("is_noun"), is_verb("word").alias("is_verb"), "occurrences")
