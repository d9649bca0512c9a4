"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its features are its own make-up (upper case,
symbols, digits, length, repeated words and lines) and that of the lines before and after
it; neighbouring labels are tied by a weight of their own. Forward and backward
passes give each line's probability of being good, and a document's score is
their mean, weighted by the lines' lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm.chars import END, categories, code_points, lower_letters, random_values, text_slices
from qalam.llm.frames import key_filter, stored, text_batches, with_possible_keys
from qalam.llm.shingles import BASE
from qalam.operators.corpus import spread
from qalam.sources.tables import read_table

STEPS = (0.01, 0.03, 0.08, 0.2, 0.5)
LETTER, UPPER, DIGIT, SPACE, STOP, SYMBOL = range(6)
PLAIN_MARKS = ".,;:'\"?()-"


class LineModel(NamedTuple):
    weights: np.ndarray  # for each feature, in favour of a good line
    stay: float  # in favour of two neighbouring lines with the same label


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    kinds = np.full(END + 1, SYMBOL, dtype=np.int8)
    letters = lower_letters()
    kinds[letters > 0] = LETTER
    kinds[(letters > 0) & (letters != np.arange(END + 1))] = UPPER
    kinds[categories() == "N"] = DIGIT
    kinds[categories() == "Z"] = SPACE
    kinds[[9, 10, 11, 12, 13, END]] = SPACE
    kinds[[ord(x) for x in PLAIN_MARKS]] = STOP
    return kinds


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features for each line of all texts, the lines' lengths, and where each text's begin."""
    chars, ends = code_points(texts)
    breaks = np.flatnonzero((chars == 10) | (chars == END))
    starts, stops = breaks[:-1], breaks[1:]
    kinds = _kinds()[chars]
    size = (stops - starts - 1).astype(float)
    running = np.zeros(len(chars) + 1, dtype=np.int64)
    counts = []
    for kind in range(6):
        np.cumsum(kinds == kind, out=running[1:])
        counts.append((running[stops] - running[starts + 1]).astype(float))
    letters = counts[LETTER] + counts[UPPER]
    filled, words = np.maximum(size - counts[SPACE], 1), counts[SPACE] + 1
    shares = [
        counts[UPPER] / np.maximum(letters, 1),
        counts[SYMBOL] / filled,
        counts[DIGIT] / filled,
        counts[STOP] / filled,
        filled / words / 20,
    ]
    sums = np.zeros(len(chars) + 1, dtype=np.uint64)
    np.cumsum(random_values()[chars], out=sums[1:])
    text_of = np.searchsorted(ends, starts, "right").astype(np.uint64)
    _, again, times = np.unique(
        sums[stops] - sums[starts + 1] + text_of * np.uint64(BASE), return_inverse=True, return_counts=True
    )
    gaps = np.flatnonzero(kinds == SPACE)
    word = sums[gaps[1:]] - sums[gaps[:-1] + 1]
    echoes = gaps[1:-1][(word[1:] == word[:-1]) & (np.diff(gaps)[1:] > 1)]
    echoed = (np.searchsorted(echoes, stops) - np.searchsorted(echoes, starts)).astype(float)
    shares.append(echoed / words)
    own = [(share > step).astype(np.float32) for share in shares for step in STEPS]
    own += [(size > n).astype(np.float32) for n in (0, 20, 80)]
    own += [((times[again] > 1) & (size > 20)).astype(np.float32)]
    own = np.stack(own, axis=1)
    cuts = np.searchsorted(starts, ends)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[cuts[:-1]], after[cuts[1:] - 1] = 0, 0
    return np.hstack([own, before, after, np.ones((len(own), 1), np.float32)]), size + 1, cuts


def marginals(scores: np.ndarray, stay: float, cuts: np.ndarray) -> tuple[np.ndarray, float]:
    """Each line's probability of being good, and the expected number of equal neighbours.

    ``scores`` are the log-odds that the features alone give a line. All texts advance by
    one line at a time, those with most lines first, so the work is on whole columns.
    """
    lines = np.diff(cuts)
    order = np.argsort(-lines, kind="stable")
    first, lines = cuts[:-1][order], lines[order]
    same, other = 1 / (1 + np.exp(-stay)), 1 / (1 + np.exp(stay))
    own = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    steps = lines[0] if len(lines) else 0
    live = np.searchsorted(-lines, -np.arange(steps), "left")
    forward, backward = np.empty_like(own), np.full_like(own, 0.5)
    past = np.full(len(lines), 0.5)
    for t in range(steps):
        at = first[: live[t]] + t
        p = past[: live[t]]
        good = own[at] * (p * same + (1 - p) * other if t else 0.5)
        bad = (1 - own[at]) * (p * other + (1 - p) * same if t else 0.5)
        past[: live[t]] = forward[at] = good / (good + bad)
    equal = 0.0
    for t in range(steps - 1, 0, -1):
        at = first[: live[t]] + t
        g, b = own[at] * backward[at], (1 - own[at]) * (1 - backward[at])
        p = forward[at - 1]
        pairs = p * g * same, (1 - p) * b * same, p * b * other, (1 - p) * g * other
        equal += float(((pairs[0] + pairs[1]) / sum(pairs)).sum())
        good, bad = g * same + b * other, g * other + b * same
        backward[at - 1] = good / (good + bad)
    good = forward * backward
    return good / (good + (1 - forward) * (1 - backward)), equal


def fit_line_model(texts: list[str], good: np.ndarray, rounds: int = 150, rate: float = 0.1) -> LineModel:
    """Maximise the likelihood of lines that carry their document's label, each document counting alike."""
    parts = [line_features(group) for group in text_slices(texts)]
    features = np.vstack([x for x, _, _ in parts])
    lines = np.concatenate([np.diff(cuts) for _, _, cuts in parts])
    cuts = np.concatenate([[0], np.cumsum(lines)])
    label = np.repeat(good.astype(float), lines)
    weight = np.repeat(1 / lines, lines) / len(lines)
    theta = np.zeros(features.shape[1] + 1)
    mean, spread_ = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        p, equal = marginals(features @ theta[:-1], theta[-1], cuts)
        pairs = max(1, len(label) - len(lines))
        slope = np.append(((label - p) * weight) @ features, (pairs - equal) / pairs) - 1e-3 * theta
        mean, spread_ = 0.9 * mean + 0.1 * slope, 0.99 * spread_ + 0.01 * slope**2
        theta += rate * (mean / (1 - 0.9**k)) / (np.sqrt(spread_ / (1 - 0.99**k)) + 1e-8)
    return LineModel(theta[:-1].astype(np.float32), float(theta[-1]))


def train_line_model(docs: DataFrame, labels: DataFrame, documents: int = 3000, longest: int = 50_000) -> LineModel:
    """Fit on the ``text`` of ``docs`` that ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad) marks.

    About ``documents`` labels are used, chosen by a hash of the id; only their
    texts are moved. The model is fitted on the driver, so texts of more than
    ``longest`` characters don't take part: together the two bound its memory.
    Rows with a null are left out. Without any, every document scores one half.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("_labelled"), "quality").dropna()
    share = F.lit(1_000_000 * documents / max(labels.count(), 1))
    key = F.xxhash64("_labelled")
    chosen = stored(labels.where(F.pmod(key, F.lit(1_000_000)) < share), "quality-labels")
    own = F.col("doc_id").cast("long")
    wanted = key_filter(chosen.select(key.alias("key")), "key")
    texts = with_possible_keys(docs.select("doc_id", "text"), F.xxhash64(own), wanted, "_wanted").where("_wanted")
    texts = texts.where(F.char_length("text") <= longest)
    rows = texts.join(chosen, own == F.col("_labelled")).select("text", "quality").dropna().toPandas()
    if rows.empty:
        return LineModel(np.zeros(line_features([""])[0].shape[1], np.float32), 0.0)
    rows = rows.sort_values("text", kind="stable")
    return fit_line_model(rows["text"].tolist(), rows["quality"].to_numpy())


def score_texts(texts: list[str], model: LineModel) -> np.ndarray:
    """The length-weighted mean of each text's line marginals."""
    features, weight, cuts = line_features(texts)
    good, _ = marginals(features @ model.weights, model.stay, cuts)
    return np.add.reduceat(good * weight, cuts[:-1]) / np.add.reduceat(weight, cuts[:-1])


def _score(model, name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            scores = np.concatenate([score_texts(group, LineModel(*model.value)) for group in text_slices(texts)])
            yield batch.append_column(name, pa.array(scores))

    return run


def score_quality(docs: DataFrame, model: LineModel, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: how likely its ``text`` is good, from 0 to 1.

    A null or empty text is one empty line. A column of that name is replaced.
    The lines of a text are passed one after the other, so a text of very many
    lines takes its task time in proportion to their number.
    """
    docs = spread(docs.drop(name))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    form = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + f", `{name}` double"
    return docs.mapInArrow(_score(shared, name), form)


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, after training on those that ``labels`` marks."""
    model = train_line_model(docs, labels)
    return score_quality(docs, model, "_quality").where(F.col("_quality") >= threshold).drop("_quality")


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """The quality score of every document, with a quarter of them held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    model = train_line_model(docs, labels)
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
