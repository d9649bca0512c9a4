"""A labelled corpus without leaks: one human text per paper, no text on two sides, no paper in two splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalam.functions import text as tx
from qalam.operators import corpus as co
from qalam.operators.split import split_label


def labelled_candidates(merged: DataFrame) -> DataFrame:
    """The human text of each paper's latest record that has one, and every record's machine text.

    Blank texts don't count. Among equally late records the greatest
    ``record_id`` gives the human text. Repeated deliveries change nothing.
    ``digest`` stands for the exact text.
    """
    keep = ["record_id", "paper_id", "method", "generated_at"]
    texts = co.stack_human_ai(merged, keep=keep).where(tx.has_non_whitespace("text"))
    is_human = F.col("label") == "human"
    # One text per slot: a paper has one for its human text, a record one for its machine text.
    slot = F.when(is_human, F.col("paper_id")).otherwise(F.col("record_id"))
    taken = F.struct("paper_id", "record_id", F.when(~is_human, F.col("method")).alias("method"), "text")
    latest = texts.groupBy("label", slot.alias("slot")).agg(
        F.max_by(taken, F.struct("generated_at", "record_id")).alias("taken")
    )
    return latest.select("label", "taken.*").withColumn("digest", F.sha2("text", 256))


def contradictory_digests(candidates: DataFrame) -> DataFrame:
    """Digests of the texts that stand under more than one paper or under both labels."""
    seen = candidates.groupBy("digest").agg(
        *[f(c).alias(f"{name}_{c}") for c in ("paper_id", "label") for name, f in (("min", F.min), ("max", F.max))]
    )
    return seen.where("min_paper_id <> max_paper_id OR min_label <> max_label").select("digest")


def curated_texts(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts fit for training, with the split of their paper, and those set aside as contradictory."""
    contradictory = contradictory_digests(candidates)
    kept = candidates.join(contradictory, "digest", "left_anti").withColumn("split", split_label("paper_id"))
    columns = ["paper_id", "record_id", "label", "method", "text"]
    return kept.select(*columns, "split"), candidates.join(contradictory, "digest", "left_semi").select(*columns)
