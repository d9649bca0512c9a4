"""Reading the corpus tables.

Tables are Parquet, one folder or file per table under a data folder. Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The three generation subsets and the method tag each carries in the merged corpus.
SUBSET_METHODS = {
    "by_polishing": "polishing",
    "from_title": "title",
    "from_title_and_content": "content",
}

SUBSET_SCHEMA = (
    "record_id BIGINT, paper_id BIGINT, journal_code STRING, pub_year INT, title STRING, "
    "original_abstract STRING, allam_generated_abstract STRING, generated_at TIMESTAMP"
)

INCOMING_SCHEMA = (
    "event_id BIGINT, event_time TIMESTAMP, arrival_time TIMESTAMP, channel STRING, "
    "text STRING, method STRING, label STRING"
)

# Upper bound on the stop list that is inlined into cleaning expressions.
MAX_STOP_WORDS = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_subsets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three generation subsets, keyed by their method tag."""
    return {method: read_table(spark, data_dir, name) for name, method in SUBSET_METHODS.items()}


def load_stop_words(spark: SparkSession, data_dir: str, table: str = "stop_words") -> list[str]:
    """The stop list as Python strings, after checking that it is small.

    The list is inlined into the cleaning expression as a hash set, so it must
    stay bounded; a larger list belongs in a join instead.
    """
    df = read_table(spark, data_dir, table).select("word").where(F.col("word").isNotNull())
    rows = df.limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop list {table} holds more than {MAX_STOP_WORDS} words")
    return sorted({r.word for r in rows})
