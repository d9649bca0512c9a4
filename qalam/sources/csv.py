"""CSV sinks and sources that keep Arabic text with quotes and newlines intact.

Spark's CSV defaults trim leading and trailing whitespace on write, escape
quotes with a backslash and read one physical line per record. The corpus
holds texts with commas, double quotes, newlines and edge whitespace, so the
writer doubles quotes (RFC 4180), keeps whitespace and writes timestamps with
microseconds and an offset; the reader reads multi-line records with the same
quote rules.

A multi-line CSV file cannot be split, so one task reads each file: write the
corpus as many part files, and convert it to Parquet before heavy work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """Write ``df`` as a CSV folder with a header and no index column, plain unless a ``compression`` is given."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv`.

    With no ``schema`` the column types are inferred, which reads the data one
    extra time; pass the schema when it is known.
    """
    reader = spark.read.options(**_READ_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_single_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a small, already bounded result as one CSV part file."""
    write_csv(df.coalesce(1), path, mode)
