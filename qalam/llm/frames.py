"""Small Spark helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qalam.session import new_run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Bits of a key filter for each key, and at most: 256 MB, which is what may be broadcast.
BITS_PER_KEY = 16
MOST_BITS = 1 << 31


def stored(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """``df`` written to the shared run folder and read back.

    Cuts the lineage: later steps, and tasks repeated after an executor is
    lost, start from these files.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept.

    Texts without other than ASCII characters take Spark's faster ``lower``.
    """
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


@dataclass
class KeyFilter:
    """64-bit keys to look for, with a bitmap of ``bits`` made from them, as rows of 4 KB, or none if there are too many."""

    keys: DataFrame
    bits: int
    bitmap: DataFrame | None


def key_filter(keys: DataFrame, key: str) -> KeyFilter:
    """A filter of the 64-bit values in ``keys[key]``, sized by their number.

    About one in sixteen other keys passes, fewer than one in four where the
    filter has its full size. For still more keys the filter holds the keys themselves.
    """
    keys = stored(keys.select(F.col(key).alias("_wanted_key")).where("_wanted_key is not null").distinct(), "keys")
    n = keys.count()
    bits = min(1 << max(BITS_PER_KEY * n - 1, 1 << 15).bit_length(), MOST_BITS)
    if 4 * n > bits:
        return KeyFilter(keys, bits, None)
    slot = F.pmod("_wanted_key", F.lit(bits)) + 1
    bitmap = keys.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits")
    )
    return KeyFilter(keys, bits, bitmap)


def with_possible_keys(df: DataFrame, key: Column, wanted: KeyFilter, name: str) -> DataFrame:
    """Add boolean ``name``: false only where ``key`` is certainly not among ``wanted``.

    A true value can be wrong, so the caller still has to compare the keys; the
    filter only keeps work and shuffles away from rows that cannot match. Its
    bitmap is broadcast, which its greatest size allows. Without a bitmap the
    keys are joined, which shuffles the rows but lets no wrong one pass.
    """
    columns = df.columns
    if wanted.bitmap is None:
        found = wanted.keys.withColumn("_is_wanted", F.lit(True))
        joined = df.withColumn("_wanted_key", key).join(found, "_wanted_key", "left")
        return joined.select(*columns, F.coalesce("_is_wanted", F.lit(False)).alias(name))
    slot = F.pmod(key, F.lit(wanted.bits)) + 1
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    bit = F.expr("getbit(_byte, _position)")
    return (
        df.withColumn("_slot", F.bitmap_bucket_number(slot))
        .withColumn("_position", F.pmod(position, F.lit(8)).cast("int"))
        .join(F.broadcast(wanted.bitmap), F.col("_slot") == F.col("_bucket"), "left")
        .withColumn("_byte", F.coalesce(byte, F.lit(0)))
        .select(*columns, (bit == 1).alias(name))
    )


def text_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so Python objects of few texts live at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
