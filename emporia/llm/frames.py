"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from emporia.sources.layout import shared_work_dir

#: Bits of a repeated-key filter: 8 MiB in all, whatever the number of keys.
FILTER_BITS = 1 << 26


def unused(df: DataFrame, *stems: str) -> list[str]:
    """One column name per stem that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    names = []
    for stem in stems:
        while stem.lower() in taken:
            stem = f"_{stem}"
        taken.add(stem.lower())
        names.append(stem)
    return names


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a table in the cluster's shared folder and read back.  That cuts the plan's
    history: a lost executor costs no more than the step it was working on."""
    path = shared_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(bytearray()))


def key_filter(keys: DataFrame, key: str) -> DataFrame:
    """A set of 64-bit keys as bitmap blocks (``block``, ``bits``) of at most ``FILTER_BITS``
    bits together, stored in the shared folder.  ``marked`` finds every key of the set and
    few others."""
    position = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    blocks = (keys.select(position.alias("position"))
              .groupBy(F.bitmap_bucket_number("position").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bits")))
    return stored(blocks, "key-filter")


def repeated_keys(rows: DataFrame, key: Column) -> DataFrame:
    """The filter of all values of ``key`` that more than one row has."""
    counts = rows.groupBy(key.alias("key")).count()
    return key_filter(counts.where(F.col("count") > 1), "key")


def marked(rows: DataFrame, blocks: DataFrame, key: Column, flag: str) -> DataFrame:
    """``rows`` with a boolean column ``flag``: true for every key in the filter, and by
    chance for few others.  The filter's fixed size makes it safe to broadcast."""
    block, bits = unused(rows, "filter_block", "filter_bits")
    position = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bit = F.bitmap_bit_position(position)
    byte = F.conv(F.hex(F.substring(F.col(bits), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    blocks = blocks.select(F.col("block").alias(block), F.col("bits").alias(bits))
    joined = rows.join(F.broadcast(blocks), F.bitmap_bucket_number(position) == F.col(block), "left")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return joined.withColumn(flag, found).drop(block, bits)


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` less the columns that an operator's results replace."""
    return df.drop(*names)
