"""Keyed deduplication: keep one row per key by a stated order.

Both operators are a ``row_number() = 1`` filter, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle and a final one after it: each map task already
keeps a single row per key, so a key that holds a large share of all rows costs no more
shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _order(cols: list[str | Column], descending: set[str] = frozenset()) -> list[Column]:
    out = []
    for c in cols:
        if isinstance(c, Column):
            out.append(c)
        elif c in descending:
            out.append(F.col(c).desc_nulls_last())
        else:
            out.append(F.col(c).asc_nulls_first())
    return out


def first_per_key(df: DataFrame, keys: list[str | Column], order: list[str | Column]) -> DataFrame:
    """The first row of each key when rows are ordered ascending by ``order`` (nulls
    first, strings by code point).  A null key is a key of its own."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_per_key(
    df: DataFrame,
    keys: list[str | Column],
    newest_first: list[str] = ("ingestion_timestamp", "source_file"),
    tie_break: list[str] | None = None,
) -> DataFrame:
    """The most recently landed row of each key: greatest ``newest_first`` values, then
    the smallest ``tie_break`` values (default: every other column in table order)."""
    if tie_break is None:
        key_names = {k for k in keys if isinstance(k, str)}
        tie_break = [c for c in df.columns if c not in newest_first and c not in key_names]
    order = _order(list(newest_first), descending=set(newest_first)) + _order(list(tie_break))
    return first_per_key(df, keys, order)
