"""Typed tables: silver rows with each feed's listed columns stripped or parsed.

A listed column that a table lacks is skipped and unlisted columns pass through, so a
typed table has the same rows and columns as its silver table.  Bad values become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emporia.functions.parse import parse_number, parse_timestamp
from emporia.functions.text import strip
from emporia.sources.feeds import Feed


def type_table(silver: DataFrame, feed: Feed) -> DataFrame:
    """Strip, parse numbers and parse timestamps as the feed lists them (in place)."""
    present = set(silver.columns)
    exprs = {}
    for c in feed.strip:
        if c in present:
            exprs[c] = strip(c)
    for c in feed.numbers:
        if c in present:
            exprs[c] = parse_number(c)
    for c in feed.timestamps:
        if c in present:
            exprs[c] = parse_timestamp(c)
    return silver.withColumns(exprs) if exprs else silver
