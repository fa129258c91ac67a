"""Aggregation helpers whose semantics differ from Spark's bare functions.

* Shares of a total use a scalar subquery for the total, so the rows being divided are
  never gathered into one partition.
* Ratios are null, not an error, for a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def share_of_total(df: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add ``count / sum(count)`` as a fraction between 0 and 1.

    The total is a scalar subquery evaluated once (its shuffle is reused from the main
    plan), so no window over the whole table is needed.
    """
    total = df.agg(F.sum(count_col)).scalar()
    return df.withColumn(share_col, F.try_divide(F.col(count_col).cast("double"), total.cast("double")))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that yields null for a null or zero divisor."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def value_counts(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Rows per exact value of a column, null included as its own value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
