"""Exact competition rank (1 + number of rows with a strictly better value) without a
window over the whole table.

Distinct values are counted, cut into ``buckets`` ranges at approximate quantiles (one
small aggregation), and ranked inside their range by a window partitioned by range.
Each range's offset (rows in better ranges) comes from a table of one row per range.
The ranks are then joined back on the value.  Ties share a rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def competition_rank(df: DataFrame, value: str, rank_col: str = "rank", descending: bool = True,
                     buckets: int = 64) -> DataFrame:
    """``df`` with ``rank_col`` = 1 + rows whose ``value`` is strictly better (greater
    when ``descending``).  Rows with a null value get a null rank."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__c"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(counts.approxQuantile(value, probs, 0.001))) if buckets > 1 else []
    # Range number grows with the value; better ranges are higher when descending.
    rng = sum((F.col(value) > F.lit(c)).cast("int") for c in cuts) if cuts else F.lit(0)
    ranged = counts.withColumn("__r", rng)
    per_range = ranged.groupBy("__r").agg(F.sum("__c").alias("__n"))
    better = Window.orderBy(F.col("__r").desc() if descending else F.col("__r").asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_range.select("__r", F.coalesce(F.sum("__n").over(better), F.lit(0)).alias("__off"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    inside = Window.partitionBy("__r").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        ranged.withColumn("__in", F.coalesce(F.sum("__c").over(inside), F.lit(0)))
        .join(F.broadcast(offsets), "__r")
        .select(value, (F.lit(1) + F.col("__off") + F.col("__in")).cast("long").alias(rank_col))
    )
    return df.join(ranks, value, "left")
