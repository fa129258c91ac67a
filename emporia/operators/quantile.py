"""Exact order statistics of a numeric column without gathering it in one place.

``kth_smallest`` narrows a value range with histogram passes: each pass is one
distributed aggregation that counts, per bucket of the current range, the values and
their minimum and maximum.  The bucket holding the wanted rank becomes the next range,
so the driver only ever sees ``buckets`` rows per pass.  Once the range holds at most
``final_rows`` values (or a single distinct value), its distinct values and their counts
are fetched and the rank is read off.  The result is exact for any distribution; a
skewed or tied distribution only changes how fast the range narrows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def kth_smallest(values: DataFrame, col: str, ranks: list[int], buckets: int = 1024,
                 final_rows: int = 65_536, stats: tuple[int, float, float] | None = None) -> dict[int, float]:
    """Values at 1-based ``ranks`` in ascending order of non-null ``col``.

    ``values`` should be cheap to scan repeatedly (checkpointed or persisted by the
    caller).  ``stats`` = (count, min, max) of the column when already known.
    """
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    if stats is None:
        row = v.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        stats = (row["n"], row["lo"], row["hi"])
    n = stats[0]
    for k in ranks:
        if k < 1 or k > n:
            raise ValueError(f"rank {k} outside 1..{n}")
    # Each pending search: (ranks, values below the range, values in it, lo, hi).
    pending = [(sorted(set(ranks)), 0, n, stats[1], stats[2])]
    out: dict[int, float] = {}
    while pending:
        wanted, below, count, lo, hi = pending.pop()
        if lo == hi:
            out.update({k: lo for k in wanted})
            continue
        in_range = v.where((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
        if count <= final_rows:
            acc, todo = below, list(wanted)
            for row in in_range.groupBy("v").count().orderBy("v").toLocalIterator():
                acc += row["count"]
                while todo and todo[0] <= acc:
                    out[todo.pop(0)] = row["v"]
                if not todo:
                    break
            continue
        width = (hi - lo) / buckets
        bucket = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1))
        hist = (
            in_range.groupBy(bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .orderBy("b")
            .collect()
        )
        acc = below
        for row in hist:
            inside = [k for k in wanted if acc < k <= acc + row["c"]]
            if inside:
                pending.append((inside, acc, row["c"], row["lo"], row["hi"]))
            acc += row["c"]
    return out


def median_ranks(n: int) -> tuple[int, int]:
    """1-based ranks whose values average to the median of ``n`` values."""
    return (n + 1) // 2, n // 2 + 1


def exact_median(values: DataFrame, col: str, stats: tuple[int, float, float] | None = None) -> float | None:
    """Exact median of the non-null values of ``col`` (mean of the two middle values for
    an even count); ``None`` when there is no value.  ``values`` should be cheap to scan
    repeatedly; ``stats`` = (count, min, max) when already known."""
    if stats is None:
        row = values.agg(F.count(col).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi")).first()
        stats = (row["n"], row["lo"], row["hi"])
    if stats[0] == 0:
        return None
    lower, upper = median_ranks(stats[0])
    found = kth_smallest(values, col, [lower, upper], stats=stats)
    return (found[lower] + found[upper]) / 2.0
