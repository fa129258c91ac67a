"""Approximate answers with stated error bounds, for tables too large to answer exactly
at interactive speed.  Every estimate is a mergeable sketch or a partial aggregate, so
nothing is gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from emporia.plans.marts import delivered

QUANTILES = (0.5, 0.9, 0.99)


def approx_customers_by_state(customers: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct persons per state by HyperLogLog++ (relative standard deviation
    ``relative_error``; 5% is five deviations)."""
    return (
        customers.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.approx_count_distinct("customer_unique_id", relative_error).cast("double").alias("customers_estimate"))
    )


def approx_delivery_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """50th, 90th and 99th percentile of delivery days; rank error at most n/accuracy."""
    d = delivered(orders)
    nulls = F.array(*[F.lit(None).cast("double") for _ in QUANTILES])
    qs = d.agg(F.coalesce(F.percentile_approx("delivery_days", list(QUANTILES), accuracy), nulls).alias("v"))
    return qs.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("delivery_days")))
    ).select(F.col("q").cast("double"), F.col("delivery_days").cast("double"))


def approx_top_sellers(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of the item rows that have a seller.

    Counts are exact partial aggregates per seller; the total is a scalar subquery."""
    with_seller = items.where(F.col("seller_id").isNotNull())
    counts = with_seller.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items_estimate"))
    total = with_seller.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("items_estimate") >= total * F.lit(share))
