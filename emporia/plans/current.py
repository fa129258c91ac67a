"""Current state and history of keyed feeds.

Exports re-send rows: an order appears first with an early status and again with its
final one, customers and products are re-sent with new attributes.  These plans key each
feed by its stripped id and keep the newest landed version (current state), or trace
how an order's status changed from batch to batch (history).

Version order of a key: ``ingestion_timestamp``, then ``source_file``; remaining ties go
to the smallest raw id and then the smallest other columns, nulls first, text by code
point.  Newest means greatest in the first two and smallest in the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from emporia.functions.text import strip
from emporia.operators.dedup import latest_per_key

NEWEST_FIRST = ["ingestion_timestamp", "source_file"]


def _tie_break(df: DataFrame, key: str) -> list[str]:
    return [key] + [c for c in df.columns if c not in NEWEST_FIRST and c != key]


def newest_landed(landed: DataFrame, key: str) -> DataFrame:
    """Newest landed row per stripped ``key``, as landed."""
    return latest_per_key(landed, [strip(key)], NEWEST_FIRST, _tie_break(landed, key))


def latest_by_stripped_key(landed: DataFrame, key: str, strip_columns: list[str] = ()) -> DataFrame:
    """Newest landed row per stripped ``key``; the key and ``strip_columns`` returned
    stripped, everything else as landed."""
    return newest_landed(landed, key).withColumns({c: strip(c) for c in [key, *strip_columns] if c in landed.columns})


def orders_current(landed_orders: DataFrame) -> DataFrame:
    """Current-state orders: the newest landed row per stripped order id."""
    return latest_by_stripped_key(landed_orders, "order_id")


def customers_latest(landed_customers: DataFrame) -> DataFrame:
    """Current customer dimension: newest landed attributes per stripped customer id."""
    return latest_by_stripped_key(
        landed_customers,
        "customer_id",
        ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
    )


def products_latest(landed_products: DataFrame) -> DataFrame:
    """Current product catalogue: newest landed row per stripped product id, id and
    category stripped, measures as landed."""
    return latest_by_stripped_key(landed_products, "product_id", ["product_category_name"])


def sellers_latest(landed_sellers: DataFrame) -> DataFrame:
    """Current sellers: newest landed row per stripped seller id, text stripped."""
    return latest_by_stripped_key(
        landed_sellers, "seller_id", ["seller_zip_code_prefix", "seller_city", "seller_state"]
    )


def _version_order(landed: DataFrame, key: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in NEWEST_FIRST + _tie_break(landed, key)]


def status_transitions(landed_orders: DataFrame) -> DataFrame:
    """Orders per (first landed status, last landed status) pair."""
    version = F.struct(*[F.col(c) for c in NEWEST_FIRST + _tie_break(landed_orders, "order_id")])
    ends = (
        landed_orders.withColumn("__status", strip("order_status"))
        .groupBy(strip("order_id").alias("__key"))
        .agg(F.min_by("__status", version).alias("first_status"), F.max_by("__status", version).alias("last_status"))
    )
    return ends.groupBy("first_status", "last_status").agg(F.count(F.lit(1)).alias("orders"))


def order_status_history(landed_orders: DataFrame) -> DataFrame:
    """Type-2 history of order status: one row per period an order kept the same landed
    status, closed by the start of the next period."""
    w = Window.partitionBy("__key").orderBy(*_version_order(landed_orders, "order_id"))
    versions = landed_orders.select(
        strip("order_id").alias("__key"),
        strip("order_status").alias("order_status"),
        *[F.col(c) for c in landed_orders.columns if c != "order_status"],
    )
    starts = versions.withColumn("__prev", F.lag("order_status").over(w)).withColumn(
        "__first", F.row_number().over(w) == 1
    ).where(F.col("__first") | ~F.col("order_status").eqNullSafe(F.col("__prev")))
    w2 = Window.partitionBy("__key").orderBy(*_version_order(landed_orders, "order_id"))
    periods = starts.withColumn("valid_to", F.lead("ingestion_timestamp").over(w2))
    return periods.select(
        F.col("__key").alias("order_id"),
        "order_status",
        F.col("ingestion_timestamp").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
