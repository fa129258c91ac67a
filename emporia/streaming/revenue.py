"""Continuously maintained daily revenue.

Orders are consolidated by ``orders.consolidate_orders`` and item batches are appended
to a streamed silver items table; after each run the daily revenue mart is recomputed
from both silver tables and replaced.  Late items and late orders are therefore always
included, whatever the interleaving of the two streams or the restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emporia.plans import marts
from emporia.plans.typed import type_table
from emporia.sources.feeds import ITEMS, ORDERS
from emporia.streaming.orders import FILES_PER_BATCH, run_available, store_batch, landed_stream, silver_orders


def append_items(spark: SparkSession, landing: str, schema: StructType, items_path: str, checkpoint: str,
                 files_per_batch: int = FILES_PER_BATCH) -> None:
    """Process every item batch landed so far into the streamed silver items table."""

    def process(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, items_path, batch_id)

    run_available(landed_stream(spark, landing, schema, files_per_batch), process, checkpoint)


def publish_daily_revenue(spark: SparkSession, orders_path: str, items_path: str, mart_path: str) -> DataFrame:
    """Recompute daily revenue from the streamed silver tables and replace the mart."""
    orders = type_table(silver_orders(spark, orders_path), ORDERS)
    items = type_table(spark.read.parquet(items_path), ITEMS)
    marts.revenue_by_day(orders, items).write.mode("overwrite").parquet(mart_path)
    return spark.read.parquet(mart_path)
