"""Streaming monitor of landed order-item batches.

A streaming aggregation keyed by (``ingestion_timestamp``, ``source_file``) keeps one
small state row per landed batch in the checkpoint's state store.  Each trigger stores the landed
batches whose counts changed, and ``monitored_batches`` reads the newest state of each, so a
batch split across micro-batches or replayed after a restart is still counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from emporia.functions.calendar import whole_days_between
from emporia.functions.parse import parse_number, parse_timestamp
from emporia.streaming.orders import BATCH, FILES_PER_BATCH, run_available, store_batch, landed_stream


def batch_health(stream: DataFrame) -> DataFrame:
    """Rows, unparseable and null prices, and the largest delay in whole days from the
    shipping limit date to the landing day, per landed batch."""
    lag = whole_days_between(parse_timestamp("shipping_limit_date").cast("date"), "ingestion_date")
    return stream.groupBy("ingestion_timestamp", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price").isNotNull() & parse_number("price").isNull()).alias("bad_price_rows"),
        F.count_if(F.col("price").isNull()).alias("null_price_rows"),
        F.max(lag).alias("max_shipping_lag_days"),
    )


def monitor_items(spark: SparkSession, landing: str, schema: StructType, table_path: str, checkpoint: str,
                  files_per_batch: int = FILES_PER_BATCH) -> None:
    """Process every item batch landed so far; ``monitored_batches`` reads the result."""
    stream = batch_health(landed_stream(spark, landing, schema, files_per_batch))
    run_available(stream, lambda changed, batch_id: store_batch(changed, table_path, batch_id), checkpoint, "update")


def monitored_batches(spark: SparkSession, table_path: str) -> DataFrame:
    """The health of every landed batch."""
    stored = spark.read.parquet(table_path)
    values = [c for c in stored.columns if c not in (BATCH, "ingestion_timestamp", "source_file")]
    newest = F.max_by(F.struct(*values), BATCH).alias("newest")
    return stored.groupBy("ingestion_timestamp", "source_file").agg(newest).select(
        "ingestion_timestamp", "source_file", "newest.*")
