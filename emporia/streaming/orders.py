"""Streaming consolidation and current-state merge of the order feed.

Both merge on read.  Each micro-batch stores one row per order id in a partition of its own, the first
landed one for silver and the newest for the current state, and reading picks among the stored
rows by the same rule.  So a micro-batch costs the same however long the history is, replaying one
changes nothing, and any division of the landed files into micro-batches gives the table that
one run over all of them would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from emporia.operators.dedup import first_per_key
from emporia.plans.current import newest_landed, orders_current
from emporia.sources.feeds import LINEAGE

BATCH = "stream_batch"
#: Landed files in a micro-batch, at most.
FILES_PER_BATCH = 1000


def store_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def run_available(stream: DataFrame, process, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode).foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landed_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Landed Parquet batches below ``landing`` as a stream, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def consolidate_orders(spark: SparkSession, landing: str, schema: StructType, silver_path: str,
                       checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Process every order batch landed so far; ``silver_orders`` reads the result."""

    def process(batch: DataFrame, batch_id: int) -> None:
        store_batch(_first_landed(batch), silver_path, batch_id)

    run_available(landed_stream(spark, landing, schema, files_per_batch), process, checkpoint)


def _first_landed(orders: DataFrame) -> DataFrame:
    payload = [c for c in orders.columns if c not in LINEAGE and c != "order_id"]
    return first_per_key(orders, ["order_id"], ["ingestion_timestamp", "source_file", *payload])


def silver_orders(spark: SparkSession, silver_path: str) -> DataFrame:
    """The streamed silver orders table: the first landed row per raw order id."""
    return _first_landed(spark.read.parquet(silver_path).drop(BATCH))


def merge_orders(spark: SparkSession, landing: str, schema: StructType, state_path: str,
                 checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Process every order batch landed so far; ``current_orders`` reads the result."""

    def process(batch: DataFrame, batch_id: int) -> None:
        store_batch(newest_landed(batch, "order_id"), state_path, batch_id)

    run_available(landed_stream(spark, landing, schema, files_per_batch), process, checkpoint)


def current_orders(spark: SparkSession, state_path: str) -> DataFrame:
    """Current-state orders: the newest landed row per stripped order id."""
    return orders_current(spark.read.parquet(state_path).drop(BATCH))
