"""Silver: one consolidated table per feed, rebuilt in full from every bronze batch.

Only orders are deduplicated: the first landed row of each raw ``order_id`` is kept
(the earliest ``ingestion_timestamp``, then ``source_file``), so a later status update
of the same order is dropped, as is a re-landed batch.  The other feeds keep every row,
repeats included.  Values are neither stripped nor cast here; typing happens after.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from emporia.operators.dedup import first_per_key
from emporia.sources.bronze import POSITION, FeedMissingError, read_bronze
from emporia.sources.feeds import LINEAGE, Feed
from emporia.sources.layout import CODEC, is_missing


def file_position(df: DataFrame) -> list:
    """Where each row stood in its export or sits in the landed files, when ``df`` has the
    ``POSITION`` columns or is a direct Parquet scan; an empty list otherwise."""
    if set(POSITION) <= set(df.columns):
        return [F.col(c).asc() for c in POSITION]
    try:
        df.select(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    except AnalysisException:
        return []
    return [F.col("_metadata.file_path").asc(), F.col("_metadata.row_index").asc()]


def consolidate(bronze: DataFrame, feed: Feed) -> DataFrame:
    """All batches of a feed as one table; first landed row per business key if any.

    "First" is the earliest ``ingestion_timestamp``, then ``source_file``, then the
    place in the export (so its first record wins, however many parts and tasks it came in).
    When the rows do not come straight from landed files, the other columns break ties
    instead, so the choice is deterministic in every case.  Ranking by file position
    keeps the payload columns a plan does not use out of the deduplication shuffle.
    """
    if not feed.business_key:
        return bronze.drop(*POSITION)
    position = file_position(bronze)
    if not position:
        position = [c for c in bronze.columns if c not in feed.business_key and c not in LINEAGE]
    return first_per_key(bronze, list(feed.business_key), ["ingestion_timestamp", "source_file", *position]).drop(*POSITION)


@dataclass(frozen=True)
class Consolidation:
    feed: str
    rows_read: int
    rows_written: int


def build_silver(spark: SparkSession, feed: Feed, bronze_path: str, staging_path: str) -> Consolidation:
    """Rebuild one silver table: read every bronze batch, consolidate, replace the table.

    Rows read and written are measured on the write job itself.
    """
    read, written = Observation(f"read_{feed.table}"), Observation(f"written_{feed.table}")
    bronze = read_bronze(spark, bronze_path, feed, bool(feed.business_key)).observe(read, F.count(F.lit(1)).alias("n"))
    silver = consolidate(bronze, feed).observe(written, F.count(F.lit(1)).alias("n"))
    silver.write.mode("overwrite").parquet(staging_path, compression=CODEC)
    return Consolidation(feed.table, int(read.get["n"]), int(written.get["n"]))


def consolidations_frame(spark: SparkSession, results: list[Consolidation]) -> DataFrame:
    return spark.createDataFrame(
        [(r.feed, r.rows_read, r.rows_written) for r in results],
        "feed string, rows_read long, rows_written long",
    )


def read_silver(spark: SparkSession, path: str, required: bool = True) -> DataFrame | None:
    """Load a silver table; a missing required table is an error, a missing optional
    table is ``None``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if not is_missing(e):
            raise
        if required:
            raise FeedMissingError(path, "silver table not found") from e
        return None


def dedup_audit(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Rows read, kept and dropped by a feed's silver deduplication, as one row.

    Kept rows are the distinct business keys, counted without materialising the
    deduplicated table.
    """
    keys = list(feed.business_key)
    agg = bronze.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"),
        F.max(F.when(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]), 1).otherwise(0))
        .alias("null_key"),
    )
    kept = (F.col("distinct_keys") + F.coalesce(F.col("null_key"), F.lit(0))).cast("long")
    return agg.select(
        F.col("rows_read"),
        kept.alias("rows_kept"),
        (F.col("rows_read") - kept).alias("rows_dropped"),
    )
