"""Continuous landing of CSV exports into bronze, each file exactly once.

A file stream over the export folder picks up new files only; the Parquet file sink
records every committed micro-batch in its metadata log, so after a stop the job resumes
with the files it has not landed and a replayed micro-batch is never committed twice.
Every file is landed with the batch time of the run that lands it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from emporia.sources.bronze import NULL_MARKER, streamed, with_lineage
from emporia.sources.feeds import Feed


def export_schema(feed: Feed) -> StructType:
    """Every export column as text."""
    return StructType([StructField(c, StringType()) for c in feed.columns])


def land_new_exports(spark: SparkSession, exports: str, feed: Feed, bronze_path: str, checkpoint: str,
                     batch_time: dt.datetime, source_file: Column | None = None,
                     files_per_batch: int = 50) -> None:
    """Land every export file under ``exports`` not landed before; stop when done.

    ``source_file`` defaults to the name of each file.  An export whose header is not the feed's
    column list in order stops the job before anything of its batch is landed."""
    stream = (
        spark.readStream.schema(export_schema(feed))
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(exports)
    )
    landed: DataFrame = with_lineage(stream, batch_time, feed.domain, source_file)
    query = (
        landed.writeStream.format("parquet")
        .partitionBy("ingestion_date")
        .option("path", streamed(bronze_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
