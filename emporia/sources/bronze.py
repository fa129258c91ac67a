"""Bronze: land CSV exports as date-partitioned Parquet with lineage columns.

Every export column is kept as text exactly as exported (no type inference), so leading
zeros, padding and junk survive, and batches can never disagree on a column's type.
Each landing appends a batch below ``ingestion_date=<day>`` and keeps earlier batches;
landing the same export twice therefore holds its rows twice.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from emporia.sources.feeds import FEEDS, Feed, canonical_order
from emporia.sources.layout import CODEC, is_missing, path_exists


class FeedMissingError(FileNotFoundError):
    """A feed's export or landed folder does not exist or holds no batch."""

    def __init__(self, path: str, detail: str = ""):
        super().__init__(f"no data at {path}" + (f": {detail}" if detail else ""))
        self.path = path


# Spark's CSV reader turns a field equal to ``nullValue`` into null, and an unquoted
# empty field arrives as ``nullValue`` while a quoted empty field ("") arrives as
# ``emptyValue``.  Moving ``nullValue`` off the empty string to a character that exports
# never contain keeps the two apart: an empty unquoted field is null, "" is empty text.
NULL_MARKER = "\u0000"


def read_export_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a headed UTF-8 CSV export, a file or a folder of parts, with every column as text.

    Fields are quoted with double quotes and a quote inside a field is doubled.  An empty
    unquoted field is null, a quoted empty field is empty text, and padding is kept.  Where quoted
    fields may hold line breaks, one task reads each file, and a large export should arrive in parts;
    without ``line_breaks`` several tasks share a file.
    """
    try:
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("quote", '"')
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .option("multiLine", line_breaks)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", NULL_MARKER)
            .option("emptyValue", "")
            .csv(path)
        )
    except AnalysisException as e:
        if not is_missing(e):
            raise
        raise FeedMissingError(path, "export not found") from e


def lineage(batch_time: dt.datetime, data_source: str, source_file: Column | None = None) -> dict[str, Column]:
    """Lineage columns of one landing: batch time, its day, export file name, source."""
    ts = F.lit(batch_time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return {
        "ingestion_timestamp": ts,
        "ingestion_date": ts.cast("date"),
        "source_file": source_file if source_file is not None else F.col("_metadata.file_name"),
        "data_source": F.lit(data_source),
    }


def with_lineage(df: DataFrame, batch_time: dt.datetime, data_source: str, source_file: Column | None = None) -> DataFrame:
    """Stamp the lineage columns on every row of an export."""
    return df.withColumns(lineage(batch_time, data_source, source_file))


#: Where a record stood in its export, stored with the rows of feeds that keep the first one of a key.
RECORD = "export_record"


def record_place() -> Column:
    """Sorts records as the export has them: by the name of the part, the piece of it that a task read, and the
    record's number there."""
    return F.struct(F.col("_metadata.file_name").alias("part"), F.col("_metadata.file_block_start").alias("piece"),
                    F.monotonically_increasing_id().alias("number"))


@dataclass(frozen=True)
class Landing:
    feed: str
    rows_written: int
    data_source: str


def ingest_feed(
    spark: SparkSession,
    feed: Feed,
    source_csv: str,
    bronze_path: str,
    batch_time: dt.datetime,
    data_source: str | None = None,
    name_parts: bool = False,
) -> Landing:
    """Land one export: read it as text, stamp lineage, append it under its day.

    ``source_csv`` is a file, or a folder holding the export's parts, whose names sort as their records follow
    each other.  ``source_file`` is its base name, or with ``name_parts`` that of each part.  Returns the number
    of records landed, measured on the write.
    """
    source = data_source or feed.domain
    rows = Observation(f"landed_{feed.table}")
    name = F.col("_metadata.file_name") if name_parts else F.lit(posixpath.basename(source_csv.rstrip("/")))
    export = read_export_csv(spark, source_csv, feed.line_breaks)
    place = {RECORD: record_place()} if feed.business_key else {}
    landed = export.withColumns(place | lineage(batch_time, source, name))
    (
        landed.observe(rows, F.count(F.lit(1)).alias("rows"))
        .write.mode("append")
        .partitionBy("ingestion_date")
        .parquet(bronze_path, compression=CODEC)
    )
    return Landing(feed.table, int(rows.get["rows"]), source)


def ingest_all(spark: SparkSession, exports_dir: str, layout, batch_time: dt.datetime,
               feeds: tuple[Feed, ...] = FEEDS, name_parts: bool = False) -> list[Landing]:
    """Land every feed's export ``<exports_dir>/<table>.csv`` (a file, or a folder of parts) under one batch time.

    Feeds are landed in list order; a missing export stops the run with an error naming
    its path, leaving the feeds before it landed and the ones after it untouched.
    """
    return [
        ingest_feed(spark, f, f"{exports_dir}/{f.table}.csv", layout.bronze(f), batch_time, name_parts=name_parts)
        for f in feeds
    ]


def landings_frame(spark: SparkSession, landings: list[Landing]) -> DataFrame:
    """The per-feed landing report as a DataFrame (one row per feed)."""
    return spark.createDataFrame(
        [(x.feed, x.rows_written, x.data_source) for x in landings],
        "feed string, rows_written long, data_source string",
    )


def streamed(path: str) -> str:
    """Where continuous landing puts its files: beside the batches at ``path``, because its log hides
    files that it did not write itself."""
    return f"{path.rstrip('/')}_streamed"


#: Columns for a row's place: in its export, where that was stored, then in the landed files (path, row number).
POSITION = ("__record", "__file_path", "__row_index")


def read_bronze(spark: SparkSession, path: str, feed: Feed | None = None, with_position: bool = False) -> DataFrame:
    """Every batch landed at a feed's bronze location, continuously or not, columns aligned by name.

    Batches whose column sets differ are merged (absent columns read as null).  The
    payload columns come first (in the feed's export order when ``feed`` is given),
    then the lineage columns in canonical order.  A missing
    location, or one without any landed batch, is an error naming the path.
    ``with_position`` appends the ``POSITION`` columns, which a union of scans no longer knows.
    """
    parts = []
    for place in [path] + [streamed(path)] * path_exists(spark, streamed(path)):
        try:
            scan = spark.read.option("mergeSchema", True).parquet(place)
            record = F.col(RECORD) if RECORD in scan.columns else F.lit(None).cast("struct<part:string,piece:bigint,number:bigint>")
            place_of_row = dict(zip(POSITION, (record, F.col("_metadata.file_path"), F.col("_metadata.row_index"))))
            parts.append((scan.withColumns(place_of_row) if with_position else scan).drop(RECORD))
        except AnalysisException as e:
            if not is_missing(e):
                raise
    if not parts:
        raise FeedMissingError(path, "no landed batch")
    df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
    columns = canonical_order([c for c in df.columns if c not in POSITION], feed)
    return df.select(*columns, *(POSITION if with_position else ()))


def batches_listing(bronze: DataFrame, feed_name: str) -> DataFrame:
    """Landed batches of one feed: one row per (ingestion_timestamp, source_file) with
    its day and row count."""
    return (
        bronze.groupBy("ingestion_timestamp", "source_file")
        .agg(F.min("ingestion_date").alias("ingestion_date"), F.count(F.lit(1)).alias("rows"))
        .select(F.lit(feed_name).alias("feed"), "ingestion_timestamp", "source_file", "ingestion_date", "rows")
    )
