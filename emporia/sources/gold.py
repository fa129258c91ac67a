"""Gold: publish marts as Parquet and as one sorted, headed UTF-8 CSV file each.

Each mart is computed once and written as Parquet; its CSV is derived from the written
Parquet (not recomputed), sorted, as a single file for BI tools.  Both replace the
previous run's output, so a rerun after a failure repairs a half-published mart set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from emporia.functions.calendar import midnight


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Headed UTF-8 CSV files (in the folder ``path``), one per partition, quotes doubled, padding kept."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path, compression=compression)
    )


def export_mart(spark: SparkSession, df: DataFrame, parquet_path: str, csv_path: str | None,
                sort: list[Column]) -> int:
    """Write a mart as Parquet (and, given ``csv_path``, as one CSV file sorted by
    ``sort``); return its row count, measured on the Parquet write."""
    rows = Observation()
    df.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(parquet_path)
    if csv_path is not None:
        written = spark.read.parquet(parquet_path)
        one = written.repartition(1)
        write_csv(one.sortWithinPartitions(*sort) if sort else one, csv_path)
    return int(rows.get["rows"])


def revenue_series(spark: SparkSession, revenue_mart_path: str) -> DataFrame:
    """The published daily revenue mart as a chartable series: (midnight timestamp,
    revenue), ordered by time."""
    mart = spark.read.parquet(revenue_mart_path)
    return mart.select(midnight("order_purchase_date").alias("ts"), F.col("revenue").cast("double")).orderBy("ts")
