"""Small hand-written extracts: bronze tables whose rows name only the columns that matter."""

import datetime as dt

from emporia.sources.feeds import FEEDS, feed

FIRST_LANDING = dt.datetime(2023, 1, 5, 2)
LINEAGE_TYPES = "ingestion_timestamp timestamp_ntz, ingestion_date date, source_file string, data_source string"


def write_tables(spark, folder: str, **tables: list[dict]) -> str:
    """One Parquet table per feed below ``folder``; feeds without rows are empty.  ``landed`` sets a row's
    ``ingestion_timestamp``."""
    for f in FEEDS:
        rows = []
        for row in tables.get(f.table, []):
            landed = row.get("landed", FIRST_LANDING)
            name = row.get("source_file", f"{f.table}_{landed:%Y%m%d}.csv")
            rows.append((*(row.get(c) for c in feed(f.table).columns), landed, landed.date(), name, f.domain))
        kinds = {"campaign_id": "long"}
        schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in f.columns) + ", " + LINEAGE_TYPES
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{f.table}.parquet")
    return folder
