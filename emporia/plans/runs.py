"""The three lake runs — ingest, consolidate, publish — and a full run of all three.

* ``ingest``: land every CSV export of a batch in bronze under one batch time.
* ``consolidate``: rebuild every silver table from all bronze batches.
* ``publish``: type the silver tables and replace every gold mart (Parquet and CSV).

Each run returns a small report (one row per feed or mart) as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from emporia.plans.layers import Layers
from emporia.plans.marts import MART_SORT, build_marts, sort_columns
from emporia.sources.bronze import FeedMissingError, ingest_all, landings_frame
from emporia.sources.feeds import FEEDS, Feed
from emporia.sources.gold import export_mart
from emporia.sources.layout import LakeLayout, SnapshotFolder
from emporia.sources.silver import build_silver, consolidations_frame

MART_ORDER = tuple(MART_SORT)


def ingest(spark: SparkSession, exports_dir: str, lake: LakeLayout, batch_time: dt.datetime, name_parts: bool = False) -> DataFrame:
    """Land ``<exports_dir>/<table>.csv`` of every feed; stops at the first missing export.  With ``name_parts`` each part
    of an export is landed under its own name."""
    return landings_frame(spark, ingest_all(spark, exports_dir, lake, batch_time, name_parts=name_parts))


def consolidate(spark: SparkSession, bronze: LakeLayout | SnapshotFolder, lake: LakeLayout,
                feeds: tuple[Feed, ...] = FEEDS, skip_absent: bool = False) -> DataFrame:
    """Rebuild every silver table of ``lake`` from the bronze batches at ``bronze``.  A feed without any
    is an error, unless ``skip_absent`` allows it and the feed is optional."""
    results = []
    for f in feeds:
        try:
            results.append(build_silver(spark, f, bronze.bronze(f), lake.staging(f)))
        except FeedMissingError:
            if f.required or not skip_absent:
                raise
    return consolidations_frame(spark, results)


def publish(spark: SparkSession, layers: Layers, lake: LakeLayout, csv: bool = True) -> DataFrame:
    """Publish every mart the silver tables allow; products and sellers must exist.

    Without ``customer_state`` the three state marts are skipped."""
    for required in ("products", "sellers"):
        layers.silver(required)
    builders = build_marts(layers)
    report = []
    for name in MART_ORDER:
        if name not in builders:
            continue
        rows = export_mart(
            spark, builders[name](), lake.curated(name), lake.curated_csv(name) if csv else None,
            sort_columns(MART_SORT[name]),
        )
        report.append((name, rows))
    return spark.createDataFrame(report, "mart string, rows long")


def mart_totals(spark: SparkSession, lake: LakeLayout, names: Iterable[str] = MART_ORDER) -> DataFrame:
    """Rows of each published mart, and the sum of its last column, to compare two runs or two lakes by."""
    def totals(name: str) -> DataFrame:
        mart = spark.read.parquet(lake.curated(name))
        return mart.agg(F.lit(name).alias("mart"), F.count("*").alias("rows"),
                        F.coalesce(F.sum(F.col(mart.columns[-1]).cast("double")), F.lit(0.0)).alias("measure_sum"))
    return reduce(DataFrame.unionByName, map(totals, names))


def full_run(spark: SparkSession, exports_dir: str, lake: LakeLayout, batch_time: dt.datetime, name_parts: bool = False) -> DataFrame:
    """Ingest, consolidate and publish in order, under one batch time."""
    ingest(spark, exports_dir, lake, batch_time, name_parts)
    consolidate(spark, lake, lake)
    return publish(spark, Layers.from_staging(spark, lake), lake)
