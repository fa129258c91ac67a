"""Nightly refresh: silver and the gold marts brought up to date with what landed since the last run.

A run adds the new landings to the silver tables, finds the purchase days and customer states that they touch,
and computes the marts' rows for those alone; the other rows are taken over from the last run.  Late rows
therefore correct days published earlier.  Each run writes into folders of its own number and is recorded once it
is complete, so a run that was stopped is simply done again, and how landings fall into runs makes no difference.

Two marts describe all orders at once: the status share adds up counts, and the delivery summary, whose
median has no partial form, reads two columns of all orders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from emporia.functions.calendar import day_of
from emporia.functions.parse import parse_timestamp
from emporia.functions.text import strip
from emporia.operators.aggregate import share_of_total
from emporia.plans.layers import Layers
from emporia.plans.marts import DAY, MART_SORT, STATE_MARTS, build_marts, sort_columns
from emporia.sources.bronze import FeedMissingError, read_bronze
from emporia.sources.feeds import CUSTOMERS, FEEDS, ITEMS, ORDERS, PAYMENTS, REVIEWS, Feed
from emporia.sources.gold import export_mart
from emporia.sources.layout import CODEC, LakeLayout, SnapshotFolder, is_missing
from emporia.sources.silver import consolidate

RUN = "refresh_run"
#: What each mart's rows are replaced by; marts that describe all orders at once have none.
MART_KEY = {name: None if name in ("order_status_share", "delivery_kpis") else "date" if name == "dim_date"
            else "customer_state" if name in STATE_MARTS else DAY for name in MART_SORT}


def refresh(spark: SparkSession, bronze: LakeLayout | SnapshotFolder, lake: LakeLayout, until: dt.datetime | None = None) -> int:
    """Apply every landing at ``bronze`` that the last complete run did not have, up to ``until`` if given, and return
    the number of this run (that of the last one if nothing is new).

    Landings arrive in ascending ``ingestion_timestamp`` order, each as a whole.  The lake's silver tables and marts
    must not be written by other runs than these.
    """
    last, since = _last_run(spark, lake)
    landed = {}
    for feed in FEEDS:
        try:
            rows = read_bronze(spark, bronze.bronze(feed), feed, bool(feed.business_key))
        except FeedMissingError:
            if feed.required:
                raise
            continue
        landed[feed] = rows.where(F.lit(True) if since is None else F.col("ingestion_timestamp") > F.lit(since)).where(
            F.lit(True) if until is None else F.col("ingestion_timestamp") <= F.lit(until))
    newest = reduce(DataFrame.unionByName, (rows.select("ingestion_timestamp") for rows in landed.values())).agg(
        F.max("ingestion_timestamp")).first()[0]
    if newest is None:
        return last
    run = last + 1
    for feed, rows in landed.items():
        # A landing that arrives while the run is under way waits for the next one.
        _add_to_silver(spark, feed, rows.where(F.col("ingestion_timestamp") <= F.lit(newest)), lake, run)
    _update_marts(spark, lake, run)
    spark.createDataFrame([(newest,)], "until timestamp_ntz").coalesce(1).write.mode("overwrite").parquet(f"{lake.table('refreshes')}/{RUN}={run}")
    return run


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return None


def _last_run(spark: SparkSession, lake: LakeLayout) -> tuple[int, dt.datetime | None]:
    runs = _read(spark, lake.table("refreshes"))
    last = runs.orderBy(F.desc(RUN)).first() if runs is not None else None
    return (last[RUN], last["until"]) if last else (0, None)


def _add_to_silver(spark: SparkSession, feed: Feed, rows: DataFrame, lake: LakeLayout, run: int) -> None:
    """Store a run's new rows in its own part of the silver table; of orders, those whose id is new."""
    rows = consolidate(rows, feed)
    if feed.business_key and run > 1:
        known = spark.read.parquet(lake.staging(feed)).where(F.col(RUN) < run).select(*(F.col(k).alias(f"known_{k}") for k in feed.business_key))
        same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in feed.business_key))
        rows = rows.join(known, same, "left_anti")
    rows.write.mode("overwrite").parquet(f"{lake.staging(feed)}/{RUN}={run}", compression=CODEC)


def _only(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose stripped ``column`` is among ``keys`` (one column)."""
    key = keys.columns[0]
    return rows.join(keys.withColumnRenamed(key, "wanted_key"), strip(column) == F.col("wanted_key"), "left_semi")


def _update_marts(spark: SparkSession, lake: LakeLayout, run: int) -> None:
    silver = {feed: _read(spark, lake.staging(feed)) for feed in FEEDS}
    new = {feed: rows.where(F.col(RUN) == run) for feed, rows in silver.items() if rows is not None}
    orders, customers = silver[ORDERS], silver[CUSTOMERS]

    touched = reduce(DataFrame.union, (new[f].select(strip("order_id").alias("order_id")) for f in (ORDERS, ITEMS, PAYMENTS, REVIEWS)))
    day = day_of(parse_timestamp("order_purchase_timestamp"))
    days = _only(orders, "order_id", touched).select(day.alias(DAY)).where(F.col(DAY).isNotNull()).distinct().checkpoint()
    day_orders = orders.join(days, day == days[DAY], "left_semi")
    day_ids = day_orders.select(strip("order_id").alias("order_id")).distinct().checkpoint()
    by_day = {ORDERS: day_orders} | {f: _only(silver[f], "order_id", day_ids) for f in (ITEMS, PAYMENTS, REVIEWS)}
    changed = {DAY: days, "date": days.withColumnRenamed(DAY, "date")}
    builders = build_marts(_layers(spark, silver | by_day))
    if "customer_state" in customers.columns:
        buyers = new[ORDERS].select(strip("customer_id").alias("customer_id"))
        state = strip("customer_state").alias("customer_state")
        states = (_only(customers, "customer_id", buyers).select(state).union(new[CUSTOMERS].select(state))
                  .where("customer_state is not null").distinct().checkpoint())
        state_customers = _only(customers, "customer_state", states)
        changed["customer_state"] = states
        by_state = build_marts(_layers(spark, silver | {CUSTOMERS: state_customers}))
        builders |= {name: by_state[name] for name in STATE_MARTS if name in by_state}
    builders |= {"delivery_kpis": build_marts(_layers(spark, silver))["delivery_kpis"],
                 "order_status_share": lambda: _status_share(_layers(spark, new).orders, _kept(spark, lake, "order_status_share", run))}

    for name, build in builders.items():
        mart, key, old = build(), MART_KEY[name], _kept(spark, lake, name, run)
        if key and old is not None:
            mart = mart.unionByName(old.join(changed[key], key, "left_anti"))
        mart.write.mode("overwrite").parquet(_version(lake, name, run))
        export_mart(spark, spark.read.parquet(_version(lake, name, run)), lake.curated(name), lake.curated_csv(name), sort_columns(MART_SORT[name]))


def _layers(spark: SparkSession, silver: dict[Feed, DataFrame | None]) -> Layers:
    load: Callable[[Feed], DataFrame | None] = silver.get
    return Layers(spark, load)


def _version(lake: LakeLayout, mart: str, run: int) -> str:
    return f"{lake.table('mart_versions')}/{mart}/run_{run}"


def _kept(spark: SparkSession, lake: LakeLayout, mart: str, run: int) -> DataFrame | None:
    """The mart as the run before left it."""
    return _read(spark, _version(lake, mart, run - 1))


def _status_share(new_orders: DataFrame, old: DataFrame | None) -> DataFrame:
    counts = new_orders.groupBy("order_status").agg(F.count("*").alias("orders_count"))
    if old is not None:
        counts = counts.unionByName(old.drop("orders_share")).groupBy("order_status").agg(F.sum("orders_count").alias("orders_count"))
    return share_of_total(counts, "orders_count", "orders_share")
