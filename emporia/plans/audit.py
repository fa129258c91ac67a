"""Operational reports over the landed and consolidated feeds.

They answer what bronze holds before consolidating (batches, re-landed exports, late
rows, repeats), how clean each column is, and what the silver and gold steps drop or
set aside (dedup audit, invalid orders, orphan items, orders without items).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from emporia.functions.calendar import day_of, whole_days_between
from emporia.functions.parse import parse_number, parse_timestamp
from emporia.functions.text import is_padded
from emporia.operators.aggregate import value_counts
from emporia.plans.marts import item_total
from emporia.plans.typed import type_table
from emporia.sources.bronze import batches_listing
from emporia.sources.feeds import ORDERS, Feed, feed as lookup, payload_columns
from emporia.sources.silver import dedup_audit


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count_audit(bronze_orders: DataFrame) -> DataFrame:
    """Rows read from bronze, kept by the order deduplication, and dropped."""
    return dedup_audit(bronze_orders, ORDERS)


def column_value_counts(table: DataFrame, column: str) -> DataFrame:
    """Rows per exact raw value of a column (null included), most frequent first."""
    return value_counts(table, column, "value_count").orderBy(
        F.col("value_count").desc(), F.col(column).asc_nulls_last()
    )


def preview(table: DataFrame, order: list[str], rows: int = 5) -> DataFrame:
    """The first rows of a table in a stable order (code-point order of the text)."""
    return table.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(rows)


def bronze_batches(bronze_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Every landed batch of every feed with its row count."""
    return union_all([batches_listing(df, name) for name, df in bronze_by_feed.items()])


def relanded_batches(bronze_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Exports landed under two or more batch times, with all their rows."""
    per_landing = union_all([
        df.groupBy("source_file", "ingestion_timestamp").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("feed", F.lit(name))
        for name, df in bronze_by_feed.items()
    ])
    return (
        per_landing.groupBy("feed", "source_file")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.min("ingestion_timestamp").alias("first_landed"),
            F.max("ingestion_timestamp").alias("last_landed"),
            F.sum("n").alias("rows"),
        )
        .where(F.col("landings") >= 2)
    )


def duplicate_rows(bronze: DataFrame, feed_name: str) -> DataFrame:
    """Rows, distinct rows (lineage included) and distinct payloads of one feed.

    Two shuffling aggregations, each reducing the data: whole rows first, then their
    payload columns (a subset of the first grouping), then one summary row."""
    payload = payload_columns(bronze.columns)
    whole = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("n"))
    per_payload = whole.groupBy(*payload).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants"))
    return per_payload.agg(
        F.lit(feed_name).alias("feed"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("variants"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_payload_rows"),
    ).withColumn("exact_repeats", F.col("rows") - F.col("distinct_rows"))


def duplicate_rows_report(bronze_by_feed: dict[str, DataFrame]) -> DataFrame:
    return union_all([duplicate_rows(df, name) for name, df in bronze_by_feed.items()])


def column_quality(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Per payload column of one feed: rows, nulls, values the feed's typing turns into
    null, and values that change when stripped.  One pass over the table."""
    cols = payload_columns(bronze.columns)
    parsers = {c: parse_number for c in feed.numbers} | {c: parse_timestamp for c in feed.timestamps}
    text_cols = {f.name for f in bronze.schema.fields if f.dataType.simpleString() == "string"}
    stats = []
    for c in cols:
        invalid = F.count_if(F.col(c).isNotNull() & parsers[c](c).isNull()) if c in parsers else F.lit(0)
        padded = F.count_if(is_padded(c)) if c in text_cols else F.lit(0)
        stats.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(F.col(c).isNull()).alias("null_count"),
            invalid.cast("long").alias("invalid_count"),
            padded.cast("long").alias("padded_count"),
        ))
    one_row = bronze.agg(F.count(F.lit(1)).alias("rows"), F.array(*stats).alias("s"))
    return one_row.select(
        F.lit(feed.table).alias("feed"), F.inline("s"), "rows"
    ).select("feed", "column_name", "rows", "null_count", "invalid_count", "padded_count")


def data_quality_report(bronze_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Column quality of several feeds, keyed by table name."""
    return union_all([column_quality(df, lookup(name)) for name, df in bronze_by_feed.items()])


def late_arrivals(bronze_orders: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Per landing day: order rows with a parseable purchase day, those landed more than
    ``threshold_days`` after it, and the largest delay in days."""
    lagged = (
        bronze_orders.select("ingestion_date", day_of(parse_timestamp("order_purchase_timestamp")).alias("day"))
        .where(F.col("day").isNotNull())
        .withColumn("lag_days", whole_days_between("day", "ingestion_date"))
    )
    return lagged.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > threshold_days).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
    )


def order_problems() -> Column:
    """Reasons a typed order row fails validation, as an array (empty when valid)."""
    return F.filter(
        F.array(
            F.when(F.col("order_purchase_timestamp").isNull(), F.lit("bad_purchase_timestamp")),
            F.when(F.coalesce(F.col("order_status"), F.lit("")) == "", F.lit("missing_status")),
            F.when(
                F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"),
                F.lit("delivered_before_purchase"),
            ),
        ),
        lambda r: r.isNotNull(),
    )


def quarantine(silver_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed orders into (quarantine, clean).

    The quarantine holds one row per failing row and reason: stripped order id, reason
    and the purchase time as exported.  The clean table holds the typed rows without
    any reason."""
    checked = type_table(
        silver_orders.withColumn("__raw_purchase", F.col("order_purchase_timestamp")), ORDERS
    ).withColumn("__reasons", order_problems()).checkpoint()  # both tables come from it
    bad = checked.select(
        "order_id", F.explode("__reasons").alias("reason"), F.col("__raw_purchase").alias("raw_purchase_timestamp")
    )
    clean = checked.where(F.size("__reasons") == 0).select(*silver_orders.columns)
    return bad, clean


def orphan_order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Items whose stripped order id matches no typed order, per order id, with the
    revenue the revenue mart leaves out because of them."""
    known = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    orphans = items.join(known, "order_id", "left_anti")
    return orphans.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(item_total(items)), F.lit(0)).cast("double").alias("revenue"),
    )


def orders_without_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Typed order ids that no item refers to, with their row count and their status
    when all their rows agree on it."""
    per_order = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count("order_status").alias("with_status"),
            F.min("order_status").alias("lo"),
            F.max("order_status").alias("hi"),
        )
    )
    with_items = items.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return per_order.join(with_items, "order_id", "left_anti").select(
        "order_id",
        "order_rows",
        F.when((F.col("with_status") == F.col("order_rows")) & (F.col("lo") == F.col("hi")), F.col("lo"))
        .alias("order_status"),
    )
