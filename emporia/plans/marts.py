"""The eleven gold marts of the order lake.

Every mart takes typed tables (see ``emporia.plans.typed``) and returns an unsorted
DataFrame; ``MART_SORT`` gives the order of each mart's published CSV.

Conventions shared by the marts:

* *Day* is the calendar date of the order's ``order_purchase_timestamp``, also for
  items, payments and reviews.
* Fact tables (items, payments, reviews) meet orders on the stripped ``order_id``; every
  matching pair counts, null ids never match and unmatched rows drop.  Facts are first
  reduced to one row per order (map-side combined), so the join moves one row per order
  instead of one per fact and a heavily repeated order id cannot skew it.
* Money is summed as an exact decimal and returned as double; an all-null sum is 0.0.
* Customers are joined on the stripped ``customer_id`` and repeated customer rows fan
  out; they are reduced to (customer, state, multiplicity) first, which keeps the
  fan-out exact while bounding the join to one row per customer and state.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, functions as F

from emporia.functions.calendar import date_parts, day_of, elapsed_days
from emporia.functions.parse import MONEY_TYPE, money
from emporia.operators.aggregate import ratio, share_of_total
from emporia.operators.quantile import exact_median

DAY = "order_purchase_date"


# --- shared building blocks -------------------------------------------------------

def purchase_day(orders: DataFrame) -> DataFrame:
    """Orders with their purchase day."""
    return orders.withColumn(DAY, day_of("order_purchase_timestamp"))


def dated_order_ids(orders: DataFrame) -> DataFrame:
    """(order_id, day) of every order row with an id and a purchase day."""
    return (
        orders.select("order_id", day_of("order_purchase_timestamp").alias(DAY))
        .where(F.col("order_id").isNotNull() & F.col(DAY).isNotNull())
    )


def item_total(items: DataFrame) -> Column:
    """Price plus freight as an exact decimal; null when either is null.  A column that the
    table lacks counts as zero."""
    price, freight = (money(c) if c in items.columns else F.lit(0).cast(MONEY_TYPE) for c in ("price", "freight_value"))
    return price + freight


def item_totals_per_order(items: DataFrame) -> DataFrame:
    """One row per order id: sum of item totals (null when every total is null) and the
    number of item rows."""
    return (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(item_total(items)).alias("items_total"), F.count(F.lit(1)).alias("item_rows"))
    )


def delivered(orders: DataFrame) -> DataFrame:
    """Order rows with both a purchase and a delivery time, whatever their status, with
    signed fractional delivery days and the late flag (delivered strictly after a known
    estimate; no estimate means not late)."""
    return (
        orders.where(
            F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
        )
        .withColumn("delivery_days", elapsed_days("order_purchase_timestamp", "order_delivered_customer_date"))
        .withColumn(
            "is_late",
            F.col("order_estimated_delivery_date").isNotNull()
            & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")),
        )
    )


def customer_states(customers: DataFrame) -> DataFrame:
    """(customer_id, customer_state, n): how many customer rows give a customer a state."""
    return (
        customers.where(F.col("customer_id").isNotNull() & F.col("customer_state").isNotNull())
        .groupBy("customer_id", "customer_state")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def money_total(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("double")


# --- the marts ----------------------------------------------------------------------

def dim_date(orders: DataFrame) -> DataFrame:
    """One row per observed purchase day with its calendar parts; gaps stay gaps."""
    days = orders.select(day_of("order_purchase_timestamp").alias("date")).where(F.col("date").isNotNull()).distinct()
    return days.select("date", *[c.alias(name) for name, c in date_parts("date").items()])


def orders_by_day(orders: DataFrame) -> DataFrame:
    """Order rows per day and status; rows without a day or a status are left out."""
    return (
        purchase_day(orders)
        .where(F.col(DAY).isNotNull() & F.col("order_status").isNotNull())
        .groupBy(DAY, "order_status")
        .agg(F.count(F.lit(1)).alias("orders_count"))
    )


def order_status_share(orders: DataFrame) -> DataFrame:
    """Order rows and their share per status; null status and undated rows count."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders_count"))
    return share_of_total(counts, "orders_count", "orders_share")


def delivery_kpis(orders: DataFrame) -> DataFrame:
    """One row: delivered orders, mean and exact median delivery days, late orders and
    late rate.  With no delivered order: (0, null, null, 0, null).

    The delivered rows are reduced to (delivery days, late flag) and checkpointed in the
    shared checkpoint folder; the summary and the histogram passes of the exact median
    (``exact_median``) then scan that narrow table instead of re-deduplicating orders.
    These passes run when this function is called."""
    d = delivered(orders).select("delivery_days", "is_late").checkpoint(eager=True)
    summary = d.agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.count_if("is_late").alias("late_orders"),
        F.min("delivery_days").alias("lo"),
        F.max("delivery_days").alias("hi"),
    )
    s = summary.first()
    median = exact_median(d, "delivery_days", stats=(s["delivered_orders"], s["lo"], s["hi"]))
    return summary.select(
        "delivered_orders",
        "avg_delivery_days",
        F.lit(median).cast("double").alias("median_delivery_days"),
        "late_orders",
        ratio("late_orders", "delivered_orders").alias("late_rate"),
    )


def revenue_by_day(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sum of price plus freight per purchase day, for every status; days without any
    joined item row are absent."""
    return (
        dated_order_ids(orders)
        .join(item_totals_per_order(items), "order_id")
        .groupBy(DAY)
        .agg(money_total("items_total").alias("revenue"))
    )


def orders_per_day(orders: DataFrame) -> DataFrame:
    """Distinct order ids per purchase day, orders without items included."""
    return dated_order_ids(orders).groupBy(DAY).agg(F.count_distinct("order_id").alias("orders"))


def aov_by_day(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Daily revenue divided by all distinct orders placed that day."""
    return (
        revenue_by_day(orders, items)
        .join(orders_per_day(orders), DAY, "left")
        .select(DAY, "revenue", F.coalesce("orders", F.lit(0)).alias("orders"))
        .withColumn("aov", ratio("revenue", "orders"))
    )


def payment_mix_by_day(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment value per purchase day and payment type (long form, sums)."""
    per_order = (
        payments.where(F.col("order_id").isNotNull() & F.col("payment_type").isNotNull())
        .groupBy("order_id", "payment_type")
        .agg(F.sum(money("payment_value")).alias("value"))
    )
    return (
        dated_order_ids(orders)
        .join(per_order, "order_id")
        .groupBy(DAY, "payment_type")
        .agg(money_total("value").alias("payment_value_sum"))
    )


def review_score_by_day(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review score per purchase day over review rows with a score; an order
    reviewed twice counts twice."""
    per_order = (
        reviews.where(F.col("order_id").isNotNull() & F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("score_sum"), F.count(F.lit(1)).alias("scores"))
    )
    return (
        dated_order_ids(orders)
        .join(per_order, "order_id")
        .groupBy(DAY)
        .agg((F.sum("score_sum") / F.sum("scores")).alias("avg_review_score"))
    )


def customers_by_state(customers: DataFrame) -> DataFrame:
    """Distinct persons per state, buyers or not; a person in two states counts twice."""
    return (
        customers.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count_distinct("customer_unique_id").alias("customers_count"))
    )


def orders_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per customer state; undated orders included."""
    return (
        orders.select("order_id", "customer_id")
        .where(F.col("customer_id").isNotNull())
        .join(customer_states(customers).select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(F.count_distinct("order_id").alias("orders_count"))
    )


def delivery_kpis_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per state: distinct delivered orders, and mean delivery days and late rate over
    the joined rows (a customer listed twice weighs twice)."""
    d = delivered(orders).select("order_id", "customer_id", "delivery_days", "is_late")
    j = d.join(customer_states(customers), "customer_id")
    return j.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        (F.sum(F.col("delivery_days") * F.col("n")) / F.sum("n")).alias("avg_delivery_days"),
        (F.sum(F.when(F.col("is_late"), F.col("n")).otherwise(0)) / F.sum("n")).alias("late_rate"),
    )


# Order of each mart's published CSV: (column, descending) pairs.
MART_SORT: dict[str, list[tuple[str, bool]]] = {
    "dim_date": [("date", False)],
    "orders_by_day": [(DAY, False), ("order_status", False)],
    "order_status_share": [("orders_count", True), ("order_status", False)],
    "delivery_kpis": [],
    "revenue_by_day": [(DAY, False)],
    "aov_by_day": [(DAY, False)],
    "payment_mix_by_day": [(DAY, False), ("payment_type", False)],
    "review_score_by_day": [(DAY, False)],
    "customers_by_state": [("customers_count", True), ("customer_state", False)],
    "orders_by_state": [("orders_count", True), ("customer_state", False)],
    "delivery_kpis_by_state": [("delivered_orders", True), ("customer_state", False)],
}


def sort_columns(spec: list[tuple[str, bool]]) -> list[Column]:
    """Sort expressions for a (column, descending) spec; nulls sort last."""
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in spec]


STATE_MARTS = ("customers_by_state", "orders_by_state", "delivery_kpis_by_state")


def build_marts(layers) -> dict[str, Callable[[], DataFrame]]:
    """A builder for every mart the tables allow, by name.  The state marts need ``customer_state``
    (and ``customers_by_state`` also ``customer_unique_id``)."""
    orders, items = layers.orders, layers.items
    customers = layers.customers
    out = {
        "dim_date": lambda: dim_date(orders),
        "orders_by_day": lambda: orders_by_day(orders),
        "order_status_share": lambda: order_status_share(orders),
        "delivery_kpis": lambda: delivery_kpis(orders),
        "revenue_by_day": lambda: revenue_by_day(orders, items),
        "aov_by_day": lambda: aov_by_day(orders, items),
        "payment_mix_by_day": lambda: payment_mix_by_day(orders, layers.payments),
        "review_score_by_day": lambda: review_score_by_day(orders, layers.reviews),
    }
    if "customer_state" in customers.columns:
        if "customer_unique_id" in customers.columns:
            out["customers_by_state"] = lambda: customers_by_state(customers)
        out["orders_by_state"] = lambda: orders_by_state(orders, customers)
        out["delivery_kpis_by_state"] = lambda: delivery_kpis_by_state(orders, customers)
    return out
