"""Customer behaviour: repeat buying, recency-frequency-monetary profile, cohorts.

A person is the stripped ``customer_unique_id`` of the order's current customer row
(``customers_latest``); orders without a customer or person are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from emporia.functions.calendar import day_of
from emporia.plans.marts import item_totals_per_order


def person_orders(orders: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Typed order rows with their person: (order_id, person, order_purchase_timestamp)."""
    people = current_customers.select("customer_id", F.col("customer_unique_id").alias("person")).where(
        F.col("person").isNotNull()
    )
    return orders.select("order_id", "customer_id", "order_purchase_timestamp").join(people, "customer_id").drop(
        "customer_id"
    )


def customer_repeat_rate(orders: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Persons with an order, those with two or more distinct orders, and their share."""
    per_person = person_orders(orders, current_customers).groupBy("person").agg(
        F.count_distinct("order_id").alias("n")
    )
    return per_person.agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("n") >= 2).alias("repeat_persons"),
    ).withColumn("repeat_rate", F.try_divide(F.col("repeat_persons").cast("double"), F.col("persons").cast("double")))


def customer_rfm(orders: DataFrame, items: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Per person: distinct orders, item revenue over every matching order row, and first
    and last purchase time."""
    po = person_orders(orders, current_customers)
    totals = item_totals_per_order(items).select("order_id", "items_total")
    return (
        po.join(totals, "order_id", "left")
        .groupBy(F.col("person").alias("customer_unique_id"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.coalesce(F.sum("items_total"), F.lit(0)).cast("double").alias("revenue"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
    )


def cohort_retention_monthly(orders: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Per first-purchase month and months since: persons of the cohort active then,
    with the cohort's size."""
    active = (
        person_orders(orders, current_customers)
        .select("person", F.trunc(day_of("order_purchase_timestamp"), "month").alias("month"))
        .where(F.col("month").isNotNull())
        .distinct()
    )
    cohorts = active.groupBy("person").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between(F.col("month"), F.col("cohort_month")).cast("long")
    return (
        active.join(cohorts, "person")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_persons"))
        .join(sizes, "cohort_month")
    )
