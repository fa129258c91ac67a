"""Sales, payment, delivery and review reports built on the typed tables.

Item-level reports meet orders on the stripped order id with every matching pair
counting.  Orders are first reduced to one row per (order id, attributes used) with a
multiplicity ``m`` (how many order rows match), so a fact row is weighted instead of
duplicated and the join moves at most one order row per id and attribute set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from emporia.functions.calendar import date_parts, day_of, elapsed_hours
from emporia.functions.parse import MONEY_TYPE, money, repeated
from emporia.operators.rank import competition_rank
from emporia.plans.marts import DAY, delivered, item_total, item_totals_per_order, revenue_by_day, review_score_by_day


def order_refs(orders: DataFrame, *attrs: Column | str) -> DataFrame:
    """(order_id, attrs..., m): typed order rows per id and attribute values."""
    cols = [F.col(a) if isinstance(a, str) else a for a in attrs]
    return (
        orders.where(F.col("order_id").isNotNull())
        .groupBy(F.col("order_id"), *cols)
        .agg(F.count(F.lit(1)).alias("m"))
    )


def items_with_orders(orders: DataFrame, items: DataFrame, *attrs: Column | str) -> DataFrame:
    """Item rows that meet an order, with their decimal total and the multiplicity ``m``
    of matching order rows (per order attribute values)."""
    return (
        items.where(F.col("order_id").isNotNull())
        .withColumn("item_total", item_total(items))
        .join(order_refs(orders, *attrs), "order_id")
    )


def weighted_money(col: str, weight: str = "m") -> Column:
    """Exact decimal sum of ``col`` counted ``weight`` times, as double (0.0 if empty)."""
    return F.coalesce(F.sum(repeated(col, weight)), F.lit(0)).cast("double")


def daily_revenue_decimal(orders: DataFrame, items: DataFrame) -> DataFrame:
    """(day, exact decimal revenue) for every revenue day."""
    return (
        items_with_orders(orders, items, day_of("order_purchase_timestamp").alias(DAY))
        .where(F.col(DAY).isNotNull())
        .groupBy(DAY)
        .agg(F.coalesce(F.sum(repeated("item_total", "m")), F.lit(0)).cast(MONEY_TYPE).alias("revenue"))
    )


def revenue_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue per calendar year and month of the purchase day, with its revenue days."""
    daily = daily_revenue_decimal(orders, items)
    parts = date_parts(DAY)
    return (
        daily.groupBy(parts["year"].alias("year"), parts["month"].alias("month"))
        .agg(F.sum("revenue").cast("double").alias("revenue"), F.count(F.lit(1)).alias("active_days"))
    )


def revenue_maturity(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How each purchase month's revenue grew with the months in which its rows landed.

    A pair of an order row and an item row is known once both have landed.  ``known_revenue`` is what the month's
    revenue was at the end of ``known_month``, and ``known_share`` its part of today's figure."""
    landed = F.trunc("ingestion_timestamp", "month")
    sold = (items.where(F.col("order_id").isNotNull()).groupBy("order_id", landed.alias("item_month"))
            .agg(F.sum(item_total(items)).alias("total"), F.count("*").alias("n")))
    refs = order_refs(orders.where(F.col("order_purchase_timestamp").isNotNull()),
                      F.trunc("order_purchase_timestamp", "month").alias("purchase_month"), landed.alias("order_month"))
    known = F.greatest("order_month", "item_month").alias("known_month")
    months = refs.join(sold, "order_id").groupBy("purchase_month", known).agg(
        F.sum(F.col("n") * F.col("m")).alias("pairs"), F.coalesce(F.sum(repeated("total", "m")), F.lit(0)).alias("added"))
    purchase = Window.partitionBy("purchase_month")
    upto = purchase.orderBy("known_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far, final = F.sum("added").over(upto).cast("double"), F.sum("added").over(purchase).cast("double")
    return months.select("purchase_month", "known_month", "pairs", F.col("added").cast("double").alias("added_revenue"),
                         so_far.alias("known_revenue"), F.try_divide(so_far, final).alias("known_share"))


def revenue_by_state(orders: DataFrame, items: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Item revenue, distinct orders and item rows per state of the order's current
    customer row; items without a customer or state drop."""
    states = current_customers.select("customer_id", "customer_state").where(F.col("customer_state").isNotNull())
    per_order = item_totals_per_order(items)
    return (
        order_refs(orders, "customer_id")
        .join(states, "customer_id")
        .join(per_order, "order_id")
        .groupBy("customer_state")
        .agg(
            F.coalesce(F.sum(repeated("items_total", "m")), F.lit(0)).cast("double").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.sum(F.col("item_rows") * F.col("m")).alias("items"),
        )
    )


def product_english_category(current_products: DataFrame, categories: DataFrame | None) -> DataFrame:
    """(product_id, product_category_name, product_category_name_english) per product:
    the stripped local category of its current row and the smallest translation of
    exactly that name."""
    local = current_products.select("product_id", "product_category_name")
    if categories is None:
        return local.withColumn("product_category_name_english", F.lit(None).cast("string"))
    english = (
        categories.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.min("product_category_name_english").alias("product_category_name_english"))
    )
    return local.join(english, "product_category_name", "left").select(
        "product_id", "product_category_name", "product_category_name_english"
    )


def revenue_by_category(orders: DataFrame, items: DataFrame, current_products: DataFrame,
                        categories: DataFrame | None) -> DataFrame:
    """Item revenue, item rows and distinct orders per English category; one null row
    for items without a product, category or translation."""
    cat = product_english_category(current_products, categories).select("product_id", "product_category_name_english")
    return (
        items_with_orders(orders, items)
        .join(cat, "product_id", "left")
        .groupBy("product_category_name_english")
        .agg(
            weighted_money("item_total").alias("revenue"),
            F.sum("m").alias("items"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def seller_revenue_ranking(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, item rows and distinct orders per seller, ranked by revenue (ties share
    a rank)."""
    per_seller = (
        items_with_orders(orders, items)
        .groupBy("seller_id")
        .agg(
            weighted_money("item_total").alias("revenue"),
            F.sum("m").alias("items"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    # Ranking reads the sellers several times; the checkpoint keeps it from joining anew each time.
    return competition_rank(per_seller.checkpoint(), "revenue", "revenue_rank").select(
        "seller_id", "revenue", "items", "orders", "revenue_rank"
    )


def seller_delivery_kpis(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: distinct delivered orders, and mean delivery days and late rate over
    distinct (seller, delivered order version) pairs."""
    d = delivered(orders).select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date", "delivery_days", "is_late",
    ).distinct()
    sellers = items.select("seller_id", "order_id").where(F.col("order_id").isNotNull()).distinct()
    pairs = sellers.join(d, "order_id")
    return pairs.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg(F.col("is_late").cast("double")).alias("late_rate"),
    )


def top_products(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most item rows (ties by id), with their revenue."""
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum(item_total(items)), F.lit(0)).cast("double").alias("revenue"),
    )
    top = per_product.orderBy(F.col("items").desc(), F.col("product_id").asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col("items").desc(), F.col("product_id").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "product_id", "items", "revenue")


def payment_installments_mix(payments: DataFrame) -> DataFrame:
    """Payment rows, value sum and mean value per payment type and installments."""
    return (
        payments.where(F.col("payment_type").isNotNull())
        .groupBy("payment_type", "payment_installments")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.coalesce(F.sum(money("payment_value")), F.lit(0)).cast("double").alias("value_sum"),
            F.avg("payment_value").alias("avg_value"),
        )
    )


def payment_item_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order id: item totals, payments and their difference (paid minus items).

    All three sides are aggregated by order id, so the joins reuse that partitioning."""
    ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    its = item_totals_per_order(items).select("order_id", "items_total")
    paid = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(money("payment_value")).alias("paid_total"))
    )
    zero = F.lit(0).cast(MONEY_TYPE)
    joined = ids.join(its, "order_id", "left").join(paid, "order_id", "left")
    items_total = F.coalesce("items_total", zero)
    paid_total = F.coalesce("paid_total", zero)
    return joined.select(
        "order_id",
        items_total.cast("double").alias("items_total"),
        paid_total.cast("double").alias("paid_total"),
        (paid_total - items_total).cast("double").alias("difference"),
    )


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per review creation day: reviews, answered reviews and mean hours to answer."""
    return (
        reviews.withColumn("review_creation_day", day_of("review_creation_date"))
        .where(F.col("review_creation_day").isNotNull())
        .groupBy("review_creation_day")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("review_answer_timestamp").alias("answered"),
            F.avg(elapsed_hours("review_creation_date", "review_answer_timestamp")).alias("avg_response_hours"),
        )
    )


def review_score_by_lateness(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review count and mean score for late and on-time delivered orders."""
    d = delivered(orders).select("order_id", "is_late").where(F.col("order_id").isNotNull())
    per_order = (
        reviews.where(F.col("order_id").isNotNull() & F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("s"), F.count(F.lit(1)).alias("c"))
    )
    return (
        d.join(per_order, "order_id")
        .groupBy("is_late")
        .agg(F.sum("c").alias("reviews"), (F.sum("s") / F.sum("c")).alias("avg_review_score"))
    )


def freight_share_by_state(orders: DataFrame, items: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Per state of the order's current customer: priced items, price and freight sums,
    and freight as a share of price."""
    states = current_customers.select("customer_id", "customer_state").where(F.col("customer_state").isNotNull())
    priced = items.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull()).select(
        "order_id", money("price").alias("p"), money("freight_value").alias("f")
    )
    per_order = priced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("p"), F.sum("f").alias("f")
    )
    per_state = (
        order_refs(orders, "customer_id")
        .join(states, "customer_id")
        .join(per_order, "order_id")
        .groupBy("customer_state")
        .agg(
            F.sum(F.col("n") * F.col("m")).alias("items"),
            F.coalesce(F.sum(repeated("p", "m")), F.lit(0)).alias("price_sum"),
            F.coalesce(F.sum(repeated("f", "m")), F.lit(0)).alias("freight_sum"),
        )
    )
    return per_state.select(
        "customer_state",
        "items",
        F.col("price_sum").cast("double").alias("price_sum"),
        F.col("freight_sum").cast("double").alias("freight_sum"),
        F.try_divide(F.col("freight_sum").cast("double"), F.col("price_sum").cast("double")).alias("freight_ratio"),
    )


def fulfilment_stage_times(orders: DataFrame) -> DataFrame:
    """Per purchase month: orders and mean hours of approval, carrier hand-over and
    transit, each over rows where both of its times are known."""
    day = day_of("order_purchase_timestamp")
    parts = date_parts(day)
    return (
        orders.where(day.isNotNull())
        .groupBy(parts["year"].alias("year"), parts["month"].alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(elapsed_hours("order_purchase_timestamp", "order_approved_at")).alias("avg_approval_hours"),
            F.avg(elapsed_hours("order_approved_at", "order_delivered_carrier_date")).alias("avg_carrier_hours"),
            F.avg(elapsed_hours("order_delivered_carrier_date", "order_delivered_customer_date"))
            .alias("avg_transit_hours"),
        )
    )


def daily_kpi_board(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per purchase day: orders, revenue, mean review score, deliveries and
    late rate.  Every input is first aggregated per day, so the joins are between
    day-sized tables on the same key."""
    # Four reports read the orders; the checkpoint deduplicates them once.
    orders = orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                           "order_estimated_delivery_date").checkpoint()
    dated = orders.withColumn(DAY, day_of("order_purchase_timestamp")).where(F.col(DAY).isNotNull())
    per_day = dated.groupBy(DAY).agg(F.count_distinct("order_id").alias("orders"))
    deliveries = (
        delivered(dated)
        .groupBy(DAY)
        .agg(F.count(F.lit(1)).alias("delivered"), F.avg(F.col("is_late").cast("double")).alias("late_rate"))
    )
    return (
        per_day.join(revenue_by_day(orders, items), DAY, "left")
        .join(review_score_by_day(orders, reviews), DAY, "left")
        .join(deliveries, DAY, "left")
        .select(
            DAY,
            "orders",
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
            "avg_review_score",
            F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
            "late_rate",
        )
    )


def revenue_rolling_7d(orders: DataFrame, items: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day revenue per revenue day (absent days add nothing).

    Each day's revenue is sent to the days whose window holds it (``days`` copies of a
    per-day table) and summed there; no window spans the whole table."""
    daily = daily_revenue_decimal(orders, items)
    spread = daily.select(
        F.explode(F.sequence(F.col(DAY), F.date_add(F.col(DAY), days - 1))).alias("__target"), "revenue"
    )
    windows = spread.groupBy(F.col("__target").alias(DAY)).agg(
        F.sum("revenue").alias("revenue_7d"), F.count(F.lit(1)).alias("days_in_window")
    )
    return daily.join(windows, DAY).select(
        DAY,
        F.col("revenue").cast("double").alias("revenue"),
        F.col("revenue_7d").cast("double").alias("revenue_7d"),
        "days_in_window",
    )


def revenue_running_total(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Cumulative revenue from the first revenue day to each day.

    A two-level prefix sum: month totals are accumulated over the (few) months, and
    days within a month by a window partitioned by month."""
    daily = daily_revenue_decimal(orders, items).withColumn("__month", F.trunc(DAY, "month"))
    months = daily.groupBy("__month").agg(F.sum("revenue").alias("__mt"))
    earlier = Window.orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    offsets = months.select("__month", F.coalesce(F.sum("__mt").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__month").orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily.withColumn("__in", F.sum("revenue").over(within))
        .join(offsets, "__month")
        .select(
            DAY,
            F.col("revenue").cast("double").alias("revenue"),
            (F.col("__before") + F.col("__in")).cast("double").alias("cumulative_revenue"),
        )
    )
