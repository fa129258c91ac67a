"""Marketing: campaign results by channel and the item revenue of each campaign's
category while it ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DecimalType

from emporia.functions.calendar import day_of
from emporia.functions.parse import money, parse_date, parse_number, repeated
from emporia.functions.text import strip
from emporia.operators.dedup import latest_per_key

NEWEST_FIRST = ["ingestion_timestamp", "source_file"]
#: Of running totals: the difference of two keeps all ten decimals.
RUNNING_TYPE = DecimalType(37, 10)


def campaigns_latest(campaigns: DataFrame) -> DataFrame:
    """The latest snapshot of each campaign."""
    return latest_per_key(campaigns, ["campaign_id"], NEWEST_FIRST)


def campaign_kpis(campaigns: DataFrame) -> DataFrame:
    """Per channel (stripped, lower case), over each campaign's latest snapshot: spend,
    impressions, clicks and conversions, click-through rate and cost per conversion."""
    latest = campaigns_latest(campaigns).select(
        "campaign_id",
        F.lower(strip("channel")).alias("channel"),
        parse_number("spend").alias("spend"),
        parse_number("impressions").alias("impressions"),
        parse_number("link_clicks").alias("link_clicks"),
        parse_number("conversions").alias("conversions"),
    )

    def total(c: str):
        return F.coalesce(F.sum(money(c)), F.lit(0)).cast("double")

    per_channel = latest.groupBy("channel").agg(
        F.count_distinct("campaign_id").alias("campaigns"),
        total("spend").alias("spend_sum"),
        total("impressions").alias("impressions_sum"),
        total("link_clicks").alias("clicks_sum"),
        total("conversions").alias("conversions_sum"),
    )
    return per_channel.withColumns({
        "ctr": F.try_divide(F.col("clicks_sum"), F.col("impressions_sum")),
        "cost_per_conversion": F.try_divide(F.col("spend_sum"), F.col("conversions_sum")),
    })


def campaign_category_revenue(campaigns: DataFrame, orders: DataFrame, items: DataFrame,
                              product_categories: DataFrame) -> DataFrame:
    """Per campaign with a category and a start date: item rows, distinct orders and
    revenue of items of that category purchased between its start and end dates
    (inclusive; no end date means still running), with the campaign's spend.

    Sales are added up by category and day, then over the days so far.  A campaign takes the difference between two of
    these running totals, so its cost does not depend on how long it ran or how much was sold.  Orders with several
    purchase days (their id came with different padding) count once for each day in the totals, so the campaigns
    that saw more than one of these days get the repeats taken off."""
    camp = campaigns_latest(campaigns).select(
        "campaign_id",
        strip("product_category_name").alias("category"),
        parse_date("start_date").alias("start"),
        F.coalesce(parse_date("end_date"), F.lit("9999-12-31").cast("date")).alias("end"),
        parse_number("spend").alias("spend"),
    ).where(F.col("category").isNotNull() & F.col("start").isNotNull())
    refs = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id", day_of("order_purchase_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("m"))
        .where(F.col("day").isNotNull())
        .withColumn("earlier", F.lag("day").over(Window.partitionBy("order_id").orderBy("day")))
    )
    sold = (
        items.where(F.col("order_id").isNotNull())
        .join(product_categories.select("product_id", F.col("product_category_name").alias("category")), "product_id")
        .where(F.col("category").isNotNull())
        .groupBy("category", "order_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(money("price") + money("freight_value")).alias("t"))
        .join(refs, "order_id")
        .groupBy("category", "day", "earlier")
        .agg(F.sum(F.col("n") * F.col("m")).alias("items"), F.count("*").alias("orders"), F.sum(repeated("t", "m")).alias("revenue"))
        .checkpoint()  # read twice: small, whatever the number of sales
    )
    ran = camp.where(F.col("start") <= F.col("end")).withColumn("eve", F.date_sub("start", 1))
    totals = ["items", "orders", "revenue"]
    marks = ran.select("category", F.explode(F.array("eve", "end")).alias("day")).distinct()
    so_far = Window.partitionBy("category").orderBy("day")
    running = (
        sold.unionByName(marks, allowMissingColumns=True).groupBy("category", "day").agg(*(F.sum(c).alias(c) for c in totals))
        .select("category", "day", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(RUNNING_TYPE).alias(c) for c in totals))
    )
    before, until = (running.toDF("category", day, *(f"{c}_{day}" for c in totals)) for day in ("eve", "end"))
    seen_again = (
        ran.join(sold.where("earlier is not null").select("category", "earlier", "day", F.col("orders").alias("again")), "category")
        .where(F.col("earlier").between(F.col("start"), F.col("end")) & (F.col("day") <= F.col("end")))
        .groupBy("campaign_id").agg(F.sum("again").alias("again"))
    )
    hits = (
        ran.join(before, ["category", "eve"]).join(until, ["category", "end"]).join(seen_again, "campaign_id", "left")
        .select("campaign_id", *((F.col(f"{c}_end") - F.col(f"{c}_eve")).alias(c) for c in totals), "again")
        .withColumn("orders", F.col("orders") - F.coalesce("again", F.lit(0)))
    )
    return camp.join(hits, "campaign_id", "left").select(
        "campaign_id",
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue"),
        "spend",
    )
