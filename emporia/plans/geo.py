"""Geography: zip prefix centroids, customers with coordinates, seller-customer
distances, and one spelling for each city."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from emporia.functions.geo import great_circle_km, zip_key
from emporia.functions.text import WHITESPACE


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinates per five-character zip key over valid points."""
    valid = (
        F.col("geolocation_lat").between(-90.0, 90.0) & F.col("geolocation_lng").between(-180.0, 180.0)
    )
    return (
        geolocation.where(valid)
        .groupBy(zip_key("geolocation_zip_code_prefix").alias("zip_key"))
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.avg("geolocation_lat").alias("avg_lat"),
            F.avg("geolocation_lng").alias("avg_lng"),
        )
    )


def customer_geo_enriched(current_customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Current customers with the centroid of their zip key (null when unknown)."""
    return (
        current_customers.select(
            "customer_id", "customer_unique_id", "customer_state",
            zip_key("customer_zip_code_prefix").alias("zip_key"),
        )
        .join(centroids.select("zip_key", F.col("avg_lat").alias("lat"), F.col("avg_lng").alias("lng")), "zip_key", "left")
        .select("customer_id", "customer_unique_id", "customer_state", "zip_key", "lat", "lng")
    )


def seller_customer_distance(orders: DataFrame, items: DataFrame, customers_geo: DataFrame,
                             current_sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per seller: item rows with both a customer and a seller point, and their mean
    great-circle distance in kilometres.

    Items are first counted per (seller, order), and orders per (order, customer), so
    the joins move one row per pair rather than per item."""
    seller_points = (
        current_sellers.select("seller_id", zip_key("seller_zip_code_prefix").alias("zip_key"))
        .join(centroids.select("zip_key", F.col("avg_lat").alias("s_lat"), F.col("avg_lng").alias("s_lng")), "zip_key")
        .drop("zip_key")
    )
    customer_points = customers_geo.where(F.col("lat").isNotNull()).select(
        "customer_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")
    )
    order_points = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("m"))
        .join(customer_points, "customer_id")
    )
    seller_orders = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(F.count(F.lit(1)).alias("k"))
        .join(seller_points, "seller_id")
    )
    pairs = seller_orders.join(order_points, "order_id").withColumn("w", F.col("k") * F.col("m"))
    dist = great_circle_km("s_lat", "s_lng", "c_lat", "c_lng")
    return pairs.groupBy("seller_id").agg(
        F.sum("w").alias("items_measured"),
        (F.sum(dist * F.col("w")) / F.sum("w")).alias("avg_distance_km"),
    )


@F.pandas_udf(StringType())
def _decomposed(text: pd.Series) -> pd.Series:
    """Each accented letter as its base letter and combining marks (Unicode's canonical decomposition)."""
    return text.str.normalize("NFD")


def city_name_dictionary(places: list[DataFrame]) -> DataFrame:
    """One agreed spelling per city: the one that most rows of ``places`` carry, ties to the smallest.

    ``places`` are typed tables; their columns ending in ``_city`` and ``_state`` are read.  Case, accents and blanks
    never tell two cities of a state apart, punctuation does.  Rows without a city or state are left out.  Rows are
    counted per spelling first, so only distinct spellings are decomposed and no large city burdens a task.
    """
    def column(table: DataFrame, ending: str) -> Column:
        return F.col(next(c for c in table.columns if c.endswith(ending)))

    rows = reduce(DataFrame.unionAll, (t.select(F.upper(column(t, "_state")).alias("state"), column(t, "_city").alias("city"))
                                       for t in places))
    spellings = rows.where("state != '' and city != ''").groupBy("state", "city").agg(F.count("*").alias("n"))
    bare = F.regexp_replace(_decomposed(F.regexp_replace("city", f"[{WHITESPACE}]+", " ")), r"\p{M}+", "")
    return spellings.groupBy("state", F.lower(bare).alias("city_key")).agg(
        F.min_by("city", F.struct(-F.col("n"), "city")).alias("city_name"),
        F.count("*").alias("spellings"), F.sum("n").alias("rows"))
