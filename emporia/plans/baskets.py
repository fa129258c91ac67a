"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Products of an order that one task pairs with the others of that order.
PART_PRODUCTS = 500


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that at least one order holds, with the orders that hold both and each, and the
    ``lift``: how much more often they meet than if products fell into orders by chance.

    Repeated rows and several units count once.  A very large order is paired in parts, each by a task of its own.
    """
    orders = items.where("order_id is not null").select("order_id").distinct().count()
    held = items.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    alone = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    baskets = held.groupBy("order_id").agg(F.count("*").alias("products")).where("products > 1").select(
        "order_id", F.ceil(F.col("products") / PART_PRODUCTS).alias("parts"))
    mixed = held.join(baskets, "order_id")
    first = mixed.select("order_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"), F.col("product_id").alias("product_a"))
    second = mixed.select("order_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                          F.col("product_id").alias("product_b"))
    pairs = (first.join(second, ["order_id", "part"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    for side in ("a", "b"):
        pairs = pairs.join(alone.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (F.col("orders_together").cast("double") * orders / by_chance).alias("lift"))
