"""Product catalogue: translation coverage and measure quality per category, over the
current row of each product."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from emporia.functions.parse import parse_number

MEASURES = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
)


def category_translation_coverage(current_products: DataFrame, categories: DataFrame | None) -> DataFrame:
    """Products per stripped local category (null one row) and whether the translation
    table holds exactly that name with an English name."""
    per_category = current_products.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
    if categories is None:
        return per_category.withColumn("has_translation", F.lit(False))
    translated = (
        categories.where(F.col("product_category_name").isNotNull() & F.col("product_category_name_english").isNotNull())
        .select("product_category_name").distinct().withColumn("__t", F.lit(True))
    )
    return per_category.join(translated, "product_category_name", "left").select(
        "product_category_name", "products", F.coalesce("__t", F.lit(False)).alias("has_translation")
    )


def product_measure_quality(current_products: DataFrame) -> DataFrame:
    """Per category: products, products with all seven measures, mean weight and mean
    volume (over products with length, height and width)."""
    parsed = current_products.select(
        "product_category_name", *[parse_number(m).alias(m) for m in MEASURES]
    )
    complete = F.lit(True)
    for m in MEASURES:
        complete = complete & F.col(m).isNotNull()
    volume = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    return parsed.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(complete).alias("complete_products"),
        F.avg("product_weight_g").alias("avg_weight_g"),
        F.avg(volume).alias("avg_volume_cm3"),
    )
