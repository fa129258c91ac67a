"""Reference SQL (DuckDB) for the catalogue reports."""

from emporia.plans.sql_text import PRODUCTS_LATEST, TYPED_CATEGORIES, number

CATEGORY_TRANSLATION_COVERAGE_SQL = f"""WITH {PRODUCTS_LATEST}, {TYPED_CATEGORIES}
SELECT p.product_category_name, count(*)::BIGINT AS products,
       coalesce(bool_or(EXISTS (SELECT 1 FROM typed_categories c
                                WHERE c.product_category_name = p.product_category_name
                                  AND c.product_category_name_english IS NOT NULL)), false) AS has_translation
FROM products_latest p GROUP BY 1"""

_MEASURES = ["product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
             "product_length_cm", "product_height_cm", "product_width_cm"]

PRODUCT_MEASURE_QUALITY_SQL = f"""WITH {PRODUCTS_LATEST},
parsed AS (SELECT product_category_name, {", ".join(f"{number(m)} AS {m}" for m in _MEASURES)} FROM products_latest)
SELECT product_category_name, count(*)::BIGINT AS products,
       count_if({" AND ".join(f"{m} IS NOT NULL" for m in _MEASURES)})::BIGINT AS complete_products,
       avg(product_weight_g) AS avg_weight_g,
       avg(product_length_cm * product_height_cm * product_width_cm) AS avg_volume_cm3
FROM parsed GROUP BY 1"""
