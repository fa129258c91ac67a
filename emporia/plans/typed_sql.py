"""Reference SQL (DuckDB) for the silver and typed tables; see ``sql_text``."""

from emporia.plans.sql_text import (
    ORDERS_CTES, SILVER_ORDERS, TYPED_CATEGORIES, TYPED_CUSTOMERS, TYPED_GEOLOCATION, TYPED_ITEMS,
    TYPED_PAYMENTS, TYPED_PRODUCTS, TYPED_REVIEWS, TYPED_SELLERS,
)

SILVER_ORDERS_SQL = f"WITH {SILVER_ORDERS} SELECT * FROM silver_orders"
SILVER_CUSTOMERS_SQL = "SELECT * FROM shoppers"
SILVER_ITEMS_SQL = "SELECT * FROM order_lines"
SILVER_PAYMENTS_SQL = "SELECT * FROM payments"
SILVER_REVIEWS_SQL = "SELECT * FROM reviews"
SILVER_PRODUCTS_SQL = "SELECT * FROM products"
SILVER_SELLERS_SQL = "SELECT * FROM sellers"
SILVER_GEOLOCATION_SQL = "SELECT * FROM geolocation"
SILVER_CATEGORIES_SQL = "SELECT * FROM categories"
SILVER_MARKETING_SQL = "SELECT * FROM campaigns"

TYPED_ORDERS_SQL = f"{ORDERS_CTES} SELECT * FROM typed_orders"
TYPED_CUSTOMERS_SQL = f"WITH {TYPED_CUSTOMERS} SELECT * FROM typed_customers"
TYPED_ITEMS_SQL = f"WITH {TYPED_ITEMS} SELECT * FROM typed_items"
TYPED_PAYMENTS_SQL = f"WITH {TYPED_PAYMENTS} SELECT * FROM typed_payments"
TYPED_REVIEWS_SQL = f"WITH {TYPED_REVIEWS} SELECT * FROM typed_reviews"
TYPED_PRODUCTS_SQL = f"WITH {TYPED_PRODUCTS} SELECT * FROM typed_products"
TYPED_SELLERS_SQL = f"WITH {TYPED_SELLERS} SELECT * FROM typed_sellers"
TYPED_GEOLOCATION_SQL = f"WITH {TYPED_GEOLOCATION} SELECT * FROM typed_geolocation"
TYPED_CATEGORIES_SQL = f"WITH {TYPED_CATEGORIES} SELECT * FROM typed_categories"
