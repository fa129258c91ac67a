"""Pieces of DuckDB SQL that restate the lake's typing rules.

The reference SQL statements beside each plan module (``*_sql.py``) describe what a
query returns in plain SQL over the bronze tables (registered as views under their
table names).  They are used to check the Spark plans, never to run the lake.
"""

# White space removed by stripping (same set as ``emporia.functions.text.WHITESPACE``).
WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NUMBER_RE = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
TIMESTAMP_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def number(c: str) -> str:
    s = strip(c)
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER_RE}') THEN TRY_CAST({s} AS DOUBLE) END)"


def timestamp(c: str) -> str:
    s = strip(c)
    return f"(CASE WHEN regexp_full_match({s}, '{TIMESTAMP_RE}') THEN TRY_CAST(replace({s}, 'T', ' ') AS TIMESTAMP) END)"


def money(c: str) -> str:
    return f"CAST({c} AS DECIMAL(30,10))"


LINEAGE = "ingestion_timestamp, ingestion_date, source_file, data_source"

SILVER_ORDERS = """silver_orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp, source_file) AS rn
        FROM shop_orders) WHERE rn = 1)"""

TYPED_ORDERS = f"""typed_orders AS (
    SELECT {strip('order_id')} AS order_id, {strip('customer_id')} AS customer_id,
           {strip('order_status')} AS order_status,
           {timestamp('order_purchase_timestamp')} AS order_purchase_timestamp,
           {timestamp('order_approved_at')} AS order_approved_at,
           {timestamp('order_delivered_carrier_date')} AS order_delivered_carrier_date,
           {timestamp('order_delivered_customer_date')} AS order_delivered_customer_date,
           {timestamp('order_estimated_delivery_date')} AS order_estimated_delivery_date,
           {LINEAGE}
    FROM silver_orders)"""

TYPED_CUSTOMERS = f"""typed_customers AS (
    SELECT {strip('customer_id')} AS customer_id, {strip('customer_unique_id')} AS customer_unique_id,
           {strip('customer_zip_code_prefix')} AS customer_zip_code_prefix,
           {strip('customer_city')} AS customer_city, {strip('customer_state')} AS customer_state,
           {LINEAGE}
    FROM shoppers)"""

TYPED_ITEMS = f"""typed_items AS (
    SELECT {strip('order_id')} AS order_id, {number('order_item_id')} AS order_item_id,
           {strip('product_id')} AS product_id, {strip('seller_id')} AS seller_id, shipping_limit_date,
           {number('price')} AS price, {number('freight_value')} AS freight_value,
           {LINEAGE}
    FROM order_lines)"""

TYPED_PAYMENTS = f"""typed_payments AS (
    SELECT {strip('order_id')} AS order_id, {number('payment_sequential')} AS payment_sequential,
           {strip('payment_type')} AS payment_type, {number('payment_installments')} AS payment_installments,
           {number('payment_value')} AS payment_value,
           {LINEAGE}
    FROM payments)"""

TYPED_REVIEWS = f"""typed_reviews AS (
    SELECT {strip('review_id')} AS review_id, {strip('order_id')} AS order_id,
           {number('review_score')} AS review_score, review_comment_title, review_comment_message,
           {timestamp('review_creation_date')} AS review_creation_date,
           {timestamp('review_answer_timestamp')} AS review_answer_timestamp,
           {LINEAGE}
    FROM reviews)"""

TYPED_PRODUCTS = f"""typed_products AS (
    SELECT {strip('product_id')} AS product_id, {strip('product_category_name')} AS product_category_name,
           {number('product_name_lenght')} AS product_name_lenght,
           {number('product_description_lenght')} AS product_description_lenght,
           {number('product_photos_qty')} AS product_photos_qty, {number('product_weight_g')} AS product_weight_g,
           {number('product_length_cm')} AS product_length_cm, {number('product_height_cm')} AS product_height_cm,
           {number('product_width_cm')} AS product_width_cm,
           {LINEAGE}
    FROM products)"""

TYPED_SELLERS = f"""typed_sellers AS (
    SELECT {strip('seller_id')} AS seller_id, {strip('seller_zip_code_prefix')} AS seller_zip_code_prefix,
           {strip('seller_city')} AS seller_city, {strip('seller_state')} AS seller_state,
           {LINEAGE}
    FROM sellers)"""

TYPED_GEOLOCATION = f"""typed_geolocation AS (
    SELECT {strip('geolocation_zip_code_prefix')} AS geolocation_zip_code_prefix,
           {number('geolocation_lat')} AS geolocation_lat, {number('geolocation_lng')} AS geolocation_lng,
           {strip('geolocation_city')} AS geolocation_city, {strip('geolocation_state')} AS geolocation_state,
           {LINEAGE}
    FROM geolocation)"""

TYPED_CATEGORIES = f"""typed_categories AS (
    SELECT {strip('product_category_name')} AS product_category_name,
           {strip('product_category_name_english')} AS product_category_name_english,
           {LINEAGE}
    FROM categories)"""

ORDERS_CTES = f"WITH {SILVER_ORDERS},\n{TYPED_ORDERS}"


def latest(table: str, key: str, columns: list[str], stripped: list[str]) -> str:
    """Newest landed row per stripped key (ties: smallest other columns, nulls first),
    with ``stripped`` columns stripped."""
    order = ", ".join(f"{c} NULLS FIRST" for c in columns if c not in ("ingestion_timestamp", "source_file"))
    select = ", ".join(f"{strip(c)} AS {c}" if c in stripped else c for c in columns)
    return f"""(SELECT {select} FROM (
        SELECT *, row_number() OVER (PARTITION BY {strip(key)}
            ORDER BY ingestion_timestamp DESC, source_file DESC, {order}) AS rn
        FROM {table}) WHERE rn = 1)"""


_CUSTOMER_COLUMNS = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                     "customer_state", "ingestion_timestamp", "ingestion_date", "source_file", "data_source"]
CUSTOMERS_LATEST = "customers_latest AS " + latest(
    "shoppers", "customer_id", _CUSTOMER_COLUMNS,
    ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"])

_PRODUCT_COLUMNS = ["product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
                    "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
                    "product_width_cm", "ingestion_timestamp", "ingestion_date", "source_file", "data_source"]
PRODUCTS_LATEST = "products_latest AS " + latest(
    "products", "product_id", _PRODUCT_COLUMNS, ["product_id", "product_category_name"])

_SELLER_COLUMNS = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
                   "ingestion_timestamp", "ingestion_date", "source_file", "data_source"]
SELLERS_LATEST = "sellers_latest AS " + latest(
    "sellers", "seller_id", _SELLER_COLUMNS, ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"])

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                 "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
                 "ingestion_timestamp", "ingestion_date", "source_file", "data_source"]

DELIVERED = """delivered AS (
    SELECT *, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS delivery_days,
           coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_late
    FROM typed_orders
    WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL)"""

JOINED_ITEMS = f"""joined_items AS (
    SELECT i.*, o.customer_id, o.order_purchase_timestamp, CAST(o.order_purchase_timestamp AS DATE) AS day,
           {money('i.price')} + {money('i.freight_value')} AS item_total
    FROM typed_items i JOIN typed_orders o ON i.order_id = o.order_id)"""

REVENUE_DAYS = f"""revenue_days AS (
    SELECT day AS order_purchase_date, coalesce(sum(item_total), 0) AS revenue
    FROM joined_items WHERE day IS NOT NULL GROUP BY 1)"""


def zip_key(c: str) -> str:
    s = strip(c)
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]{{1,4}}') THEN lpad({s}, 5, '0') ELSE {s} END)"
