"""Reference SQL (DuckDB) for the operational reports; see ``sql_text``."""

from emporia.plans.sql_text import (
    ORDERS_CTES, SILVER_ORDERS, TYPED_ITEMS, money, number, strip, timestamp,
)

_FEEDS = ["shop_orders", "shoppers", "order_lines", "payments", "reviews", "products", "sellers", "geolocation",
          "categories", "campaigns"]

ROW_COUNT_AUDIT_SQL = """
SELECT count(*)::BIGINT AS rows_read, count(DISTINCT order_id)::BIGINT AS rows_kept,
       (count(*) - count(DISTINCT order_id))::BIGINT AS rows_dropped
FROM shop_orders"""

COLUMN_VALUE_COUNTS_SQL = """
SELECT payment_type, count(*)::BIGINT AS value_count FROM payments GROUP BY 1"""

SILVER_PREVIEW_SQL = """
SELECT * FROM shoppers ORDER BY customer_id, ingestion_timestamp, source_file LIMIT 5"""

BRONZE_BATCHES_LISTING_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, ingestion_timestamp, source_file, min(ingestion_date) AS ingestion_date, "
    f"count(*)::BIGINT AS rows FROM {t} GROUP BY 2, 3"
    for t in _FEEDS
)

RELANDED_BATCHES_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS feed, source_file, count(DISTINCT ingestion_timestamp)::BIGINT AS landings, "
    f"min(ingestion_timestamp) AS first_landed, max(ingestion_timestamp) AS last_landed, count(*)::BIGINT AS rows "
    f"FROM {t} GROUP BY 2"
    for t in _FEEDS
) + ") WHERE landings >= 2"

DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, (SELECT count(*) FROM {t})::BIGINT AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ingestion_timestamp, ingestion_date, source_file, data_source)"
    f" FROM {t}))::BIGINT AS distinct_payload_rows, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS exact_repeats"
    for t in _FEEDS
)

# Column typing of each ecommerce feed: n = number, t = timestamp, s = text only.
_DQ_COLUMNS = {
    "shop_orders": [("order_id", "s"), ("customer_id", "s"), ("order_status", "s"),
                    ("order_purchase_timestamp", "t"), ("order_approved_at", "t"),
                    ("order_delivered_carrier_date", "t"), ("order_delivered_customer_date", "t"),
                    ("order_estimated_delivery_date", "t")],
    "shoppers": [("customer_id", "s"), ("customer_unique_id", "s"), ("customer_zip_code_prefix", "s"),
                 ("customer_city", "s"), ("customer_state", "s")],
    "order_lines": [("order_id", "s"), ("order_item_id", "n"), ("product_id", "s"), ("seller_id", "s"),
                    ("shipping_limit_date", "s"), ("price", "n"), ("freight_value", "n")],
    "payments": [("order_id", "s"), ("payment_sequential", "n"), ("payment_type", "s"),
                 ("payment_installments", "n"), ("payment_value", "n")],
    "reviews": [("review_id", "s"), ("order_id", "s"), ("review_score", "n"), ("review_comment_title", "s"),
                ("review_comment_message", "s"), ("review_creation_date", "t"), ("review_answer_timestamp", "t")],
    "products": [("product_id", "s"), ("product_category_name", "s"), ("product_name_lenght", "n"),
                 ("product_description_lenght", "n"), ("product_photos_qty", "n"), ("product_weight_g", "n"),
                 ("product_length_cm", "n"), ("product_height_cm", "n"), ("product_width_cm", "n")],
    "sellers": [("seller_id", "s"), ("seller_zip_code_prefix", "s"), ("seller_city", "s"), ("seller_state", "s")],
    "geolocation": [("geolocation_zip_code_prefix", "s"), ("geolocation_lat", "n"), ("geolocation_lng", "n"),
                    ("geolocation_city", "s"), ("geolocation_state", "s")],
    "categories": [("product_category_name", "s"), ("product_category_name_english", "s")],
}


def _dq(table: str, col: str, kind: str) -> str:
    parsed = {"n": number(col), "t": timestamp(col)}.get(kind)
    invalid = f"count_if({col} IS NOT NULL AND {parsed} IS NULL)" if parsed else "0"
    return (
        f"SELECT '{table}' AS feed, '{col}' AS column_name, count(*)::BIGINT AS rows, "
        f"count_if({col} IS NULL)::BIGINT AS null_count, ({invalid})::BIGINT AS invalid_count, "
        f"count_if({col} IS NOT NULL AND {strip(col)} <> {col})::BIGINT AS padded_count FROM {table}"
    )


DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(
    _dq(t, c, k) for t, cols in _DQ_COLUMNS.items() for c, k in cols
)

LATE_ARRIVALS_SQL = f"""
SELECT ingestion_date, count(*)::BIGINT AS rows, count_if(lag_days > 30)::BIGINT AS late_rows,
       max(lag_days)::BIGINT AS max_lag_days
FROM (SELECT ingestion_date, date_diff('day', CAST({timestamp('order_purchase_timestamp')} AS DATE), ingestion_date) AS lag_days
      FROM shop_orders WHERE {timestamp('order_purchase_timestamp')} IS NOT NULL)
GROUP BY 1"""

QUARANTINE_INVALID_ORDERS_SQL = f"""WITH {SILVER_ORDERS},
checked AS (
    SELECT {strip('order_id')} AS order_id, order_purchase_timestamp AS raw_purchase_timestamp,
           {timestamp('order_purchase_timestamp')} AS p, {timestamp('order_delivered_customer_date')} AS d,
           {strip('order_status')} AS st
    FROM silver_orders)
SELECT order_id, 'bad_purchase_timestamp' AS reason, raw_purchase_timestamp FROM checked WHERE p IS NULL
UNION ALL
SELECT order_id, 'missing_status', raw_purchase_timestamp FROM checked WHERE coalesce(st, '') = ''
UNION ALL
SELECT order_id, 'delivered_before_purchase', raw_purchase_timestamp FROM checked WHERE d < p"""

ORPHAN_ORDER_LINES_SQL = f"""{ORDERS_CTES}, {TYPED_ITEMS}
SELECT order_id, count(*)::BIGINT AS lines,
       coalesce(sum({money('price')} + {money('freight_value')}), 0)::DOUBLE AS revenue
FROM typed_items i WHERE NOT EXISTS (SELECT 1 FROM typed_orders o WHERE o.order_id = i.order_id)
GROUP BY 1"""

ORDERS_WITHOUT_LINES_SQL = f"""{ORDERS_CTES}, {TYPED_ITEMS}
SELECT order_id, count(*)::BIGINT AS order_rows,
       CASE WHEN count(order_status) = count(*) AND min(order_status) = max(order_status) THEN min(order_status) END
           AS order_status
FROM typed_orders o
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM typed_items i WHERE i.order_id = o.order_id)
GROUP BY 1"""
