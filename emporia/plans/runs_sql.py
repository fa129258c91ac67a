"""Reference SQL (DuckDB) for the lake runs; see ``sql_text``."""

from emporia.plans import marts_sql
from emporia.plans.sql_text import ORDERS_CTES, TYPED_ITEMS, money

_FEEDS = ["shop_orders", "shoppers", "products", "sellers", "campaigns", "geolocation", "order_lines", "payments",
          "reviews", "categories"]

SILVER_CONSOLIDATE_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, count(*)::BIGINT AS rows_read, "
    + ("count(DISTINCT order_id)::BIGINT" if t == "shop_orders" else "count(*)::BIGINT")
    + f" AS rows_written FROM {t}"
    for t in _FEEDS
)

_MART_SQL = {
    "dim_date": marts_sql.DIM_DATE_SQL,
    "orders_by_day": marts_sql.ORDERS_BY_DAY_SQL,
    "order_status_share": marts_sql.ORDER_STATUS_SHARE_SQL,
    "delivery_kpis": marts_sql.DELIVERY_KPIS_SQL,
    "revenue_by_day": marts_sql.REVENUE_BY_DAY_SQL,
    "aov_by_day": marts_sql.AOV_BY_DAY_SQL,
    "payment_mix_by_day": marts_sql.PAYMENT_MIX_BY_DAY_SQL,
    "review_score_by_day": marts_sql.REVIEW_SCORE_BY_DAY_SQL,
    "customers_by_state": marts_sql.CUSTOMERS_BY_STATE_SQL,
    "orders_by_state": marts_sql.ORDERS_BY_STATE_SQL,
    "delivery_kpis_by_state": marts_sql.DELIVERY_KPIS_BY_STATE_SQL,
}

GOLD_PUBLISH_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, (SELECT count(*) FROM ({sql}))::BIGINT AS rows" for name, sql in _MART_SQL.items()
)

_LAST_COLUMN = {
    "dim_date": "weekday", "orders_by_day": "orders_count", "order_status_share": "orders_share", "delivery_kpis": "late_rate",
    "revenue_by_day": "revenue", "aov_by_day": "aov", "payment_mix_by_day": "payment_value_sum",
    "review_score_by_day": "avg_review_score", "customers_by_state": "customers_count", "orders_by_state": "orders_count",
    "delivery_kpis_by_state": "late_rate",
}
MART_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, count(*)::BIGINT AS rows, coalesce(sum({_LAST_COLUMN[name]}), 0)::DOUBLE AS measure_sum FROM ({sql})"
    for name, sql in _MART_SQL.items()
)

REVENUE_SERIES_SQL = f"""{ORDERS_CTES}, {TYPED_ITEMS}
SELECT CAST(CAST(o.order_purchase_timestamp AS DATE) AS TIMESTAMP) AS ts,
       coalesce(sum({money('i.price')} + {money('i.freight_value')}), 0)::DOUBLE AS revenue
FROM typed_orders o JOIN typed_items i ON o.order_id = i.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1 ORDER BY 1"""
