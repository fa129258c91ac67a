"""Reference SQL (DuckDB) for current state and history; see ``sql_text``."""

from emporia.plans.sql_text import CUSTOMERS_LATEST, ORDER_COLUMNS, latest, strip

ORDERS_UPSERT_LATEST_SQL = "SELECT * FROM " + latest("shop_orders", "order_id", ORDER_COLUMNS, ["order_id"])

CUSTOMERS_LATEST_SQL = f"WITH {CUSTOMERS_LATEST} SELECT * FROM customers_latest"

_VERSION = ", ".join(
    ["ingestion_timestamp", "source_file"]
    + [f"{c} NULLS FIRST" for c in ORDER_COLUMNS if c not in ("ingestion_timestamp", "source_file")]
)

_VERSIONS = f"""versions AS (
    SELECT {strip('order_id')} AS k, {strip('order_status')} AS st, ingestion_timestamp,
           row_number() OVER (PARTITION BY {strip('order_id')} ORDER BY {_VERSION}) AS pos
    FROM shop_orders)"""

STATUS_TRANSITIONS_SQL = f"""WITH {_VERSIONS},
ends AS (SELECT k, max(pos) AS last_pos FROM versions GROUP BY k)
SELECT f.st AS first_status, l.st AS last_status, count(*)::BIGINT AS orders
FROM ends e JOIN versions f ON f.k = e.k AND f.pos = 1 JOIN versions l ON l.k = e.k AND l.pos = e.last_pos
GROUP BY 1, 2"""

ORDER_STATUS_HISTORY_SQL = f"""WITH {_VERSIONS},
starts AS (
    SELECT * FROM (SELECT *, lag(st) OVER (PARTITION BY k ORDER BY pos) AS prev FROM versions)
    WHERE pos = 1 OR st IS DISTINCT FROM prev)
SELECT k AS order_id, st AS order_status, ingestion_timestamp AS valid_from,
       lead(ingestion_timestamp) OVER (PARTITION BY k ORDER BY pos) AS valid_to,
       lead(ingestion_timestamp) OVER (PARTITION BY k ORDER BY pos) IS NULL AS is_current
FROM starts"""
