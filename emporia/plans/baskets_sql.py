"""Reference SQL (DuckDB) for products bought together; see ``sql_text``."""

from emporia.plans.sql_text import TYPED_ITEMS

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {TYPED_ITEMS},
held AS (SELECT DISTINCT order_id, product_id FROM typed_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
alone AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together::BIGINT AS orders_together, a.orders::BIGINT AS orders_a, b.orders::BIGINT AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM typed_items) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN alone a ON a.product_id = product_a JOIN alone b ON b.product_id = product_b"""
