"""Reference SQL (DuckDB) for the eleven gold marts; see ``sql_text``."""

from emporia.plans.sql_text import ORDERS_CTES, TYPED_CUSTOMERS, TYPED_ITEMS, TYPED_PAYMENTS, TYPED_REVIEWS, money

_DELIVERED = """delivered AS (
    SELECT *, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS delivery_days,
           coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_late
    FROM typed_orders
    WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL)"""

_REVENUE = f"""revenue AS (
    SELECT CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_date,
           coalesce(sum({money('i.price')} + {money('i.freight_value')}), 0)::DOUBLE AS revenue
    FROM typed_orders o JOIN typed_items i ON o.order_id = i.order_id
    WHERE o.order_purchase_timestamp IS NOT NULL
    GROUP BY 1)"""

DIM_DATE_SQL = f"""{ORDERS_CTES}
SELECT d AS date, year(d)::BIGINT AS year, month(d)::BIGINT AS month, day(d)::BIGINT AS day,
       week(d)::BIGINT AS week, (isodow(d) - 1)::BIGINT AS weekday
FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS d FROM typed_orders
      WHERE order_purchase_timestamp IS NOT NULL)"""

ORDERS_BY_DAY_SQL = f"""{ORDERS_CTES}
SELECT CAST(order_purchase_timestamp AS DATE) AS order_purchase_date, order_status, count(*)::BIGINT AS orders_count
FROM typed_orders WHERE order_purchase_timestamp IS NOT NULL AND order_status IS NOT NULL
GROUP BY 1, 2"""

ORDER_STATUS_SHARE_SQL = f"""{ORDERS_CTES}
SELECT order_status, count(*)::BIGINT AS orders_count,
       count(*) / (SELECT count(*) FROM typed_orders)::DOUBLE AS orders_share
FROM typed_orders GROUP BY 1"""

DELIVERY_KPIS_SQL = f"""{ORDERS_CTES}, {_DELIVERED}
SELECT count(*)::BIGINT AS delivered_orders, avg(delivery_days) AS avg_delivery_days,
       median(delivery_days) AS median_delivery_days, count_if(is_late)::BIGINT AS late_orders,
       count_if(is_late) / nullif(count(*), 0)::DOUBLE AS late_rate
FROM delivered"""

REVENUE_BY_DAY_SQL = f"""{ORDERS_CTES}, {TYPED_ITEMS}, {_REVENUE}
SELECT * FROM revenue"""

AOV_BY_DAY_SQL = f"""{ORDERS_CTES}, {TYPED_ITEMS}, {_REVENUE},
counts AS (SELECT CAST(order_purchase_timestamp AS DATE) AS order_purchase_date, count(DISTINCT order_id) AS orders
           FROM typed_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT r.order_purchase_date, r.revenue, coalesce(c.orders, 0)::BIGINT AS orders,
       r.revenue / nullif(c.orders, 0) AS aov
FROM revenue r LEFT JOIN counts c USING (order_purchase_date)"""

PAYMENT_MIX_BY_DAY_SQL = f"""{ORDERS_CTES}, {TYPED_PAYMENTS}
SELECT CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_date, p.payment_type,
       coalesce(sum({money('p.payment_value')}), 0)::DOUBLE AS payment_value_sum
FROM typed_orders o JOIN typed_payments p ON o.order_id = p.order_id
WHERE o.order_purchase_timestamp IS NOT NULL AND p.payment_type IS NOT NULL
GROUP BY 1, 2"""

REVIEW_SCORE_BY_DAY_SQL = f"""{ORDERS_CTES}, {TYPED_REVIEWS}
SELECT CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_date, avg(r.review_score) AS avg_review_score
FROM typed_orders o JOIN typed_reviews r ON o.order_id = r.order_id
WHERE o.order_purchase_timestamp IS NOT NULL AND r.review_score IS NOT NULL
GROUP BY 1"""

CUSTOMERS_BY_STATE_SQL = f"""WITH {TYPED_CUSTOMERS}
SELECT customer_state, count(DISTINCT customer_unique_id)::BIGINT AS customers_count
FROM typed_customers WHERE customer_state IS NOT NULL GROUP BY 1"""

ORDERS_BY_STATE_SQL = f"""{ORDERS_CTES}, {TYPED_CUSTOMERS}
SELECT c.customer_state, count(DISTINCT o.order_id)::BIGINT AS orders_count
FROM typed_orders o LEFT JOIN typed_customers c ON o.customer_id = c.customer_id
WHERE c.customer_state IS NOT NULL GROUP BY 1"""

DELIVERY_KPIS_BY_STATE_SQL = f"""{ORDERS_CTES}, {TYPED_CUSTOMERS}, {_DELIVERED}
SELECT c.customer_state, count(DISTINCT d.order_id)::BIGINT AS delivered_orders,
       avg(d.delivery_days) AS avg_delivery_days, avg(CASE WHEN d.is_late THEN 1.0 ELSE 0.0 END) AS late_rate
FROM delivered d JOIN typed_customers c ON d.customer_id = c.customer_id
WHERE c.customer_state IS NOT NULL GROUP BY 1"""
