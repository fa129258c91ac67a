"""Reference SQL (DuckDB) for the sales, payment, delivery and review reports."""

from emporia.plans.sql_text import (
    CUSTOMERS_LATEST, DELIVERED, JOINED_ITEMS, ORDERS_CTES, PRODUCTS_LATEST, REVENUE_DAYS, TYPED_CATEGORIES,
    TYPED_ITEMS, TYPED_PAYMENTS, TYPED_REVIEWS, money,
)

_ITEMS = f"{ORDERS_CTES}, {TYPED_ITEMS}, {JOINED_ITEMS}"

REVENUE_BY_MONTH_SQL = f"""{_ITEMS}, {REVENUE_DAYS}
SELECT year(order_purchase_date)::BIGINT AS year, month(order_purchase_date)::BIGINT AS month,
       sum(revenue)::DOUBLE AS revenue, count(*)::BIGINT AS active_days
FROM revenue_days GROUP BY 1, 2"""

REVENUE_MATURITY_SQL = f"""{ORDERS_CTES}, {TYPED_ITEMS}, months AS (
    SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS purchase_month,
           date_trunc('month', greatest(o.ingestion_timestamp, i.ingestion_timestamp))::DATE AS known_month,
           count(*)::BIGINT AS pairs, coalesce(sum({money('i.price')} + {money('i.freight_value')}), 0) AS added
    FROM typed_orders o JOIN typed_items i ON o.order_id = i.order_id
    WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT purchase_month, known_month, pairs, added::DOUBLE AS added_revenue,
       CAST(sum(added) OVER known AS DOUBLE) AS known_revenue,
       CAST(sum(added) OVER known AS DOUBLE)
           / nullif(CAST(sum(added) OVER (PARTITION BY purchase_month) AS DOUBLE), 0) AS known_share
FROM months WINDOW known AS (PARTITION BY purchase_month ORDER BY known_month)"""

REVENUE_BY_STATE_SQL = f"""{_ITEMS}, {CUSTOMERS_LATEST}
SELECT c.customer_state, coalesce(sum(j.item_total), 0)::DOUBLE AS revenue,
       count(DISTINCT j.order_id)::BIGINT AS orders, count(*)::BIGINT AS items
FROM joined_items j JOIN customers_latest c ON j.customer_id = c.customer_id
WHERE c.customer_state IS NOT NULL GROUP BY 1"""

REVENUE_BY_CATEGORY_SQL = f"""{_ITEMS}, {PRODUCTS_LATEST}, {TYPED_CATEGORIES},
english AS (SELECT product_category_name, min(product_category_name_english) AS e
            FROM typed_categories WHERE product_category_name IS NOT NULL GROUP BY 1)
SELECT e.e AS product_category_name_english, coalesce(sum(j.item_total), 0)::DOUBLE AS revenue,
       count(*)::BIGINT AS items, count(DISTINCT j.order_id)::BIGINT AS orders
FROM joined_items j LEFT JOIN products_latest p ON j.product_id = p.product_id
LEFT JOIN english e ON p.product_category_name = e.product_category_name
GROUP BY 1"""

SELLER_REVENUE_RANKING_SQL = f"""{_ITEMS},
per_seller AS (SELECT seller_id, coalesce(sum(item_total), 0)::DOUBLE AS revenue, count(*)::BIGINT AS items,
                      count(DISTINCT order_id)::BIGINT AS orders FROM joined_items GROUP BY 1)
SELECT *, (rank() OVER (ORDER BY revenue DESC))::BIGINT AS revenue_rank FROM per_seller"""

SELLER_DELIVERY_KPIS_SQL = f"""{ORDERS_CTES}, {TYPED_ITEMS}, {DELIVERED},
pairs AS (SELECT DISTINCT i.seller_id, d.order_id, d.order_purchase_timestamp, d.order_delivered_customer_date,
                 d.order_estimated_delivery_date, d.delivery_days, d.is_late
          FROM typed_items i JOIN delivered d ON i.order_id = d.order_id)
SELECT seller_id, count(DISTINCT order_id)::BIGINT AS delivered_orders, avg(delivery_days) AS avg_delivery_days,
       avg(CASE WHEN is_late THEN 1.0 ELSE 0.0 END) AS late_rate
FROM pairs GROUP BY 1"""

TOP_PRODUCTS_SQL = f"""WITH {TYPED_ITEMS}
SELECT row_number() OVER (ORDER BY items DESC, product_id)::BIGINT AS rank, product_id, items, revenue
FROM (SELECT product_id, count(*)::BIGINT AS items,
             coalesce(sum({money('price')} + {money('freight_value')}), 0)::DOUBLE AS revenue
      FROM typed_items GROUP BY 1)
ORDER BY items DESC, product_id LIMIT 10"""

PAYMENT_INSTALLMENTS_MIX_SQL = f"""WITH {TYPED_PAYMENTS}
SELECT payment_type, payment_installments, count(*)::BIGINT AS payments,
       coalesce(sum({money('payment_value')}), 0)::DOUBLE AS value_sum, avg(payment_value) AS avg_value
FROM typed_payments WHERE payment_type IS NOT NULL GROUP BY 1, 2"""

PAYMENT_ITEM_RECONCILIATION_SQL = f"""{ORDERS_CTES}, {TYPED_ITEMS}, {TYPED_PAYMENTS},
ids AS (SELECT DISTINCT order_id FROM typed_orders WHERE order_id IS NOT NULL),
it AS (SELECT order_id, sum({money('price')} + {money('freight_value')}) AS t FROM typed_items GROUP BY 1),
pa AS (SELECT order_id, sum({money('payment_value')}) AS t FROM typed_payments GROUP BY 1)
SELECT ids.order_id, coalesce(it.t, 0)::DOUBLE AS items_total, coalesce(pa.t, 0)::DOUBLE AS paid_total,
       (coalesce(pa.t, 0) - coalesce(it.t, 0))::DOUBLE AS difference
FROM ids LEFT JOIN it USING (order_id) LEFT JOIN pa USING (order_id)"""

REVIEW_RESPONSE_TIME_SQL = f"""WITH {TYPED_REVIEWS}
SELECT CAST(review_creation_date AS DATE) AS review_creation_day, count(*)::BIGINT AS reviews,
       count(review_answer_timestamp)::BIGINT AS answered,
       avg((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600e6) AS avg_response_hours
FROM typed_reviews WHERE review_creation_date IS NOT NULL GROUP BY 1"""

REVIEW_SCORE_BY_LATENESS_SQL = f"""{ORDERS_CTES}, {TYPED_REVIEWS}, {DELIVERED}
SELECT d.is_late, count(*)::BIGINT AS reviews, avg(r.review_score) AS avg_review_score
FROM delivered d JOIN typed_reviews r ON d.order_id = r.order_id
WHERE r.review_score IS NOT NULL GROUP BY 1"""

FREIGHT_SHARE_BY_STATE_SQL = f"""{_ITEMS}, {CUSTOMERS_LATEST}
SELECT c.customer_state, count(*)::BIGINT AS items, sum({money('j.price')})::DOUBLE AS price_sum,
       sum({money('j.freight_value')})::DOUBLE AS freight_sum,
       sum(j.freight_value) / nullif(sum(j.price), 0) AS freight_ratio
FROM joined_items j JOIN customers_latest c ON j.customer_id = c.customer_id
WHERE c.customer_state IS NOT NULL AND j.price IS NOT NULL AND j.freight_value IS NOT NULL GROUP BY 1"""

FULFILMENT_STAGE_TIMES_SQL = f"""{ORDERS_CTES}
SELECT year(order_purchase_timestamp)::BIGINT AS year, month(order_purchase_timestamp)::BIGINT AS month,
       count(*)::BIGINT AS orders,
       avg((epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600e6) AS avg_approval_hours,
       avg((epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 3600e6) AS avg_carrier_hours,
       avg((epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 3600e6)
           AS avg_transit_hours
FROM typed_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2"""

DAILY_KPI_BOARD_SQL = f"""{_ITEMS}, {REVENUE_DAYS}, {TYPED_REVIEWS}, {DELIVERED},
days AS (SELECT CAST(order_purchase_timestamp AS DATE) AS d, count(DISTINCT order_id) AS orders
         FROM typed_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
rs AS (SELECT CAST(o.order_purchase_timestamp AS DATE) AS d, avg(r.review_score) AS s
       FROM typed_orders o JOIN typed_reviews r ON o.order_id = r.order_id
       WHERE o.order_purchase_timestamp IS NOT NULL AND r.review_score IS NOT NULL GROUP BY 1),
dl AS (SELECT CAST(order_purchase_timestamp AS DATE) AS d, count(*) AS n,
              avg(CASE WHEN is_late THEN 1.0 ELSE 0.0 END) AS late FROM delivered GROUP BY 1)
SELECT days.d AS order_purchase_date, days.orders::BIGINT AS orders, coalesce(rv.revenue, 0)::DOUBLE AS revenue,
       rs.s AS avg_review_score, coalesce(dl.n, 0)::BIGINT AS delivered, dl.late AS late_rate
FROM days LEFT JOIN revenue_days rv ON rv.order_purchase_date = days.d
LEFT JOIN rs ON rs.d = days.d LEFT JOIN dl ON dl.d = days.d"""

REVENUE_ROLLING_7D_SQL = f"""{_ITEMS}, {REVENUE_DAYS}
SELECT a.order_purchase_date, a.revenue::DOUBLE AS revenue, sum(b.revenue)::DOUBLE AS revenue_7d,
       count(*)::BIGINT AS days_in_window
FROM revenue_days a JOIN revenue_days b
  ON b.order_purchase_date BETWEEN a.order_purchase_date - INTERVAL 6 DAY AND a.order_purchase_date
GROUP BY a.order_purchase_date, a.revenue"""

REVENUE_RUNNING_TOTAL_SQL = f"""{_ITEMS}, {REVENUE_DAYS}
SELECT order_purchase_date, revenue::DOUBLE AS revenue,
       (sum(revenue) OVER (ORDER BY order_purchase_date))::DOUBLE AS cumulative_revenue
FROM revenue_days"""
