"""Reference SQL (DuckDB) for the customer behaviour reports."""

from emporia.plans.sql_text import CUSTOMERS_LATEST, ORDERS_CTES, TYPED_ITEMS, money

_PERSON_ORDERS = f"""{ORDERS_CTES}, {CUSTOMERS_LATEST},
po AS (SELECT o.order_id, c.customer_unique_id AS person, o.order_purchase_timestamp
       FROM typed_orders o JOIN customers_latest c ON o.customer_id = c.customer_id
       WHERE c.customer_unique_id IS NOT NULL)"""

CUSTOMER_REPEAT_RATE_SQL = f"""{_PERSON_ORDERS},
pp AS (SELECT person, count(DISTINCT order_id) AS n FROM po GROUP BY 1)
SELECT count(*)::BIGINT AS persons, count_if(n >= 2)::BIGINT AS repeat_persons,
       count_if(n >= 2) / nullif(count(*), 0)::DOUBLE AS repeat_rate FROM pp"""

CUSTOMER_RFM_SQL = f"""{_PERSON_ORDERS}, {TYPED_ITEMS},
it AS (SELECT order_id, sum({money('price')} + {money('freight_value')}) AS t FROM typed_items GROUP BY 1)
SELECT person AS customer_unique_id, count(DISTINCT po.order_id)::BIGINT AS orders,
       coalesce(sum(it.t), 0)::DOUBLE AS revenue, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM po LEFT JOIN it ON po.order_id = it.order_id GROUP BY 1"""

COHORT_RETENTION_MONTHLY_SQL = f"""{_PERSON_ORDERS},
act AS (SELECT DISTINCT person, date_trunc('month', CAST(order_purchase_timestamp AS DATE))::DATE AS m
        FROM po WHERE order_purchase_timestamp IS NOT NULL),
coh AS (SELECT person, min(m) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT coh.cohort_month, date_diff('month', coh.cohort_month, act.m)::BIGINT AS months_since,
       count(*)::BIGINT AS active_persons, any_value(sz.cohort_size)::BIGINT AS cohort_size
FROM act JOIN coh USING (person) JOIN sz USING (cohort_month) GROUP BY 1, 2"""
