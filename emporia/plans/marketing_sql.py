"""Reference SQL (DuckDB) for the marketing reports."""

from emporia.plans.sql_text import ORDERS_CTES, PRODUCTS_LATEST, TYPED_ITEMS, money, number, strip

_CAMPAIGN_COLUMNS = ["campaign_id", "campaign_name", "channel", "start_date", "end_date", "budget", "spend",
                     "impressions", "link_clicks", "conversions", "target_state", "product_category_name",
                     "ingestion_date", "data_source"]
_LATEST = "latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY " \
    "ingestion_timestamp DESC, source_file DESC, " + ", ".join(f"{c} NULLS FIRST" for c in _CAMPAIGN_COLUMNS) + \
    ") AS rn FROM campaigns) WHERE rn = 1)"

CAMPAIGN_KPIS_SQL = f"""WITH {_LATEST}
SELECT lower({strip('channel')}) AS channel, count(DISTINCT campaign_id)::BIGINT AS campaigns,
       coalesce(sum({money(number('spend'))}), 0)::DOUBLE AS spend_sum,
       coalesce(sum({money(number('impressions'))}), 0)::DOUBLE AS impressions_sum,
       coalesce(sum({money(number('link_clicks'))}), 0)::DOUBLE AS clicks_sum,
       coalesce(sum({money(number('conversions'))}), 0)::DOUBLE AS conversions_sum,
       coalesce(sum({money(number('link_clicks'))}), 0)::DOUBLE
           / nullif(coalesce(sum({money(number('impressions'))}), 0), 0)::DOUBLE AS ctr,
       coalesce(sum({money(number('spend'))}), 0)::DOUBLE
           / nullif(coalesce(sum({money(number('conversions'))}), 0), 0)::DOUBLE AS cost_per_conversion
FROM latest GROUP BY 1"""

_DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _date(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({strip(c)}, '{_DATE_RE}') THEN TRY_CAST({strip(c)} AS DATE) END)"


CAMPAIGN_CATEGORY_REVENUE_SQL = f"""{ORDERS_CTES}, {TYPED_ITEMS}, {PRODUCTS_LATEST}, {_LATEST},
camp AS (SELECT campaign_id, {strip('product_category_name')} AS cat, {_date('start_date')} AS s,
                {_date('end_date')} AS e, {number('spend')} AS spend FROM latest),
sold AS (SELECT i.order_id, p.product_category_name AS cat, CAST(o.order_purchase_timestamp AS DATE) AS day,
                {money('i.price')} + {money('i.freight_value')} AS t
         FROM typed_items i JOIN typed_orders o ON i.order_id = o.order_id
         JOIN products_latest p ON i.product_id = p.product_id)
SELECT c.campaign_id, count(x.order_id)::BIGINT AS items, count(DISTINCT x.order_id)::BIGINT AS orders,
       coalesce(sum(x.t), 0)::DOUBLE AS revenue, any_value(c.spend) AS spend
FROM camp c LEFT JOIN sold x ON x.cat = c.cat AND x.day >= c.s AND (c.e IS NULL OR x.day <= c.e)
WHERE c.cat IS NOT NULL AND c.s IS NOT NULL
GROUP BY c.campaign_id"""
