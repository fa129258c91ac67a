"""Reference SQL (DuckDB) for the geography reports."""

from emporia.plans.sql_text import CUSTOMERS_LATEST, ORDERS_CTES, SELLERS_LATEST, TYPED_GEOLOCATION, TYPED_ITEMS, WS, strip, zip_key

_CENTROIDS = f"""{TYPED_GEOLOCATION},
centroids AS (SELECT {zip_key('geolocation_zip_code_prefix')} AS zip_key, count(*)::BIGINT AS points,
                     avg(geolocation_lat) AS avg_lat, avg(geolocation_lng) AS avg_lng
              FROM typed_geolocation
              WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180 GROUP BY 1)"""

_ENRICHED = f"""{CUSTOMERS_LATEST},
enriched AS (SELECT c.customer_id, c.customer_unique_id, c.customer_state,
                    {zip_key('c.customer_zip_code_prefix')} AS zip_key, z.avg_lat AS lat, z.avg_lng AS lng
             FROM customers_latest c LEFT JOIN centroids z ON {zip_key('c.customer_zip_code_prefix')} = z.zip_key)"""

ZIP_CENTROIDS_SQL = f"WITH {_CENTROIDS} SELECT * FROM centroids"

CUSTOMER_GEO_ENRICHED_SQL = f"WITH {_CENTROIDS}, {_ENRICHED} SELECT * FROM enriched"

SELLER_CUSTOMER_DISTANCE_SQL = f"""{ORDERS_CTES}, {TYPED_ITEMS}, {_CENTROIDS}, {_ENRICHED}, {SELLERS_LATEST},
pts AS (
    SELECT i.seller_id, e.lat AS c_lat, e.lng AS c_lng, z.avg_lat AS s_lat, z.avg_lng AS s_lng
    FROM typed_items i JOIN typed_orders o ON i.order_id = o.order_id
    JOIN enriched e ON o.customer_id = e.customer_id
    JOIN sellers_latest s ON i.seller_id = s.seller_id
    JOIN centroids z ON {zip_key('s.seller_zip_code_prefix')} = z.zip_key
    WHERE e.lat IS NOT NULL)
SELECT seller_id, count(*)::BIGINT AS items_measured,
       avg(2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(c_lat - s_lat) / 2), 2)
           + cos(radians(s_lat)) * cos(radians(c_lat)) * pow(sin(radians(c_lng - s_lng) / 2), 2))))) AS avg_distance_km
FROM pts GROUP BY 1"""

CITY_NAME_DICTIONARY_SQL = f"""WITH places AS (
    SELECT customer_state AS state, customer_city AS city FROM shoppers
    UNION ALL SELECT seller_state, seller_city FROM sellers
    UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation),
stripped AS (SELECT upper({strip('state')}) AS state, {strip('city')} AS city FROM places),
spellings AS (
    SELECT state, lower(strip_accents(regexp_replace(city, '{WS}+', ' ', 'g'))) AS city_key, city, count(*) AS n
    FROM stripped WHERE state != '' AND city != '' GROUP BY ALL)
SELECT state, city_key, first(city ORDER BY n DESC, city) AS city_name, count(*)::BIGINT AS spellings,
       sum(n)::BIGINT AS rows
FROM spellings GROUP BY 1, 2"""
