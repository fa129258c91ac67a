"""Runnable jobs: each takes a ``SparkSession`` and the folder of a bronze extract (one
Parquet table per feed, named after the feed's table, every landed batch included) and
returns its result as a DataFrame.

Typed tables and most reports are planned lazily from the extract.  Jobs whose purpose is
to store something (silver rebuilds, gold marts, current state and history, streaming)
do so in a fresh lake below the session's shared ``spark.checkpoint.dir`` and return
what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.plans import approx, audit, baskets, catalog, current, customers, forecast, geo
from emporia.plans import learning, marketing, marts, reviews, runs, sales
from emporia.plans.layers import Layers
from emporia.plans.typed import type_table
from emporia.sources import gold
from emporia.sources.gold import export_mart
from emporia.sources.feeds import ECOMMERCE, FEEDS, feed
from emporia.sources.layout import LakeLayout, SnapshotFolder, shared_work_dir
from emporia.sources.silver import build_silver


def layers(spark: SparkSession, tables_dir: str) -> Layers:
    return Layers.from_snapshots(spark, tables_dir)


def stored_table(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` stored as a table of a fresh lake, as written."""
    path = LakeLayout(shared_work_dir(spark, name)).table(name)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- silver -------------------------------------------------------------------------

def silver_table(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """Rebuild one silver table from every bronze batch into a fresh lake; return it."""
    f = feed(entity)
    lake = LakeLayout(shared_work_dir(spark, f"silver-{f.entity}"))
    build_silver(spark, f, SnapshotFolder(tables_dir).bronze(f), lake.staging(f))
    return spark.read.parquet(lake.staging(f))


def silver_orders(spark, tables_dir): return silver_table(spark, tables_dir, "orders")
def silver_customers(spark, tables_dir): return silver_table(spark, tables_dir, "customers")
def silver_items(spark, tables_dir): return silver_table(spark, tables_dir, "items")
def silver_payments(spark, tables_dir): return silver_table(spark, tables_dir, "payments")
def silver_reviews(spark, tables_dir): return silver_table(spark, tables_dir, "reviews")
def silver_products(spark, tables_dir): return silver_table(spark, tables_dir, "products")
def silver_sellers(spark, tables_dir): return silver_table(spark, tables_dir, "sellers")
def silver_geolocation(spark, tables_dir): return silver_table(spark, tables_dir, "geolocation")
def silver_categories(spark, tables_dir): return silver_table(spark, tables_dir, "categories")
def silver_marketing(spark, tables_dir): return silver_table(spark, tables_dir, "marketing")


# --- typed tables -------------------------------------------------------------------

def typed_orders(spark, tables_dir): return layers(spark, tables_dir).typed("orders")
def typed_customers(spark, tables_dir): return layers(spark, tables_dir).typed("customers")
def typed_items(spark, tables_dir): return layers(spark, tables_dir).typed("items")
def typed_payments(spark, tables_dir): return layers(spark, tables_dir).typed("payments")
def typed_reviews(spark, tables_dir): return layers(spark, tables_dir).typed("reviews")
def typed_products(spark, tables_dir): return layers(spark, tables_dir).typed("products")
def typed_sellers(spark, tables_dir): return layers(spark, tables_dir).typed("sellers")
def typed_geolocation(spark, tables_dir): return layers(spark, tables_dir).typed("geolocation")
def typed_categories(spark, tables_dir): return layers(spark, tables_dir).typed("categories")


# --- gold marts ---------------------------------------------------------------------

def published(spark: SparkSession, tables_dir: str, mart: str) -> DataFrame:
    """Publish one mart as Parquet and sorted CSV in a fresh lake; return what was written."""
    lake = LakeLayout(shared_work_dir(spark, mart))
    rows = marts.build_marts(layers(spark, tables_dir))[mart]()
    export_mart(spark, rows, lake.curated(mart), lake.curated_csv(mart), marts.sort_columns(marts.MART_SORT[mart]))
    return spark.read.parquet(lake.curated(mart))


def dim_date(spark, tables_dir): return published(spark, tables_dir, "dim_date")
def orders_by_day(spark, tables_dir): return published(spark, tables_dir, "orders_by_day")
def order_status_share(spark, tables_dir): return published(spark, tables_dir, "order_status_share")
def delivery_kpis(spark, tables_dir): return published(spark, tables_dir, "delivery_kpis")
def revenue_by_day(spark, tables_dir): return published(spark, tables_dir, "revenue_by_day")
def aov_by_day(spark, tables_dir): return published(spark, tables_dir, "aov_by_day")
def payment_mix_by_day(spark, tables_dir): return published(spark, tables_dir, "payment_mix_by_day")
def review_score_by_day(spark, tables_dir): return published(spark, tables_dir, "review_score_by_day")
def customers_by_state(spark, tables_dir): return published(spark, tables_dir, "customers_by_state")
def orders_by_state(spark, tables_dir): return published(spark, tables_dir, "orders_by_state")
def delivery_kpis_by_state(spark, tables_dir): return published(spark, tables_dir, "delivery_kpis_by_state")


# --- operational reports ------------------------------------------------------------

def _bronze_by_feed(lay: Layers, feeds) -> dict[str, DataFrame]:
    return {f.table: lay.bronze(f.table) for f in feeds}


def row_count_audit(spark, tables_dir):
    return audit.row_count_audit(layers(spark, tables_dir).bronze("orders"))


def column_value_counts(spark, tables_dir):
    return audit.column_value_counts(layers(spark, tables_dir).silver("payments"), "payment_type")


def silver_preview(spark, tables_dir):
    return audit.preview(layers(spark, tables_dir).silver("customers"),
                         ["customer_id", "ingestion_timestamp", "source_file"])


def bronze_batches_listing(spark, tables_dir):
    return audit.bronze_batches(_bronze_by_feed(layers(spark, tables_dir), FEEDS))


def relanded_batches(spark, tables_dir):
    return audit.relanded_batches(_bronze_by_feed(layers(spark, tables_dir), FEEDS))


def duplicate_rows_report(spark, tables_dir):
    return audit.duplicate_rows_report(_bronze_by_feed(layers(spark, tables_dir), FEEDS))


def data_quality_report(spark, tables_dir):
    report = audit.data_quality_report(_bronze_by_feed(layers(spark, tables_dir), ECOMMERCE))
    return stored_table(spark, report, "data_quality_report")


def late_arrivals(spark, tables_dir):
    return audit.late_arrivals(layers(spark, tables_dir).bronze("orders"))


def quarantine_invalid_orders(spark, tables_dir):
    """Split typed orders into quarantine and clean tables, store both, return the
    quarantine."""
    lake = LakeLayout(shared_work_dir(spark, "quarantine"))
    bad, clean = audit.quarantine(layers(spark, tables_dir).silver("orders"))
    bad.write.mode("overwrite").parquet(lake.table("orders_quarantine"))
    clean.write.mode("overwrite").parquet(lake.table("orders_clean"))
    return spark.read.parquet(lake.table("orders_quarantine"))


def orphan_order_lines(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return audit.orphan_order_lines(lay.orders, lay.items)


def orders_without_lines(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return audit.orders_without_lines(lay.orders, lay.items)


# --- current state and history ------------------------------------------------------

def orders_upsert_latest(spark, tables_dir):
    return stored_table(spark, current.orders_current(layers(spark, tables_dir).bronze("orders")), "orders_current")


def customers_latest(spark, tables_dir):
    return current.customers_latest(layers(spark, tables_dir).bronze("customers"))


def status_transitions(spark, tables_dir):
    return current.status_transitions(layers(spark, tables_dir).bronze("orders"))


def order_status_history(spark, tables_dir):
    history = current.order_status_history(layers(spark, tables_dir).bronze("orders"))
    return stored_table(spark, history, "order_status_history")


# --- sales, payments, deliveries, reviews --------------------------------------------

def revenue_by_month(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return sales.revenue_by_month(lay.orders, lay.items)


def revenue_maturity(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return sales.revenue_maturity(lay.orders, lay.items)


def products_bought_together(spark, tables_dir):
    return baskets.products_bought_together(layers(spark, tables_dir).items)


def revenue_by_state(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return sales.revenue_by_state(lay.orders, lay.items, current.customers_latest(lay.bronze("customers")))


def revenue_by_category(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return sales.revenue_by_category(lay.orders, lay.items, current.products_latest(lay.bronze("products")),
                                     lay.categories)


def seller_revenue_ranking(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return sales.seller_revenue_ranking(lay.orders, lay.items)


def seller_delivery_kpis(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return sales.seller_delivery_kpis(lay.orders, lay.items)


def top_products(spark, tables_dir):
    return sales.top_products(layers(spark, tables_dir).items)


def payment_installments_mix(spark, tables_dir):
    return sales.payment_installments_mix(layers(spark, tables_dir).payments)


def payment_item_reconciliation(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return sales.payment_item_reconciliation(lay.orders, lay.items, lay.payments)


def review_response_time(spark, tables_dir):
    return sales.review_response_time(layers(spark, tables_dir).reviews)


def review_terms_by_score(spark, tables_dir):
    return reviews.review_terms_by_score(reviews.reviews_current(layers(spark, tables_dir).bronze("reviews")))


def review_score_by_lateness(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return sales.review_score_by_lateness(lay.orders, lay.reviews)


def freight_share_by_state(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return sales.freight_share_by_state(lay.orders, lay.items, current.customers_latest(lay.bronze("customers")))


def fulfilment_stage_times(spark, tables_dir):
    return sales.fulfilment_stage_times(layers(spark, tables_dir).orders)


def daily_kpi_board(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return sales.daily_kpi_board(lay.orders, lay.items, lay.reviews)


def revenue_rolling_7d(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return sales.revenue_rolling_7d(lay.orders, lay.items)


def revenue_running_total(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return sales.revenue_running_total(lay.orders, lay.items)


# --- learnt predictions ---------------------------------------------------------------

def _typed_current_orders(lay: Layers) -> DataFrame:
    """Orders as last landed: the first landing of an order mostly comes before its delivery."""
    return type_table(current.orders_current(lay.bronze("orders")), feed("orders"))


def late_delivery_model(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return learning.late_deliveries(
        _typed_current_orders(lay), lay.items, current.customers_latest(lay.bronze("customers")),
        current.products_latest(lay.bronze("products")), current.sellers_latest(lay.bronze("sellers")))


def review_score_model(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return learning.low_reviews(_typed_current_orders(lay), lay.items, reviews.reviews_current(lay.bronze("reviews")))


def revenue_forecast_daily(spark, tables_dir):
    return forecast.revenue_forecast_daily(revenue_by_day(spark, tables_dir))


# --- customers, geography, marketing, catalogue --------------------------------------

def customer_repeat_rate(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return customers.customer_repeat_rate(lay.orders, current.customers_latest(lay.bronze("customers")))


def customer_rfm(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return customers.customer_rfm(lay.orders, lay.items, current.customers_latest(lay.bronze("customers")))


def cohort_retention_monthly(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return customers.cohort_retention_monthly(lay.orders, current.customers_latest(lay.bronze("customers")))


def zip_centroids(spark, tables_dir):
    return geo.zip_centroids(layers(spark, tables_dir).geolocation)


def customer_geo_enriched(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return geo.customer_geo_enriched(current.customers_latest(lay.bronze("customers")),
                                     geo.zip_centroids(lay.geolocation))


def city_name_dictionary(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return geo.city_name_dictionary([t for t in (lay.customers, lay.sellers, lay.geolocation) if t is not None])


def seller_customer_distance(spark, tables_dir):
    lay = layers(spark, tables_dir)
    centroids = geo.zip_centroids(lay.geolocation)
    cust = geo.customer_geo_enriched(current.customers_latest(lay.bronze("customers")), centroids)
    return geo.seller_customer_distance(lay.orders, lay.items, cust,
                                        current.sellers_latest(lay.bronze("sellers")), centroids)


def campaign_kpis(spark, tables_dir):
    return marketing.campaign_kpis(layers(spark, tables_dir).silver("marketing"))


def campaign_category_revenue(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return marketing.campaign_category_revenue(lay.silver("marketing"), lay.orders, lay.items,
                                               current.products_latest(lay.bronze("products")))


def category_translation_coverage(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return catalog.category_translation_coverage(current.products_latest(lay.bronze("products")), lay.categories)


def product_measure_quality(spark, tables_dir):
    lay = layers(spark, tables_dir)
    return catalog.product_measure_quality(current.products_latest(lay.bronze("products")))


# --- approximate answers -------------------------------------------------------------

def approx_customers_by_state(spark, tables_dir):
    return approx.approx_customers_by_state(layers(spark, tables_dir).customers)


def approx_delivery_quantiles(spark, tables_dir):
    return approx.approx_delivery_quantiles(layers(spark, tables_dir).orders)


def approx_top_sellers(spark, tables_dir):
    return approx.approx_top_sellers(layers(spark, tables_dir).items)


# --- lake runs ----------------------------------------------------------------------

def silver_consolidate_all(spark, tables_dir):
    """Rebuild all ten silver tables from the extract's bronze batches into a fresh
    lake; one row per feed with rows read and written."""
    lake = LakeLayout(shared_work_dir(spark, "consolidate"))
    return runs.consolidate(spark, SnapshotFolder(tables_dir), lake)


def gold_publish_all(spark, tables_dir):
    """Consolidate the extract into silver, then type it and publish every mart as
    Parquet and CSV in a fresh lake; one row per mart with its row count."""
    lake = LakeLayout(shared_work_dir(spark, "publish"))
    runs.consolidate(spark, SnapshotFolder(tables_dir), lake, skip_absent=True)
    return runs.publish(spark, Layers.from_staging(spark, lake), lake)


def revenue_series(spark, tables_dir):
    """Publish the daily revenue mart and read it back as a time series."""
    lake = LakeLayout(shared_work_dir(spark, "revenue-series"))
    lay = layers(spark, tables_dir)
    export_mart(spark, marts.revenue_by_day(lay.orders, lay.items), lake.curated("revenue_by_day"), None, [])
    return gold.revenue_series(spark, lake.curated("revenue_by_day"))
