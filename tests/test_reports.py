import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporia import jobs
from emporia.plans import audit_sql, catalog_sql, current_sql, customers_sql, geo_sql, marketing, marketing_sql, reviews_sql, sales_sql
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck_rows

REPORTS = {
    "row_count_audit": audit_sql.ROW_COUNT_AUDIT_SQL,
    "column_value_counts": audit_sql.COLUMN_VALUE_COUNTS_SQL,
    "silver_preview": audit_sql.SILVER_PREVIEW_SQL,
    "bronze_batches_listing": audit_sql.BRONZE_BATCHES_LISTING_SQL,
    "relanded_batches": audit_sql.RELANDED_BATCHES_SQL,
    "duplicate_rows_report": audit_sql.DUPLICATE_ROWS_REPORT_SQL,
    "data_quality_report": audit_sql.DATA_QUALITY_REPORT_SQL,
    "late_arrivals": audit_sql.LATE_ARRIVALS_SQL,
    "quarantine_invalid_orders": audit_sql.QUARANTINE_INVALID_ORDERS_SQL,
    "orphan_order_lines": audit_sql.ORPHAN_ORDER_LINES_SQL,
    "orders_without_lines": audit_sql.ORDERS_WITHOUT_LINES_SQL,
    "orders_upsert_latest": current_sql.ORDERS_UPSERT_LATEST_SQL,
    "customers_latest": current_sql.CUSTOMERS_LATEST_SQL,
    "status_transitions": current_sql.STATUS_TRANSITIONS_SQL,
    "order_status_history": current_sql.ORDER_STATUS_HISTORY_SQL,
    "revenue_by_month": sales_sql.REVENUE_BY_MONTH_SQL,
    "revenue_by_state": sales_sql.REVENUE_BY_STATE_SQL,
    "revenue_by_category": sales_sql.REVENUE_BY_CATEGORY_SQL,
    "seller_revenue_ranking": sales_sql.SELLER_REVENUE_RANKING_SQL,
    "seller_delivery_kpis": sales_sql.SELLER_DELIVERY_KPIS_SQL,
    "top_products": sales_sql.TOP_PRODUCTS_SQL,
    "payment_installments_mix": sales_sql.PAYMENT_INSTALLMENTS_MIX_SQL,
    "payment_item_reconciliation": sales_sql.PAYMENT_ITEM_RECONCILIATION_SQL,
    "review_response_time": sales_sql.REVIEW_RESPONSE_TIME_SQL,
    "review_score_by_lateness": sales_sql.REVIEW_SCORE_BY_LATENESS_SQL,
    "freight_share_by_state": sales_sql.FREIGHT_SHARE_BY_STATE_SQL,
    "fulfilment_stage_times": sales_sql.FULFILMENT_STAGE_TIMES_SQL,
    "daily_kpi_board": sales_sql.DAILY_KPI_BOARD_SQL,
    "revenue_rolling_7d": sales_sql.REVENUE_ROLLING_7D_SQL,
    "revenue_running_total": sales_sql.REVENUE_RUNNING_TOTAL_SQL,
    "customer_repeat_rate": customers_sql.CUSTOMER_REPEAT_RATE_SQL,
    "customer_rfm": customers_sql.CUSTOMER_RFM_SQL,
    "cohort_retention_monthly": customers_sql.COHORT_RETENTION_MONTHLY_SQL,
    "zip_centroids": geo_sql.ZIP_CENTROIDS_SQL,
    "customer_geo_enriched": geo_sql.CUSTOMER_GEO_ENRICHED_SQL,
    "seller_customer_distance": geo_sql.SELLER_CUSTOMER_DISTANCE_SQL,
    "city_name_dictionary": geo_sql.CITY_NAME_DICTIONARY_SQL,
    "review_terms_by_score": reviews_sql.REVIEW_TERMS_BY_SCORE_SQL,
    "campaign_kpis": marketing_sql.CAMPAIGN_KPIS_SQL,
    "campaign_category_revenue": marketing_sql.CAMPAIGN_CATEGORY_REVENUE_SQL,
    "category_translation_coverage": catalog_sql.CATEGORY_TRANSLATION_COVERAGE_SQL,
    "product_measure_quality": catalog_sql.PRODUCT_MEASURE_QUALITY_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, d), d, REPORTS[name])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_value_counts_come_most_frequent_first(spark, scale):
    counts = [r["value_count"] for r in jobs.column_value_counts(spark, data_dir(scale)).collect()]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_customers_within_five_percent(spark, scale):
    d = data_dir(scale)
    exact = {r[0]: r[1] for r in jobs.customers_by_state(spark, d).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_customers_by_state(spark, d).collect()}
    assert set(approx) == set(exact)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, scale):
    d = data_dir(scale)
    from emporia.plans.marts import delivered

    values = sorted(r[0] for r in delivered(jobs.layers(spark, d).orders).select("delivery_days").collect())
    n = len(values)
    got = {r["q"]: r["delivery_days"] for r in jobs.approx_delivery_quantiles(spark, d).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_sellers_bounds(spark, scale):
    d = data_dir(scale)
    items = jobs.layers(spark, d).items.where(F.col("seller_id").isNotNull())
    n = items.count()
    exact = {r[0]: r[1] for r in items.groupBy("seller_id").count().collect()}
    got = {r[0]: r[1] for r in jobs.approx_top_sellers(spark, d).collect()}
    for seller, c in exact.items():
        if c >= 0.01 * n:
            assert seller in got
        if c < 0.005 * n:
            assert seller not in got
    for seller, est in got.items():
        assert abs(est - exact[seller]) <= 0.001 * n


def test_campaigns_take_running_totals(spark, capsys):
    """Made-up sales; order o2 came twice, on two days.  After sales are added up by day, no order meets a campaign."""
    day = dt.datetime(2023, 1, 1)
    orders = spark.createDataFrame([("o1", day), ("o2", day + dt.timedelta(1)), ("o2", day + dt.timedelta(3)), ("o3", day + dt.timedelta(3))],
                                   "order_id string, order_purchase_timestamp timestamp_ntz")
    items = spark.createDataFrame([("o1", "p", 1.0, 0.5), ("o2", "p", 10.0, 0.0), ("o2", "p", 20.0, None), ("o3", "p", 100.0, 0.0), ("o3", "q", 7.0, 0.0)],
                                  "order_id string, product_id string, price double, freight_value double")
    spans = [("2023-01-01", "2023-01-01"), ("2023-01-02", "2023-01-04"), ("2023-01-03", None), ("2023-01-04", "2023-01-01"),
             ("0001-01-01", "9999-12-31"), ("2024-01-01", "soon")]
    campaigns = spark.createDataFrame([(i, "toys", *span, "5", day, "c.csv") for i, span in enumerate(spans)],
                                      "campaign_id long, product_category_name string, start_date string, end_date string, spend string, "
                                      "ingestion_timestamp timestamp_ntz, source_file string")
    products = spark.createDataFrame([("p", "toys"), ("q", "music")], "product_id string, product_category_name string")
    found = marketing.campaign_category_revenue(campaigns, orders, items, products)
    assert sorted(tuple(r)[:4] for r in found.collect()) == [
        (0, 1, 1, 1.5), (1, 5, 2, 120.0), (2, 3, 2, 110.0), (3, 0, 0, 0.0), (4, 6, 3, 121.5), (5, 0, 0, 0.0)]
    capsys.readouterr()
    found.explain()
    assert "order_id" not in capsys.readouterr().out
