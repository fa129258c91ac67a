import pytest

from emporia import jobs
from emporia.plans import marts_sql, typed_sql
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

MARTS = {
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

TYPED = {
    name: getattr(typed_sql, name.upper() + "_SQL")
    for name in [
        "typed_orders", "typed_customers", "typed_items", "typed_payments", "typed_reviews",
        "typed_products", "typed_sellers", "typed_geolocation", "typed_categories",
    ]
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(MARTS))
def test_mart_matches_reference_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, d), d, MARTS[name])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TYPED))
def test_typed_table_matches_reference_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, d), d, TYPED[name])
