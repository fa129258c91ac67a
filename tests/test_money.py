import pytest

from emporia import jobs
from tests.handmade import write_tables


@pytest.fixture(scope="module")
def tiny_amounts(spark, tmp_path_factory):
    """One order that the export holds under two spellings of its id, so its items count twice, and an
    item with an amount of more than six decimals."""
    order = {"customer_id": "c", "order_status": "delivered", "order_purchase_timestamp": "2023-01-02 10:00:00"}
    return write_tables(
        spark, str(tmp_path_factory.mktemp("tiny")),
        shop_orders=[{"order_id": "o", **order}, {"order_id": " o", **order}, {"order_id": "p", **order}],
        order_lines=[{"order_id": "o", "product_id": "x", "seller_id": "s", "price": "0.0000003", "freight_value": "0.0000001"},
                     {"order_id": "p", "product_id": "x", "seller_id": "s", "price": "1", "freight_value": "0"}],
        shoppers=[{"customer_id": "c", "customer_unique_id": "u", "customer_state": "SP"}],
        products=[{"product_id": "x", "product_category_name": "toys"}],
        categories=[{"product_category_name": "toys", "product_category_name_english": "toys"}],
        campaigns=[{"campaign_id": 1, "start_date": "2023-01-01", "spend": "5", "product_category_name": "toys"}])


@pytest.mark.parametrize("report, column, expected", [
    ("revenue_by_day", "revenue", 1.0000008),
    ("revenue_by_month", "revenue", 1.0000008),
    ("revenue_rolling_7d", "revenue_7d", 1.0000008),
    ("revenue_running_total", "cumulative_revenue", 1.0000008),
    ("revenue_by_state", "revenue", 1.0000008),
    ("revenue_by_category", "revenue", 1.0000008),
    ("seller_revenue_ranking", "revenue", 1.0000008),
    ("freight_share_by_state", "freight_sum", 0.0000002),
    ("freight_share_by_state", "price_sum", 1.0000006),
    ("campaign_category_revenue", "revenue", 1.0000008),
])
def test_reports_keep_ten_decimals_of_repeated_orders(spark, tiny_amounts, report, column, expected):
    rows = getattr(jobs, report)(spark, tiny_amounts).collect()
    assert [r[column] for r in rows] == [expected]
