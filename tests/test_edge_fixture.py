"""Eleven marts over a tiny hand-made lake whose expected rows are worked out by hand.

The rows are made up for the test: they hit padding, a bad timestamp, a null status,
ties with the estimate, negative durations, orphan items, unknown customers and a later
duplicate order row that must be dropped."""

import datetime as dt

import pytest

from emporia.plans import marts
from emporia.plans.layers import Layers
from emporia.sources.feeds import feed
from emporia.sources.silver import consolidate
from tests.oracle import same_value

LINEAGE = "ingestion_timestamp timestamp_ntz, ingestion_date date, source_file string, data_source string"
T1, T2 = dt.datetime(2018, 2, 1, 2), dt.datetime(2018, 2, 2, 2)


def lineage(t, name):
    return (t, t.date(), name, "ecommerce")


@pytest.fixture(scope="module")
def layers(spark):
    orders = [
        ("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-03 22:00:00", "2018-01-03 00:00:00", *lineage(T1, "o.csv")),
        ("o2", "c2", "delivered", "2018-01-01 12:00:00", "2018-01-05 00:00:00", "2018-01-05 00:00:00", *lineage(T1, "o.csv")),
        ("o3", "c3", "canceled", "2018-01-01 23:59:59", None, "2018-01-10 00:00:00", *lineage(T1, "o.csv")),
        (" o4 ", "c9", "shipped", "2018-01-02 00:00:00", "2018-01-03 00:00:00", None, *lineage(T1, "o.csv")),
        ("o5", "c1", None, "2017-01-01 08:00:00", None, None, *lineage(T1, "o.csv")),
        ("o6", "c3", "delivered", "not a date", "2018-01-04 00:00:00", "2018-01-02 00:00:00", *lineage(T1, "o.csv")),
        ("o7", "c3", "canceled", "2018-01-03 09:00:00", "2018-01-02 09:00:00", "2018-01-09 00:00:00", *lineage(T1, "o.csv")),
        ("o1", "c1", "canceled", "2018-01-01 10:00:00", None, None, *lineage(T2, "o2.csv")),
    ]
    frames = {
        "orders": spark.createDataFrame(orders, (
            "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
            f"order_delivered_customer_date string, order_estimated_delivery_date string, {LINEAGE}")),
        "customers": spark.createDataFrame(
            [("c1", "u1", "SP", *lineage(T1, "c")), ("c2", "u1", "SP", *lineage(T1, "c")),
             ("c3", "u1", " RJ ", *lineage(T1, "c")), ("c4", "u2", None, *lineage(T1, "c"))],
            f"customer_id string, customer_unique_id string, customer_state string, {LINEAGE}"),
        "items": spark.createDataFrame(
            [("o1", "10.00", "1.50"), ("o1", "20.00", None), ("o2", "5.00", "0.50"), ("o4", "7.00", "1.00"),
             ("o5", "abc", "2.00"), ("o6", "9.00", "1.00"), ("o99", "100.00", "1.00")],
            "order_id string, price string, freight_value string"),
        "payments": spark.createDataFrame(
            [("o1", "card", "11.50"), ("o1", "voucher", "20.00"), ("o2", "card", "5.50"), ("o4", None, "8.00"),
             ("o5", "card", None)],
            "order_id string, payment_type string, payment_value string"),
        "reviews": spark.createDataFrame(
            [("o1", "5"), ("o1", "4"), ("o2", "3"), ("o4", "x"), ("o7", "1")], "order_id string, review_score string"),
        "products": spark.createDataFrame([], "product_id string"),
        "sellers": spark.createDataFrame([], "seller_id string"),
    }
    return Layers(spark, lambda f: consolidate(frames[f.entity], f) if f.entity in frames else None)


D = dt.date
EXPECTED = {
    "dim_date": [(D(2017, 1, 1), 2017, 1, 1, 52, 6), (D(2018, 1, 1), 2018, 1, 1, 1, 0),
                 (D(2018, 1, 2), 2018, 1, 2, 1, 1), (D(2018, 1, 3), 2018, 1, 3, 1, 2)],
    "orders_by_day": [(D(2018, 1, 1), "canceled", 1), (D(2018, 1, 1), "delivered", 2),
                      (D(2018, 1, 2), "shipped", 1), (D(2018, 1, 3), "canceled", 1)],
    "order_status_share": [("delivered", 3, 3 / 7), ("canceled", 2, 2 / 7), ("shipped", 1, 1 / 7), (None, 1, 1 / 7)],
    "delivery_kpis": [(4, 1.5, 1.75, 1, 0.25)],
    "revenue_by_day": [(D(2017, 1, 1), 0.0), (D(2018, 1, 1), 17.0), (D(2018, 1, 2), 8.0)],
    "aov_by_day": [(D(2017, 1, 1), 0.0, 1, 0.0), (D(2018, 1, 1), 17.0, 3, 17 / 3), (D(2018, 1, 2), 8.0, 1, 8.0)],
    "payment_mix_by_day": [(D(2017, 1, 1), "card", 0.0), (D(2018, 1, 1), "card", 17.0),
                           (D(2018, 1, 1), "voucher", 20.0)],
    "review_score_by_day": [(D(2018, 1, 1), 4.0), (D(2018, 1, 3), 1.0)],
    "customers_by_state": [("RJ", 1), ("SP", 1)],
    "orders_by_state": [("RJ", 3), ("SP", 3)],
    "delivery_kpis_by_state": [("SP", 2, 3.0, 0.5), ("RJ", 1, -1.0, 0.0)],
}


def key(row):
    return tuple((0,) if v is None else (1, v) for v in row)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_mart_rows(layers, name):
    got = sorted((tuple(r) for r in marts.build_marts(layers)[name]().collect()), key=key)
    want = sorted(EXPECTED[name], key=key)
    assert len(got) == len(want), got
    for g, w in zip(got, want):
        assert all(same_value(a, b) for a, b in zip(g, w)), (g, w)


def test_state_marts_skipped_without_state(spark, layers):
    no_state = Layers(spark, lambda f: layers.silver(f.entity).drop("customer_state")
                      if f.entity == "customers" else layers.silver(f.entity))
    assert set(marts.build_marts(no_state)) == set(EXPECTED) - set(marts.STATE_MARTS)


def test_no_delivered_orders_gives_null_kpis(spark, layers):
    undelivered = layers.orders.where("order_delivered_customer_date IS NULL")
    assert [tuple(r) for r in marts.delivery_kpis(undelivered).collect()] == [(0, None, None, 0, None)]


def test_items_without_freight_column_sum_prices(spark, layers):
    items = layers.items.drop("freight_value")
    got = {r[0]: r[1] for r in marts.revenue_by_day(layers.orders, items).collect()}
    assert got == {D(2017, 1, 1): 0.0, D(2018, 1, 1): 35.0, D(2018, 1, 2): 7.0}
    assert feed("items").entity == "items"
