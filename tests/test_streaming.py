"""Continuous and batch landing side by side, and order streams cut at awkward places."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from emporia.functions.parse import money, parse_number
from emporia.plans.layers import Layers
from emporia.sources.bronze import ingest_feed, read_bronze
from emporia.sources.feeds import ORDERS, SELLERS
from emporia.sources.layout import LakeLayout
from emporia.sources.silver import build_silver
from emporia.streaming import orders
from emporia.streaming.landing import land_new_exports

HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"


def test_batches_and_streamed_exports_are_read_together(spark, tmp_path):
    exports, bronze, checkpoint = tmp_path / "exports", str(tmp_path / "bronze"), str(tmp_path / "progress")
    exports.mkdir()
    for name in ("first", "last"):
        (tmp_path / f"{name}.csv").write_text(HEADER + f'{name},01001,"two\nlines",SP\n')
    ingest_feed(spark, SELLERS, str(tmp_path / "first.csv"), bronze, dt.datetime(2024, 1, 1))
    for day in (2, 3):
        (exports / f"s{day}.csv").write_text(HEADER + f"stream{day},01002,x,SP\n")
        land_new_exports(spark, str(exports), SELLERS, bronze, checkpoint, dt.datetime(2024, 1, day))
    ingest_feed(spark, SELLERS, str(tmp_path / "last.csv"), bronze, dt.datetime(2024, 1, 4))
    found = [(r.seller_id, r.seller_city, r.ingestion_date.day) for r in read_bronze(spark, bronze, SELLERS).collect()]
    assert sorted(found) == [("first", "two\nlines", 1), ("last", "two\nlines", 4), ("stream2", "x", 2), ("stream3", "x", 3)]

    (exports / "swapped.csv").write_text("seller_state,seller_zip_code_prefix,seller_city,seller_id\nSP,01003,x,s\n")
    with pytest.raises(StreamingQueryException):
        land_new_exports(spark, str(exports), SELLERS, bronze, checkpoint, dt.datetime(2024, 1, 5))
    assert read_bronze(spark, bronze, SELLERS).count() == 4


def test_first_record_of_an_export_wins_beside_streamed_ones(spark, tmp_path):
    lake, exports = LakeLayout(str(tmp_path / "lake")), tmp_path / "exports"
    exports.mkdir()
    for path, order in ((tmp_path / "batch.csv", "a"), (exports / "stream.csv", "b")):
        rows = [f"{order},c,{status},2024-01-01 00:00:00,,,," for status in ("shipped", "canceled")]
        path.write_text("\n".join([",".join(ORDERS.columns), *rows, ""]))
    ingest_feed(spark, ORDERS, str(tmp_path / "batch.csv"), lake.bronze(ORDERS), dt.datetime(2024, 1, 1))
    land_new_exports(spark, str(exports), ORDERS, lake.bronze(ORDERS), str(tmp_path / "progress"), dt.datetime(2024, 1, 2))
    build_silver(spark, ORDERS, lake.bronze(ORDERS), lake.staging(ORDERS))
    bronze = read_bronze(spark, lake.bronze(ORDERS), ORDERS)
    for silver in (spark.read.parquet(lake.staging(ORDERS)), Layers.from_bronze(spark, lake).silver("orders")):
        assert sorted((r.order_id, r.order_status) for r in silver.collect()) == [("a", "shipped"), ("b", "shipped")]
        assert silver.columns == bronze.columns


def test_one_batch_time_in_several_micro_batches(spark, tmp_path):
    schema = "order_id string, order_status string, ingestion_timestamp timestamp_ntz, ingestion_date date, source_file string, data_source string"
    day = dt.datetime(2024, 1, 1)
    files = [[("a", "late", "b.csv"), ("c", "only", "b.csv")], [("a", "first", "a.csv"), (" a", "padded", "b.csv")]]
    for i, rows in enumerate(files):
        landed = spark.createDataFrame([(o, s, day, day.date(), f, "ecommerce") for o, s, f in rows], schema)
        landed.coalesce(1).write.parquet(str(tmp_path / f"landing/{i}"))
        for run, name in ((orders.consolidate_orders, "silver"), (orders.merge_orders, "current")):
            run(spark, str(tmp_path / "landing/*"), landed.schema, str(tmp_path / name), str(tmp_path / f"{name}-progress"), 1)
    silver = {(r.order_id, r.order_status) for r in orders.silver_orders(spark, str(tmp_path / "silver")).collect()}
    assert silver == {("a", "first"), (" a", "padded"), ("c", "only")}
    current = {(r.order_id, r.order_status) for r in orders.current_orders(spark, str(tmp_path / "current")).collect()}
    assert current == {("a", "padded"), ("c", "only")}


def test_odd_amounts(spark):
    texts = ["0.1234567", "0.0000003", "1e999", "-1e999", "1e30", "12,50"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t").alias("x"))
    assert [r.x for r in rows.collect()] == [0.1234567, 3e-07, None, None, 1e30, None]
    assert str(rows.agg(F.sum(money("x"))).first()[0]) == "0.1234570000"
