"""Bronze, silver and gold on a small made-up lake written by the test itself."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from emporia.plans import runs
from emporia.plans.layers import Layers
from emporia.sources.bronze import FeedMissingError, ingest_feed, read_bronze
from emporia.sources.feeds import FEEDS, ITEMS, ORDERS, REVIEWS
from emporia.sources.layout import LakeLayout
from emporia.sources.silver import build_silver

# Made-up export rows: a doubled quote, a line break inside a quoted field, a byte-order
# mark, a zip with a leading zero, padding and an NA token that must stay text.
HEADERS = {f.table: ",".join(f.columns) for f in FEEDS}


def write_export(folder, table, lines, bom=False):
    path = os.path.join(folder, f"{table}.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(("﻿" if bom else "") + HEADERS[table] + "\n" + "".join(line + "\n" for line in lines))
    return path


@pytest.fixture()
def exports(tmp_path):
    folder = str(tmp_path / "exports")
    os.makedirs(folder)
    write_export(folder, "shop_orders", [
        "o1,c1,delivered,2018-01-01 10:00:00,,,2018-01-03 22:00:00,2018-01-03 00:00:00",
        "o1,c1,canceled,2018-01-01 10:00:00,,,,",
        " o2 ,c2,Shipped,2018-01-02 00:00:00,,,,",
    ])
    write_export(folder, "shoppers", ["c1,u1,01037,São Paulo,SP", "c2,u2,NA, Rio ,RJ"], bom=True)
    write_export(folder, "order_lines", ["o1,1,p1,s1,2018-01-05 00:00:00,10.00,1.50", "o2,1,p1,s1,,5.00,"])
    write_export(folder, "payments", ["o1,1,card,1,11.50"])
    write_export(folder, "reviews", ['r1,o1,5,,"He said ""great""\nthen left",2018-01-04 00:00:00,'])
    write_export(folder, "products", ["p1,cat,10,100,1,500,10,10,10"])
    write_export(folder, "sellers", ["s1,01001,City,SP"])
    write_export(folder, "geolocation", ["01037,-23.5,-46.6,São Paulo,SP"])
    write_export(folder, "categories", ["cat,category"])
    write_export(folder, "campaigns", ["1,spring,email,2018-01-01,,100.00,50.00,1000,10,1,,cat"])
    return folder


def test_csv_text_survives_landing(spark, exports, tmp_path):
    lake = LakeLayout(str(tmp_path / "lake"))
    t = dt.datetime(2024, 2, 1, 6, 30)
    landed = ingest_feed(spark, REVIEWS, f"{exports}/reviews.csv", lake.bronze(REVIEWS), t)
    assert landed.rows_written == 1
    row = read_bronze(spark, lake.bronze(REVIEWS), REVIEWS).first()
    assert row["review_comment_message"] == 'He said "great"\nthen left'
    assert row["review_comment_title"] is None
    assert (row["ingestion_timestamp"], row["ingestion_date"], row["source_file"], row["data_source"]) == (
        t, t.date(), "reviews.csv", "ecommerce")
    customers = runs.ingest(spark, exports, lake, t)
    assert {r["feed"]: r["rows_written"] for r in customers.collect()}["shoppers"] == 2
    shoppers = read_bronze(spark, lake.bronze(FEEDS[1]), FEEDS[1]).orderBy("customer_id").collect()
    assert shoppers[0]["customer_id"] == "c1" and shoppers[0]["customer_zip_code_prefix"] == "01037"
    assert shoppers[1]["customer_zip_code_prefix"] == "NA" and shoppers[1]["customer_city"] == " Rio "


def test_relanding_doubles_items_but_not_orders(spark, exports, tmp_path):
    lake = LakeLayout(str(tmp_path / "lake"))
    runs.ingest(spark, exports, lake, dt.datetime(2024, 2, 1, 2))
    first = {r["mart"]: r["rows"] for r in runs.full_run(spark, exports, lake, dt.datetime(2024, 2, 2, 2)).collect()}
    assert first["revenue_by_day"] == 2
    silver = {r["feed"]: (r["rows_read"], r["rows_written"]) for r in runs.consolidate(spark, lake, lake).collect()}
    assert silver["shop_orders"] == (6, 2) and silver["order_lines"] == (4, 4)
    revenue = {r[0]: r[1] for r in spark.read.parquet(lake.curated("revenue_by_day")).collect()}
    assert revenue == {dt.date(2018, 1, 1): 23.0, dt.date(2018, 1, 2): 0.0}
    status = {r[0] for r in Layers.from_staging(spark, lake).orders.select("order_status").collect()}
    assert status == {"delivered", "Shipped"}
    csv = spark.read.option("header", True).csv(lake.curated_csv("revenue_by_day")).collect()
    assert [r["order_purchase_date"] for r in csv] == ["2018-01-01", "2018-01-02"]


def test_missing_export_stops_after_earlier_feeds(spark, exports, tmp_path):
    os.remove(f"{exports}/order_lines.csv")
    lake = LakeLayout(str(tmp_path / "lake"))
    with pytest.raises(FeedMissingError) as err:
        runs.ingest(spark, exports, lake, dt.datetime(2024, 2, 1, 2))
    assert "order_lines.csv" in str(err.value)
    assert read_bronze(spark, lake.bronze(FEEDS[5]), FEEDS[5]).count() == 1
    with pytest.raises(FeedMissingError):
        read_bronze(spark, lake.bronze(ITEMS), ITEMS)


def test_batches_with_different_columns_align_by_name(spark, tmp_path):
    lake = LakeLayout(str(tmp_path / "lake"))
    lin = "ingestion_timestamp timestamp_ntz, source_file string, data_source string, ingestion_date date"
    t1, t2 = dt.datetime(2024, 1, 1, 2), dt.datetime(2024, 1, 2, 2)
    early = spark.createDataFrame([("o1", "c1", t1, "a.csv", "ecommerce", t1.date())], f"order_id string, customer_id string, {lin}")
    late = spark.createDataFrame([("x", "c2", "o2", t2, "b.csv", "ecommerce", t2.date())],
                                 f"order_status string, customer_id string, order_id string, {lin}")
    for part in (early, late):
        part.write.mode("append").partitionBy("ingestion_date").parquet(lake.bronze(ORDERS))
    out = read_bronze(spark, lake.bronze(ORDERS), ORDERS)
    assert out.columns == ["order_id", "customer_id", "order_status", "ingestion_timestamp", "ingestion_date",
                           "source_file", "data_source"]
    got = {r["order_id"]: r["order_status"] for r in out.collect()}
    assert got == {"o1": None, "o2": "x"}
    result = build_silver(spark, ORDERS, lake.bronze(ORDERS), lake.staging(ORDERS))
    assert (result.rows_read, result.rows_written) == (2, 2)
    assert spark.read.parquet(lake.staging(ORDERS)).where(F.col("order_id") == "o2").count() == 1


def test_first_record_wins_in_an_export_of_parts_read_in_pieces(spark, tmp_path):
    folder = tmp_path / "exports/shop_orders.csv"
    folder.mkdir(parents=True)
    records = [(f"o{i * 7 % 40}", f"c{i}") for i in range(300)]  # every order occurs several times
    for part in (2, 0, 1):
        lines = [f"{order},{customer},delivered,2018-01-01 10:00:00,,,," for order, customer in records[part * 100:part * 100 + 100]]
        (folder / f"part-{part}.csv").write_text("\n".join([HEADERS["shop_orders"], *lines, ""]))
    first = {}
    for order, customer in records:
        first.setdefault(order, customer)
    for name_parts in (False, True):
        lake = LakeLayout(str(tmp_path / f"lake-{name_parts}"))
        settings = {"spark.sql.files.maxPartitionBytes": "1000b", "spark.sql.files.openCostInBytes": "1b"}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            landed = ingest_feed(spark, ORDERS, str(folder), lake.bronze(ORDERS), dt.datetime(2024, 2, 1, 2), name_parts=name_parts)
        finally:
            for key in settings:
                spark.conf.unset(key)
        assert landed.rows_written == 300
        assert len(list((tmp_path / f"lake-{name_parts}").rglob("*.parquet"))) > 3
        bronze = read_bronze(spark, lake.bronze(ORDERS), ORDERS)
        assert bronze.columns == [*ORDERS.columns, "ingestion_timestamp", "ingestion_date", "source_file", "data_source"]
        assert {r[0] for r in bronze.select("source_file").distinct().collect()} == (
            {f"part-{i}.csv" for i in range(3)} if name_parts else {"shop_orders.csv"})
        build_silver(spark, ORDERS, lake.bronze(ORDERS), lake.staging(ORDERS))
        assert {r["order_id"]: r["customer_id"] for r in spark.read.parquet(lake.staging(ORDERS)).collect()} == first


def test_landed_and_silver_tables_are_compressed_well(spark, scratch):
    lake, export = LakeLayout(f"{scratch}/lake"), write_export(scratch, "shop_orders", ["o1" + "," * 7])
    ingest_feed(spark, ORDERS, export, lake.bronze(ORDERS), dt.datetime(2024, 1, 1))
    build_silver(spark, ORDERS, lake.bronze(ORDERS), lake.staging(ORDERS))
    for folder in (lake.bronze(ORDERS), lake.staging(ORDERS)):
        assert all(path.endswith(".zstd.parquet") for path in spark.read.parquet(folder).inputFiles())
