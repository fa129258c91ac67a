import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporia.functions import parse_number, parse_timestamp, strip, zip_key, date_parts, elapsed_days


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_strip_removes_unicode_blanks_and_keeps_case(spark):
    values = [" a ", "\tB\n", " c　", "d e", "", None, "  "]
    got = [r[0] for r in one_col(spark, values).select(strip("v")).collect()]
    assert got == [v.strip() if v is not None else None for v in values]


@pytest.mark.parametrize("text,expected", [
    ("4.0", 4.0), ("10", 10.0), ("1e3", 1000.0), ("-1", -1.0), (" 2.5 ", 2.5), (".5", 0.5), ("+3", 3.0),
    ("NaN", None), ("inf", None), ("Infinity", None), ("12,50", None), ("R$ 10.00", None), ("five", None),
    ("  ", None), ("", None), ("1.0d", None), ("0x10", None), ("1.234,56", None), (None, None),
])
def test_parse_number_is_strict(spark, text, expected):
    assert one_col(spark, [text]).select(parse_number("v")).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("2022-01-05 10:11:12", dt.datetime(2022, 1, 5, 10, 11, 12)),
    ("2022-01-05T10:11:12", dt.datetime(2022, 1, 5, 10, 11, 12)),
    ("2022-01-05 10:11:12.5", dt.datetime(2022, 1, 5, 10, 11, 12, 500000)),
    ("2022-01-05", dt.datetime(2022, 1, 5)),
    ("2022-02-30 10:00:00", None), ("31/12/2022 08:15", None), ("tbd", None), ("   ", None),
    ("2022", None), ("2022-01-05 10:11", None), ("0000-00-00 00:00:00", None), (None, None),
])
def test_parse_timestamp_accepts_iso_only(spark, text, expected):
    assert one_col(spark, [text]).select(parse_timestamp("v")).first()[0] == expected


def test_calendar_parts_use_iso_week_and_monday_zero(spark):
    df = one_col(spark, [dt.date(2017, 1, 1), dt.date(2018, 1, 1)], "date")
    rows = df.select(*[c.alias(k) for k, c in date_parts("v").items()]).collect()
    assert [tuple(r) for r in rows] == [(2017, 1, 1, 52, 6), (2018, 1, 1, 1, 0)]


def test_elapsed_days_is_signed_and_fractional(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 1, 12), dt.datetime(2018, 1, 5, 0)), (dt.datetime(2018, 1, 3, 9), dt.datetime(2018, 1, 2, 9))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(elapsed_days("a", "b")).collect()] == [3.5, -1.0]


def test_zip_key_restores_lost_leading_zero(spark):
    got = [r[0] for r in one_col(spark, ["1037", " 01037", "12345", "ab1", None]).select(zip_key("v")).collect()]
    assert got == ["01037", "01037", "12345", "ab1", None]
