import datetime as dt
import random

from emporia import jobs
from emporia.plans.forecast import revenue_forecast_daily
from tests.conftest import data_dir

START = dt.date(2023, 1, 2)


def history(spark, revenues: list[float | None]):
    rows = [(START + dt.timedelta(days=i), r) for i, r in enumerate(revenues) if r is not None]
    return spark.createDataFrame(rows, "order_purchase_date date, revenue double")


def test_forecast_follows_weekdays(spark):
    """Made-up revenue: ten times the weekday's number, with noise that longer averages even out."""
    rng = random.Random(5)
    found = revenue_forecast_daily(history(spark, [10.0 * (i % 7) + rng.gauss(50, 5) for i in range(300)])).collect()
    assert sorted(r.order_purchase_date for r in found) == [START + dt.timedelta(days=300 + i) for i in range(30)]
    assert all(abs(r.expected_revenue - 50 - 10 * r.order_purchase_date.weekday()) < 6 for r in found)
    assert all(r.weeks > 1 and r.error < r.last_week_error for r in found)


def test_short_histories(spark):
    week = [float(i) if i != 3 else None for i in range(7)]  # a day without revenue counts as zero
    found = revenue_forecast_daily(history(spark, week)).collect()
    assert len(found) == 30 and all(r.weeks == 1 and r.error is None for r in found)
    assert all(r.expected_revenue == (week[r.order_purchase_date.weekday()] or 0.0) for r in found)
    assert revenue_forecast_daily(history(spark, [])).count() == 0


def test_forecast_beats_repeating_the_last_week(spark):
    found = jobs.revenue_forecast_daily(spark, data_dir("sf0.1")).collect()
    assert len(found) == 30 and found[0].error < found[0].last_week_error
