"""Forecast of daily revenue.

A coming day is expected to bring what the same weekday brought on average in the last weeks.  How many weeks that should
be is decided by backtests: forecasts from earlier days, held against what came after them.  One week among
the candidates means repeating the last week, so the choice is never worse than that in the backtests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from emporia.plans.marts import DAY

#: Days that are forecast.
HORIZON = 30
#: Numbers of weeks to choose from.
WEEKS = (1, 2, 4, 8, 13, 26)
#: Earlier forecasts that decide, each a horizon before the next.
BACKTESTS = 6


def revenue_forecast_daily(revenue: DataFrame) -> DataFrame:
    """Expected revenue of the ``HORIZON`` days after the last one of the daily revenue mart.

    ``error`` and ``last_week_error`` are the mean absolute errors of this forecast and of repeating the last week, over
    all backtests; null if the history is too short for any, when the last week is repeated.  Days
    missing between the first and the last count as zero.  A mart without days gives no rows.  ``revenue`` is read several
    times, so it should be a stored table.
    """
    ends = revenue.agg(F.min(DAY).alias("first"), F.max(DAY).alias("last"))
    daily = (
        ends.select("last", F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias(DAY))
        .join(revenue, DAY, "left").select(DAY, "last", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    )
    profiles = (
        daily.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(BACKTESTS))))
        .withColumn("origin", F.date_sub("last", F.col("back") * HORIZON))
        .withColumn("weeks", F.explode(F.array(*map(F.lit, WEEKS))))
        .where(F.datediff("origin", DAY).between(0, F.col("weeks") * 7 - 1))
        .groupBy("back", "origin", "weeks", F.weekday(DAY).alias("weekday")).agg(F.avg("revenue").alias("forecast"))
    )
    forecasts = (
        profiles.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))))
        .withColumn(DAY, F.date_add("origin", F.col("ahead"))).where(F.weekday(DAY) == F.col("weekday"))
    )
    errors = (
        forecasts.where("back > 0").join(daily.select(DAY, "revenue"), DAY)
        .groupBy("weeks").agg(F.avg(F.abs(F.col("revenue") - F.col("forecast"))).alias("error"))
    )
    best = errors.agg(F.coalesce(F.min_by("weeks", F.struct("error", "weeks")), F.lit(1)).alias("weeks"),
                      F.min("error").alias("error"), F.max(F.when(F.col("weeks") == 1, F.col("error"))).alias("last_week_error"))
    return forecasts.where("back = 0").join(best, "weeks").select(
        DAY, F.col("forecast").alias("expected_revenue"), "weeks", "error", "last_week_error")
