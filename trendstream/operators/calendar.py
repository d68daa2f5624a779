"""Helpers for hourly and daily time series.

The row count depends on the time range, not on traffic volume: a year has 8,760 hours. It is
therefore safe to sort a whole series in an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendstream.functions import clock

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY


def series_window(period: str) -> WindowSpec:
    """Return an unpartitioned window for a series already aggregated to one row per `period`."""
    return Window.orderBy(period)


def view_date() -> Column:
    """Return the date of `viewed_at`, aliased as `view_date`."""
    return F.to_date("viewed_at").alias("view_date")


def view_hour() -> Column:
    """Return the hour index of `viewed_at`, aliased as `hour`. Consecutive hours differ by 1."""
    return clock.slot("viewed_at", clock.HOUR).alias("hour")


def fill_missing_hours(hourly: DataFrame) -> DataFrame:
    """Fill gaps in a series of `views` per `hour` with zero-view rows, and add `hour_start`."""
    gap_end = F.coalesce(F.lead("hour").over(series_window("hour")) - 1, F.col("hour"))
    filled = hourly.withColumn("_until", gap_end).withColumn(
        "_hour", F.explode(F.sequence("hour", "_until"))
    )
    is_observed = F.col("_hour") == F.col("hour")
    return filled.select(
        F.col("_hour").alias("hour"),
        clock.slot_start("_hour", clock.HOUR).alias("hour_start"),
        *(
            F.when(is_observed, F.col(name)).alias(name)
            for name in hourly.columns
            if name != "hour"
        ),
    ).fillna({"views": 0})
