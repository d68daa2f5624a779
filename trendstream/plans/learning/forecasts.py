"""Forecast hourly site traffic and next-day views per topic."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendstream.functions import clock
from trendstream.operators.calendar import (
    DAYS_PER_WEEK,
    HOURS_PER_WEEK,
    series_window,
    fill_missing_hours,
    view_date,
    view_hour,
)
from trendstream.operators.counts import count_views
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.reuse import materialize

_EVENING_HOUR = 18
_RIDGE_PENALTY = 1e-3


def forecast_hour_views(views: DataFrame, cutoff: date) -> DataFrame:
    """Return forecast, actual and prior-week views for each hour of the week starting at `cutoff`.

    The model is multiplicative, with three fitted components: an hour-of-day profile (separate
    for weekdays and weekends), a day-of-week factor, and the level of the last training week.
    """
    cutoff_hour = clock.slot(
        clock.timestamp_literal(datetime.combine(cutoff, time())), clock.HOUR
    )
    hour = F.col("hour")
    seasonal_window = Window.partitionBy(
        F.hour("hour_start"), clock.is_weekend("hour_start")
    )

    def rescale_forecast(window: WindowSpec, start_hour: Column) -> Column:
        """Scale the forecast to match the training views in `window` from `start_hour` onward."""
        fitted, observed = (
            F.sum(F.when(hour.between(start_hour, cutoff_hour - 1), F.col(name))).over(
                window
            )
            for name in ("forecast", "training")
        )
        return F.col("forecast") * F.coalesce(
            F.try_divide(observed, fitted), F.lit(1.0)
        )

    return (
        _padded_hourly_series(views, cutoff_hour)
        .withColumn("training", F.when(hour < cutoff_hour, F.col("views")))
        .withColumn("forecast", F.avg("training").over(seasonal_window))
        .withColumn(
            "forecast",
            rescale_forecast(Window.partitionBy(F.weekday("hour_start")), F.lit(0)),
        )
        .withColumn(
            "forecast",
            rescale_forecast(Window.partitionBy(), cutoff_hour - HOURS_PER_WEEK),
        )
        .withColumn(
            "week_ago_views", F.lag("views", HOURS_PER_WEEK).over(series_window("hour"))
        )
        .filter(hour >= cutoff_hour)
        .select(
            "hour_start",
            "views",
            "week_ago_views",
            F.round("forecast", 3).alias("forecast"),
        )
    )


def _padded_hourly_series(views: DataFrame, cutoff_hour: Column) -> DataFrame:
    """Return gap-filled hourly counts from at least a week before `cutoff_hour` to a week after."""
    first_hour = cutoff_hour - HOURS_PER_WEEK
    last_hour = cutoff_hour + HOURS_PER_WEEK - 1
    boundary_rows = views.sparkSession.range(1).select(
        F.explode(F.array(first_hour, last_hour)).alias("hour"), F.lit(0).alias("views")
    )
    hourly_counts = count_views(
        filter_not_null(views, "viewed_at"), view_hour()
    ).filter(F.col("hour") <= last_hour)
    return fill_missing_hours(
        hourly_counts.union(boundary_rows)
        .groupBy("hour")
        .agg(F.sum("views").alias("views"))
    )


def forecast_topic_views(views: DataFrame, cutoff: date) -> DataFrame:
    """Return forecast and actual views on `cutoff` for each topic viewed the day before.

    A linear regression trained on earlier days predicts each topic's next-day log views.
    """
    last_day = cutoff - timedelta(days=1)
    daily_features = materialize(_daily_topic_features(views, cutoff), "topic-days")
    examples = daily_features.withColumns(
        {"features": array_to_vector("signals"), "label": F.log1p("next_views")}
    )
    training = examples.filter(F.col("view_date") < last_day)
    test_examples = examples.filter(F.col("view_date") == last_day)
    if training.filter(F.col("next_views") > 0).isEmpty():
        predictions = test_examples.withColumn("prediction", F.log1p("views"))
    else:
        predictions = (
            LinearRegression(regParam=_RIDGE_PENALTY)
            .fit(training)
            .transform(test_examples)
        )
    return predictions.select(
        "topic",
        F.col("views").alias("last_views"),
        F.col("next_views").alias("views"),
        F.round(F.greatest(F.expm1("prediction"), F.lit(0.0)), 6).alias("forecast"),
    )


def _daily_topic_features(views: DataFrame, cutoff: date) -> DataFrame:
    """Build end-of-day features (`signals`) and the `next_views` target per topic and view date."""
    hour = F.hour("viewed_at")
    daily_counts = (
        filter_not_null(views, "viewed_at", "topic")
        .filter(F.to_date("viewed_at") <= cutoff)
        .groupBy("topic", view_date())
        .agg(
            F.count("*").alias("views"),
            F.count_if(hour >= _EVENING_HOUR).alias("evening_views"),
            F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), hour))).alias(
                "hours"
            ),
        )
    )
    topic_window = Window.partitionBy("topic").orderBy(F.unix_date("view_date"))

    def rolling_sum(name: str, start: int, end: int) -> Column:
        return F.coalesce(
            F.sum(name).over(topic_window.rangeBetween(start, end)), F.lit(0)
        )

    log_hours = F.log1p("hours")
    log_hours_last_week = F.log1p(rolling_sum("hours", -DAYS_PER_WEEK, -1))
    features = F.array(
        log_hours,
        log_hours_last_week,
        log_hours * log_hours_last_week,
        F.log1p("views"),
        F.log1p("evening_views"),
        F.log1p(rolling_sum("views", -1, -1)),
        F.log1p(rolling_sum("views", -DAYS_PER_WEEK, 0) / DAYS_PER_WEEK),
        log_hours * clock.is_weekend("view_date").cast("int"),
        log_hours * clock.is_weekend(F.date_add("view_date", 1)).cast("int"),
    )
    next_views = rolling_sum("views", 1, 1).alias("next_views")
    return daily_counts.select(
        "topic", "view_date", "views", next_views, features.alias("signals")
    )
