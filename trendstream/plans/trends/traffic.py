"""Site traffic time series, anomaly detection and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstream.functions import clock
from trendstream.operators.calendar import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    series_window,
    fill_missing_hours,
    view_date,
    view_hour,
)
from trendstream.operators.counts import count_views
from trendstream.operators.joins import as_of_join
from trendstream.operators.labels import label_changes
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.ranking import most_frequent

# Values of the traffic cube's `kind` column. The order must match the array in `_hour_masks`.
_HOUR, _USER, _TOPIC = range(3)


def hourly_traffic_series(views: DataFrame) -> DataFrame:
    """Return gap-filled hourly view counts with a 24-hour moving average and a one-week lag."""
    series = fill_missing_hours(
        count_views(filter_not_null(views, "viewed_at"), view_hour())
    )
    rolling_window = series_window("hour").rowsBetween(
        1 - HOURS_PER_DAY, Window.currentRow
    )
    return series.select(
        "hour_start",
        "views",
        F.avg("views").over(rolling_window).alias("moving_mean"),
        F.lag("views", HOURS_PER_WEEK)
        .over(series_window("hour"))
        .alias("week_ago_views"),
    )


def unusual_hours(views: DataFrame, mad_threshold: float = 5) -> DataFrame:
    """Return hours with anomalous traffic and the most viewed topic in each.

    An hour is anomalous if its view count is more than `mad_threshold` median absolute deviations
    (MAD) from the median for the same hour of day and day type (weekday or weekend).
    """
    topic_counts = count_views(
        filter_not_null(views, "viewed_at"), view_hour(), "topic"
    )
    hourly_stats = topic_counts.groupBy("hour").agg(
        F.sum("views").alias("views"),
        most_frequent("topic", "views").alias("top_topic"),
    )
    baseline_window = Window.partitionBy(
        F.hour("hour_start"), clock.is_weekend("hour_start")
    )
    deviation = F.abs(F.col("views") - F.col("usual_views"))
    return (
        fill_missing_hours(hourly_stats)
        .withColumn("usual_views", F.median("views").over(baseline_window))
        .withColumn("spread", F.median(deviation).over(baseline_window))
        .filter(deviation > mad_threshold * F.greatest("spread", F.lit(1.0)))
        .select("hour_start", "views", "usual_views", "spread", "top_topic")
    )


def traffic_cube(views: DataFrame) -> DataFrame:
    """Count views, distinct users and distinct topics by date and hour of day, with all subtotals.

    A plain `cube` with two distinct counts would shuffle twelve copies of each view. Instead, a
    single scan reduces each user and topic to a 24-bit mask of active hours, per date and across
    all dates, and distinct counts are computed by counting set bits.
    """
    kind, hour = F.col("kind"), F.col("hour_of_day")
    totals = (
        _hour_masks(filter_not_null(views, "viewed_at"))
        .withColumn("hour_of_day", F.explode(F.lit([None, *range(HOURS_PER_DAY)])))
        .filter(hour.isNull() | (F.bit_get("hours", hour) == 1))
        .groupBy("view_date", "hour_of_day")
        .agg(
            F.sum(F.when(kind == _HOUR, F.col("views"))).alias("views"),
            F.count_if(kind == _USER).alias("users"),
            F.count_if(kind == _TOPIC).alias("topics"),
        )
    )
    has_date = F.col("view_date").isNotNull()
    has_hour = hour.isNotNull()
    grain = (
        F.when(has_date & has_hour, "date_hour")
        .when(has_date, "date")
        .when(has_hour, "hour")
        .otherwise("all")
    )
    return totals.select(grain.alias("grain"), *totals.columns)


def _hour_masks(views: DataFrame) -> DataFrame:
    """Aggregate an `hours` bitmask and `views` by `kind` and `member`, per date and overall.

    Hours of day are members too, alongside users and topics. Their masks have a single bit set, so
    their view counts supply the totals for the corresponding cube cells.
    """
    hour = F.hour("viewed_at")
    members = F.posexplode(F.array(hour.cast("string"), "user_id", "topic")).alias(
        "kind", "member"
    )
    hour_bit = F.call_function("shiftleft", F.lit(1), hour).alias("bit")
    member_keys = ["kind", "member"]
    return (
        filter_not_null(views.select(view_date(), hour_bit, members), "member")
        .groupingSets(
            [[*member_keys, "view_date"], member_keys], *member_keys, "view_date"
        )
        .agg(F.bit_or("bit").alias("hours"), F.count("*").alias("views"))
    )


def category_daily_views(views: DataFrame, labels: DataFrame) -> DataFrame:
    """Count daily views and distinct users per category, using topic labels as of view time."""
    valid_views = filter_not_null(views, "viewed_at").select(
        "viewed_at", "user_id", "topic"
    )
    labelled = as_of_join(
        valid_views, label_changes(labels), "topic", "viewed_at", "category"
    )
    return labelled.groupBy(view_date(), "category").agg(
        F.sum("copies").alias("views"), F.count_distinct("user_id").alias("users")
    )
