"""Topic lifecycle metrics and growth in distinct topics over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstream.functions import clock
from trendstream.operators.calendar import (
    HOURS_PER_DAY,
    series_window,
    view_date,
    view_hour,
)
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.ranking import most_frequent
from trendstream.operators.reuse import materialize
from trendstream.operators.timelines import with_nth_event_time, with_views_before


def topic_lifecycle(views: DataFrame) -> DataFrame:
    """Return each topic's first, last and median view times, peak hour and longest daily streak.

    All metrics except the median come from hourly aggregates. These also identify the hour that
    contains the median, so only that hour's views need to be processed again.
    """
    valid_views = filter_not_null(views, "viewed_at", "topic")
    summary = materialize(_summarize_hours(valid_views), "lifecycles")
    medians = with_nth_event_time(
        valid_views, summary.select("topic", "hour", "nth"), "topic", "viewed_at"
    )
    return summary.join(medians.select("topic", "reached_at"), "topic").select(
        "topic",
        "views",
        "first_at",
        "last_at",
        "peak_hour",
        "peak_views",
        F.col("reached_at").alias("half_at"),
        "longest_run",
    )


def _summarize_hours(views: DataFrame) -> DataFrame:
    """Roll up hourly aggregates to one row per topic; its median is the `nth` view in `hour`."""
    hourly_stats = views.groupBy("topic", view_hour()).agg(
        F.count("*").alias("views"),
        F.min("viewed_at").alias("first_at"),
        F.max("viewed_at").alias("last_at"),
    )
    topic_window = Window.partitionBy("topic")
    ordered_window = topic_window.orderBy("hour")
    day = F.floor(F.col("hour") / HOURS_PER_DAY)
    streak_start = F.when(day - F.lag(day).over(ordered_window) <= 1, None).otherwise(
        day
    )
    median_rank = F.shiftright(F.sum("views").over(topic_window) + 1, 1)
    contains_median = F.col("nth").between(1, F.col("views"))
    return (
        with_views_before(hourly_stats, "topic")
        .withColumns(
            {"nth": median_rank - F.col("views_before"), "run_start": streak_start}
        )
        .withColumn("run", day - F.max("run_start").over(ordered_window) + 1)
        .groupBy("topic")
        .agg(
            F.sum("views").alias("views"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            clock.slot_start(most_frequent("hour", "views"), clock.HOUR).alias(
                "peak_hour"
            ),
            F.max("views").alias("peak_views"),
            F.max("run").cast("int").alias("longest_run"),
            *(
                F.max(F.when(contains_median, F.col(name))).alias(name)
                for name in ("hour", "nth")
            ),
        )
    )


def topic_set_growth(views: DataFrame, known_topics: DataFrame) -> DataFrame:
    """Count active, new and cumulative distinct topics per day."""
    topic_dates = (
        filter_not_null(views, "viewed_at", "topic")
        .select("topic", view_date())
        .distinct()
    )
    # Known topics get a null date, which sorts first, so they are never reported as new.
    occurrences = topic_dates.unionByName(
        known_topics.select("topic"), allowMissingColumns=True
    )
    is_first = (
        F.row_number().over(Window.partitionBy("topic").orderBy("view_date")) == 1
    )
    daily_counts = (
        occurrences.withColumn("is_first", is_first)
        .groupBy("view_date")
        .agg(
            F.count("*").alias("active_topics"),
            F.count_if("is_first").alias("new_topics"),
        )
        .withColumn(
            "total_topics", F.sum("new_topics").over(series_window("view_date"))
        )
    )
    return filter_not_null(daily_counts, "view_date")
