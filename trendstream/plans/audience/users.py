"""Profiles, sessions and retention of signed-in users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstream.functions import clock
from trendstream.operators.calendar import DAYS_PER_WEEK, view_date
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.ranking import most_frequent
from trendstream.operators.reuse import materialize
from trendstream.operators.timelines import SESSION_GAP, sessions


def user_profiles(views: DataFrame) -> DataFrame:
    """Return one row per user with activity metrics, favourite topic and busiest hour of day."""
    dimensions = ["topic", "view_date", "hour_of_day"]
    dimension_stats = (
        filter_not_null(views, "user_id", "viewed_at")
        .withColumns({"view_date": view_date(), "hour_of_day": F.hour("viewed_at")})
        .groupingSets(
            [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            F.count("*").alias("views"),
            F.min("viewed_at").alias("first_at"),
            F.max("viewed_at").alias("last_at"),
        )
    )
    return dimension_stats.groupBy("user_id").agg(
        F.sum(F.when(F.col("view_date").isNotNull(), F.col("views"))).alias("views"),
        F.count("topic").alias("topics"),
        F.count("view_date").cast("int").alias("active_days"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        most_frequent("topic", "views").alias("favourite_topic"),
        most_frequent("hour_of_day", "views").alias("busiest_hour"),
    )


def session_daily_stats(views: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Compute session, view and user counts, bounce rate and median session length per start date.

    The exact median is computed from a histogram of session lengths, so no task has to hold a
    whole day's sessions.
    """
    user_sessions = materialize(
        sessions(
            filter_not_null(views, "user_id", "viewed_at"),
            ["user_id"],
            "viewed_at",
            gap_seconds,
        ).select(
            "user_id",
            "views",
            F.to_date("started_at").alias("start_date"),
            clock.seconds_between("started_at", "ended_at").alias("length"),
        ),
        "sessions",
    )
    histogram = user_sessions.groupBy("start_date", "length").agg(
        F.count("*").alias("sessions"),
        F.sum("views").alias("views"),
        F.count_if(F.col("views") == 1).alias("bounces"),
    )
    day_window = Window.partitionBy("start_date")
    # Twice the cumulative session count minus the daily total; turns positive past the midpoint.
    balance = 2 * F.sum("sessions").over(day_window.orderBy("length")) - F.sum(
        "sessions"
    ).over(day_window)

    def min_length_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("length")))

    median = (
        min_length_where(F.col("balance") >= 0) + min_length_where(F.col("balance") > 0)
    ) / 2
    daily_stats = (
        histogram.withColumn("balance", balance)
        .groupBy("start_date")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("views").alias("views"),
            (F.sum("bounces") / F.sum("sessions")).alias("bounce_share"),
            median.alias("median_seconds"),
        )
    )
    user_counts = user_sessions.groupBy("start_date").agg(
        F.count_distinct("user_id").alias("users")
    )
    return daily_stats.join(user_counts, "start_date").select(
        "start_date", "sessions", "views", "users", "bounce_share", "median_seconds"
    )


def user_retention(views: DataFrame) -> DataFrame:
    """Compute daily retention for each cohort of users first seen on the same date."""
    cohort_date = F.min("view_date").over(Window.partitionBy("user_id"))
    retention_counts = (
        _active_days(views)
        .withColumn("cohort_date", cohort_date)
        .groupBy(
            "cohort_date", F.datediff("view_date", "cohort_date").alias("days_later")
        )
        .agg(F.count("*").alias("users"))
    )
    # Every user in a cohort is active on day 0, so the maximum daily count is the cohort size.
    cohort_size = F.max("users").over(Window.partitionBy("cohort_date"))
    return retention_counts.withColumns(
        {"cohort_users": cohort_size, "share": F.col("users") / cohort_size}
    )


def rolling_active_users(views: DataFrame) -> DataFrame:
    """Compute exact daily and weekly active users and their ratio (DAU/WAU).

    Each active day is expanded to the week starting on it, stopping before the user's next active
    day. A user then appears at most once per date, so WAU needs no distinct count.
    """
    next_active_date = F.lead("view_date").over(
        Window.partitionBy("user_id").orderBy("view_date")
    )
    covered_days = F.least(
        F.datediff(next_active_date, "view_date"), F.lit(DAYS_PER_WEEK)
    )
    return (
        _active_days(views)
        .withColumn("covered", covered_days)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("covered") - 1)))
        .groupBy(F.date_add("view_date", "age").alias("view_date"))
        .agg(
            F.count_if(F.col("age") == 0).alias("daily_users"),
            F.count("*").alias("weekly_users"),
        )
        .filter(F.col("daily_users") > 0)
        .withColumn("stickiness", F.col("daily_users") / F.col("weekly_users"))
    )


def _active_days(views: DataFrame) -> DataFrame:
    return (
        filter_not_null(views, "user_id", "viewed_at")
        .select("user_id", view_date())
        .distinct()
    )
