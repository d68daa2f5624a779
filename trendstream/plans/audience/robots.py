"""Detect robots that inflate topic view counts, and rank topics excluding their traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.functions import clock
from trendstream.operators.counts import count_views
from trendstream.operators.joins import lookup_with_counts
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.ranking import rank_topics
from trendstream.operators.reuse import materialize
from trendstream.operators.timelines import count_events_ahead


def find_robots(
    views: DataFrame, burst_threshold: int = 20, seconds: int = clock.MINUTE
) -> DataFrame:
    """Return each `user_id` with at least `burst_threshold` distinct views within `seconds`.

    A burst spans at most two slots of that length, so one of them contains at least half its views.
    Per-slot counts cheaply identify these few candidate slots, and the exact sliding window count
    runs only on them and their adjacent slots.
    """
    slotted_views = filter_not_null(views, "user_id", "viewed_at").select(
        "user_id",
        clock.slot("viewed_at", seconds).alias("slot"),
        "viewed_at",
        "view_id",
    )
    dense_slots = count_views(slotted_views, "user_id", "slot").filter(
        F.col("views") * 2 >= burst_threshold
    )
    nearby_slots = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1)).alias(
        "slot"
    )
    candidate_slots = materialize(
        dense_slots.select("user_id", nearby_slots).distinct(), "suspects"
    )
    event_counts = materialize(
        lookup_with_counts(slotted_views, candidate_slots, ["user_id", "slot"])
        .groupBy("user_id", "viewed_at")
        .agg(F.count_distinct("view_id").alias("events")),
        "suspect-moments",
    )
    window_counts = count_events_ahead(
        event_counts.drop("events"), event_counts, ["user_id"], "viewed_at", seconds
    )
    return (
        window_counts.filter(F.col("ahead") >= burst_threshold)
        .select("user_id")
        .distinct()
    )


def top_topics_excluding_robots(
    views: DataFrame, robots: DataFrame, limit: int = 20
) -> DataFrame:
    """Rank topics by non-robot views, including anonymous ones, and report their robot views."""
    topic_views = filter_not_null(views, "topic").select("user_id", "topic")
    robot_flags = robots.withColumn("is_robot", F.lit(True))
    robot_views = F.sum(F.when(F.col("is_robot"), F.col("copies")).otherwise(0))
    counts = (
        lookup_with_counts(topic_views, robot_flags, ["user_id"], "left")
        .groupBy("topic")
        .agg(
            (F.sum("copies") - robot_views).alias("times"),
            robot_views.alias("robot_views"),
        )
    )
    ranked = rank_topics(counts.filter(F.col("times") > 0), limit)
    return ranked.select("place", "topic", "times", "robot_views")
