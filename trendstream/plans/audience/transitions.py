"""Compute topic-to-topic transitions within user sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.operators.joins import lookup
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.reuse import materialize
from trendstream.operators.timelines import SESSION_GAP, with_previous_within


def topic_transition_events(views: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per direct transition from `topic` to `next_topic` within a user's session."""
    valid_views = filter_not_null(views, "user_id", "viewed_at", "topic")
    valid_views = valid_views.select("user_id", "viewed_at", "view_id", "topic")
    return (
        with_previous_within(valid_views, ["user_id"], "viewed_at", "view_id", gap)
        .filter(F.col("topic") != F.col("previous.topic"))
        .select("user_id", "previous.topic", F.col("topic").alias("next_topic"))
    )


def topic_transitions(views: DataFrame) -> DataFrame:
    """Return each transition's count, distinct users and share of its source topic's transitions."""
    transitions = materialize(
        topic_transition_events(views)
        .groupBy("topic", "next_topic")
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("users")),
        "transitions",
    )
    totals = transitions.groupBy("topic").agg(F.sum("moves").alias("all_moves"))
    return lookup(transitions, totals, ["topic"], spread_by=["next_topic"]).select(
        *transitions.columns, (F.col("moves") / F.col("all_moves")).alias("share")
    )
