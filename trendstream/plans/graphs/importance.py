"""Topic importance, measured by PageRank over users' search transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trendstream.operators.graphs import page_rank
from trendstream.operators.parsing import filter_not_null
from trendstream.plans.audience.transitions import topic_transition_events


def topic_importance(
    views: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each topic's PageRank `score` on the topic transition graph. Scores sum to 1."""
    topics = (
        filter_not_null(views, "user_id", "viewed_at", "topic")
        .select("topic")
        .distinct()
    )
    transition_counts = (
        topic_transition_events(views).groupBy("topic", "next_topic").count()
    )
    edges = transition_counts.toDF("source", "target", "weight")
    return page_rank(topics.toDF("node"), edges, iterations, damping).toDF(
        "topic", "score"
    )
