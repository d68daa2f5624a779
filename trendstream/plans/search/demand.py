"""Unmet search demand that view counts miss: zero-result and abandoned searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.operators.parsing import filter_not_null


def unanswered_searches(impressions: DataFrame) -> DataFrame:
    """Count zero-result and abandoned searches for each topic that has any.

    `unserved_users` counts users with no clicks in any of their searches for the topic. Result
    arrays are reduced to two flags before the shuffle, and counts are pre-aggregated per user to
    limit skew from hot topics.
    """
    clicks = F.col("results.clicked")
    searches = filter_not_null(
        impressions.withColumn("clicks", clicks), "topic", "clicks"
    ).select(
        "search_id",
        "topic",
        "user_id",
        (F.size("clicks") == 0).alias("empty"),
        F.array_contains("clicks", True).eqNullSafe(True).alias("clicked"),
    )
    user_counts = (
        searches.distinct()
        .groupBy("topic", "user_id")
        .agg(
            F.count("*").alias("searches"),
            F.count_if("empty").alias("empty"),
            F.count_if("clicked").alias("answered"),
        )
    )
    unanswered_count = F.sum("searches") - F.sum("answered")
    is_unserved = F.col("user_id").isNotNull() & (F.col("answered") == 0)
    topic_stats = user_counts.groupBy("topic").agg(
        F.sum("searches").alias("searches"),
        F.sum("empty").alias("found_nothing"),
        (unanswered_count - F.sum("empty")).alias("abandoned"),
        (unanswered_count / F.sum("searches")).alias("unanswered_share"),
        F.count_if(is_unserved).alias("unserved_users"),
    )
    return topic_stats.filter(F.col("unanswered_share") > 0)
