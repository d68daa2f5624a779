"""Approximate distinct counts of topics and users, using HyperLogLog (HLL) and Theta sketches.

Values are hashed before being added to a sketch because the sketches ignore empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.operators.calendar import DAYS_PER_WEEK, series_window, view_date
from trendstream.operators.counts import count_views_per_topic
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.ranking import rank_topics

# Sketches have up to 2^14 entries, for a standard error of about 0.8%.
LG_NOMINAL_ENTRIES = 14


def daily_topic_sketches(views: DataFrame) -> DataFrame:
    """Build one HLL `sketch` (at most 16 KiB) of the topics viewed on each date."""
    sketch = F.hll_sketch_agg(_hash_or_null("topic"), LG_NOMINAL_ENTRIES).alias(
        "sketch"
    )
    return filter_not_null(views, "viewed_at", "topic").groupBy(view_date()).agg(sketch)


def estimate_distinct_topics(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct topic counts from daily sketches."""
    running_window = series_window("day")
    week_window = running_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    return sketches.withColumn("day", F.unix_date("view_date")).select(
        "view_date",
        F.hll_sketch_estimate("sketch").alias("day_topics"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "week_topics"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running_window)).alias(
            "total_topics"
        ),
    )


def topic_reach(views: DataFrame) -> DataFrame:
    """Return the exact view count and approximate distinct user count for each topic.

    HLL sketches are compact and exact at low cardinality, so long-tail topics cost only a few
    bytes each. `approx_count_distinct` would shuffle full-size registers for every topic.
    """
    sketch = F.hll_sketch_agg(_hash_or_null("user_id"), LG_NOMINAL_ENTRIES)
    users = F.least(F.hll_sketch_estimate(sketch), F.count("user_id")).alias("users")
    return (
        filter_not_null(views, "topic")
        .groupBy("topic")
        .agg(F.count("*").alias("views"), users)
    )


def audience_sketches(views: DataFrame, top_n: int = 20) -> DataFrame:
    """Build a Theta `sketch` of users for each of the `top_n` topics by signed-in views."""
    signed_in_views = filter_not_null(views, "user_id", "topic")
    top_topics = rank_topics(
        count_views_per_topic(signed_in_views), top_n, count="views"
    )
    return (
        signed_in_views.join(F.broadcast(top_topics), "topic")
        .groupBy("topic", "place")
        .agg(
            F.theta_sketch_agg(_hash_or_null("user_id"), LG_NOMINAL_ENTRIES).alias(
                "sketch"
            )
        )
    )


def estimate_audience_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate user union and intersection sizes for each topic pair in `audience_sketches`."""
    ranked = sketches.select("place", F.struct("topic", "sketch").alias("higher"))
    higher_ranks = F.explode(F.sequence(F.lit(1), F.col("place") - 1)).alias("place")
    pairs = sketches.filter(F.col("place") > 1).select("topic", "sketch", higher_ranks)
    sketch_cols = [F.col("sketch"), F.col("higher.sketch")]
    union_size = F.theta_sketch_estimate(
        F.theta_union(*sketch_cols, LG_NOMINAL_ENTRIES)
    )
    return pairs.join(ranked, "place").select(
        F.least("topic", "higher.topic").alias("topic_a"),
        F.greatest("topic", "higher.topic").alias("topic_b"),
        union_size.alias("either_users"),
        F.least(
            F.theta_sketch_estimate(F.theta_intersection(*sketch_cols)), union_size
        ).alias("shared_users"),
    )


def _hash_or_null(col_name: str) -> Column:
    return F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
