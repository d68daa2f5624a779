"""Entry points that build the approximate reports from the tables in a data directory.

Sketch tables are materialized before they are queried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstream.operators.reuse import materialize
from trendstream.plans.sketches import delays, distinct, frequencies
from trendstream.sources.tables import read_table, read_views


def approx_distinct_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct topic counts."""
    sketches = distinct.daily_topic_sketches(read_views(spark, data_dir))
    return distinct.estimate_distinct_topics(materialize(sketches, "topic-sketches"))


def approx_topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view count and approximate distinct user count for each topic."""
    return distinct.topic_reach(read_views(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared users for each pair of the top 20 topics."""
    sketches = distinct.audience_sketches(read_views(spark, data_dir))
    return distinct.estimate_audience_overlap(
        materialize(sketches, "audience-sketches")
    )


def approx_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the view count of every known topic."""
    sketch = materialize(
        frequencies.count_min_sketch(read_views(spark, data_dir)), "count-min"
    )
    return frequencies.estimate_views(
        sketch, read_table(spark, data_dir, "known_topics")
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles for each day's views."""
    return delays.arrival_delay(read_views(spark, data_dir))
