"""Entry points that build the trend reports from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstream.plans.trends import charts, lifecycle, traffic
from trendstream.sources.tables import read_records, read_table, read_views


def top_topics_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 topics for each hour of day."""
    return charts.top_topics_per_hour(read_records(spark, data_dir))


def daily_topic_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 topics with their previous-day rank."""
    return charts.daily_topic_chart(read_views(spark, data_dir))


def trending_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top 10 topics by lift over the preceding 24 hours."""
    return charts.trending_topics(read_views(spark, data_dir))


def topic_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each day's traffic is in its top topics."""
    return charts.topic_long_tail(read_views(spark, data_dir))


def hourly_traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled hourly view counts with a moving average and a one-week lag."""
    return traffic.hourly_traffic_series(read_views(spark, data_dir))


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours with anomalous traffic and the most viewed topic in each."""
    return traffic.unusual_hours(read_views(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, users and topics by date and hour of day, with all subtotals."""
    return traffic.traffic_cube(read_views(spark, data_dir))


def category_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily views and distinct users per news category."""
    labels = read_table(spark, data_dir, "topic_labels")
    return traffic.category_daily_views(read_views(spark, data_dir), labels)


def topic_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifecycle metrics for each topic."""
    return lifecycle.topic_lifecycle(read_views(spark, data_dir))


def topic_set_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and cumulative distinct topics per day."""
    known_topics = read_table(spark, data_dir, "known_topics")
    return lifecycle.topic_set_growth(read_views(spark, data_dir), known_topics)
