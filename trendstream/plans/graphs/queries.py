"""Entry points that run the graph jobs on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstream.plans.graphs import categories, importance, stories
from trendstream.sources.tables import read_table, read_views


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster topics into stories based on shared pages."""
    return stories.story_clusters(read_views(spark, data_dir))


def topic_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score topics by PageRank over users' search transitions."""
    return importance.topic_importance(read_views(spark, data_dir))


def spread_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate editor-assigned categories to unlabelled topics through shared pages."""
    labels = read_table(spark, data_dir, "topic_labels")
    return categories.propagate_categories(read_views(spark, data_dir), labels)
