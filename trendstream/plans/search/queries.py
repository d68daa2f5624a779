"""Entry points that build the search reports from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstream.plans.search import clicks, demand, typos, wording
from trendstream.sources.tables import read_table, read_views


def merge_topic_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per normalized topic, merging spelling variants."""
    return wording.merge_topic_spellings(read_views(spark, data_dir))


def search_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views for each search term extracted from the topics."""
    return wording.search_term_counts(read_views(spark, data_dir))


def topic_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed searches for each autocomplete prefix."""
    return wording.topic_completions(read_views(spark, data_dir))


def topic_typo_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each misspelled topic to a much more popular topic at edit distance 1."""
    return typos.topic_typo_corrections(read_views(spark, data_dir))


def host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click traffic by destination host."""
    return clicks.host_traffic(read_views(spark, data_dir))


def top_urls_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked URLs for each topic."""
    return clicks.top_urls_per_topic(read_views(spark, data_dir))


def rank_click_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of clicks by search result rank."""
    return clicks.rank_click_matrix(read_views(spark, data_dir))


def topic_click_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click-based search quality metrics for each topic."""
    return clicks.topic_click_quality(read_views(spark, data_dir))


def unanswered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topics with zero-result or abandoned searches."""
    return demand.unanswered_searches(read_table(spark, data_dir, "search_impressions"))
