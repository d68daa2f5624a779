"""Audience report queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstream.operators.reuse import write_and_read
from trendstream.plans.audience import related, robots, transitions, users
from trendstream.session import work_folder
from trendstream.sources.tables import read_views


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per user."""
    return users.user_profiles(read_views(spark, data_dir))


def session_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count, session length and bounce rate per day."""
    return users.session_daily_stats(read_views(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate of each daily cohort of new users on each subsequent day."""
    return users.user_retention(read_views(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily and weekly active user counts."""
    return users.rolling_active_users(read_views(spark, data_dir))


def topic_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics on which topics users search for next after each topic."""
    return transitions.topic_transitions(read_views(spark, data_dir))


def related_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top five related topics, based on co-occurring views by the same users."""
    return related.related_topics(read_views(spark, data_dir))


def top_topics_without_robots(
    spark: SparkSession, data_dir: str, robots_path: str | None = None
) -> DataFrame:
    """Return the top 20 topics excluding robot views, and write the robot list to `robots_path`."""
    views = read_views(spark, data_dir)
    robot_users = write_and_read(
        robots.find_robots(views), robots_path or work_folder(spark, "robots")
    )
    return robots.top_topics_excluding_robots(views, robot_users)
