"""Machine learning job entry points. Each reads its tables from a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trendstream.plans.learning import (
    forecasts,
    recommendations,
    relevance,
    returns,
    topic_models,
    words,
)
from trendstream.sources.tables import read_table, read_views

# Models train on data before this date, holding out the archive's last week for testing.
CUTOFF = date(2024, 5, 27)


def forecast_hour_views(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast hourly views for the week starting at `cutoff`."""
    return forecasts.forecast_hour_views(read_views(spark, data_dir), cutoff)


def forecast_topic_views(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast views on `cutoff` for each topic viewed the day before."""
    return forecasts.forecast_topic_views(read_views(spark, data_dir), cutoff)


def predict_user_return(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each recently active user's return probability for the week starting at `cutoff`."""
    return returns.predict_user_return(read_views(spark, data_dir), cutoff)


def recommend_topics(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten topics per user, excluding those they viewed before `cutoff`."""
    return recommendations.recommend_topics(read_views(spark, data_dir), cutoff)


def classify_topics(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict a news category for every topic, training on labels assigned before `cutoff`."""
    labels = read_table(spark, data_dir, "topic_labels")
    return topic_models.classify_topics(read_views(spark, data_dir), labels, cutoff)


def cluster_topics_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group topics into eight clusters by their hour-of-day view distribution."""
    return topic_models.cluster_topics_by_hour(read_views(spark, data_dir))


def learn_result_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's attractiveness for a topic, corrected for position bias."""
    return relevance.learn_result_relevance(read_views(spark, data_dir))


def segment_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each topic into words, using a vocabulary learned from the topics themselves."""
    return words.segment_topics(read_views(spark, data_dir))


def daily_word_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most viewed words per day."""
    return words.daily_word_chart(read_views(spark, data_dir))
