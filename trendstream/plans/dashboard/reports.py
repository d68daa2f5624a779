"""The three dashboard reports, each a single row with its JSON payload in `report`.

The chart reports collect an entire table into arrays. They are intended for the small published
tables, which have one row per rank or per hour of day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total_topics_report(topic_set: DataFrame) -> DataFrame:
    """Build the counter report, `{"totalTopics": n}`, from a table with one row per topic."""
    total = topic_set.agg(F.count("*").alias("total_topics"))
    return total.withColumn("report", _to_json(totalTopics="total_topics"))


def top_topics_report(ranking: DataFrame, report_date: date | None = None) -> DataFrame:
    """Build the bar chart of topics by descending views, dated `report_date` (default: today)."""
    date_column = F.lit(report_date) if report_date else F.current_date()
    entries = _in_order(ranking, F.bitwise_not("times"), F.col("topic"))
    return entries.select(
        date_column.cast("string").alias("report_date"),
        F.col("entries.topic").alias("topics"),
        F.col("entries.times").alias("topics_times"),
    ).withColumn(
        "report",
        _to_json(date="report_date", topics="topics", topicsTimes="topics_times"),
    )


def hour_views_report(hourly_views: DataFrame) -> DataFrame:
    """Build the line chart of views per stored hour, in order. Missing hours are not filled in."""
    entries = _in_order(hourly_views, F.col("hour"), F.col("times"))
    return entries.select(
        F.col("entries.hour").alias("hour_list"),
        F.col("entries.times").alias("topic_num_list"),
    ).withColumn(
        "report", _to_json(hourList="hour_list", topicNumList="topic_num_list")
    )


def _in_order(df: DataFrame, *sort_keys: Column) -> DataFrame:
    """Collect all rows into one `entries` array, sorted ascending by `sort_keys` with nulls last.

    Arrays projected from `entries` are always aligned by index.
    """
    order = F.struct(
        *(part for key in sort_keys for part in (key.isNull(), key))
    ).alias("order")
    return df.agg(
        F.sort_array(F.collect_list(F.struct(order, *df.columns))).alias("entries")
    )


def _to_json(**fields: str) -> Column:
    return F.to_json(
        F.struct(*(F.col(column).alias(name) for name, column in fields.items()))
    )
