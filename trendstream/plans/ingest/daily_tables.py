"""Backfills and late-data restatements of the daily result tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.operators.calendar import view_date
from trendstream.operators.counts import count_views, hour_counts
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.reuse import cached
from trendstream.sinks.folder import DatedTable


def daily_hours_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the table of view counts per date and cleaned hour."""
    return DatedTable(
        spark, path, "log_date date, hour string, times bigint", "log_date"
    )


def backfill_hours(lines: DataFrame, daily_hours: DatedTable) -> None:
    """Count lines from `read_rolled_logs` per date and hour, overwriting only the input's dates."""
    daily_hours.replace_dates(hour_counts(lines, "log_date"))


def daily_topics_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the table of originally published and restated view counts per date and topic."""
    schema = "view_date date, topic string, published_views bigint, final_views bigint"
    return DatedTable(spark, path, schema, "view_date")


def publish_daily_topics(views: DataFrame, daily_topics: DatedTable) -> None:
    """Publish daily topic counts, excluding views that arrived after their view date."""
    counts = _daily_counts(views, ~_is_late())
    daily_topics.replace_dates(
        counts.withColumns(
            {"published_views": F.col("views"), "final_views": F.col("views")}
        )
    )


def restate_late_days(views: DataFrame, daily_topics: DatedTable) -> None:
    """Restate the published counts to include late-arriving views from the `views` archive.

    This is idempotent, because a final count is always the published count plus the late count.
    Only date partitions with late views are read and overwritten.
    """
    with cached(_daily_counts(views, _is_late())) as (late_counts, _):
        affected_dates = [
            row.view_date
            for row in late_counts.select("view_date").distinct().collect()
        ]
        published_counts = daily_topics.read().filter(
            F.col("view_date").isin(affected_dates)
        )
        combined = late_counts.unionByName(
            published_counts, allowMissingColumns=True
        ).fillna(0)
        daily_topics.replace_dates(
            combined.groupBy("view_date", "topic").agg(
                F.sum("published_views").alias("published_views"),
                F.sum(F.col("published_views") + F.col("views")).alias("final_views"),
            )
        )


def get_corrected_counts(daily_topics: DataFrame) -> DataFrame:
    """Return the rows whose count changed after publication."""
    return daily_topics.filter(F.col("final_views") != F.col("published_views"))


def _is_late() -> Column:
    return F.to_date("arrived_at") > F.to_date("viewed_at")


def _daily_counts(views: DataFrame, condition: Column) -> DataFrame:
    return count_views(
        filter_not_null(views, "viewed_at", "topic").filter(condition),
        view_date(),
        "topic",
    )
