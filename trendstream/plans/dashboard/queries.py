"""Entry points that run the dashboard batch jobs on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.operators import counts, ranking
from trendstream.operators.changes import classify_changes
from trendstream.operators.parsing import topic_views
from trendstream.plans.dashboard import replay, reports, stored_tables
from trendstream.session import work_folder
from trendstream.sinks.folder import FolderTable
from trendstream.sinks.table import Load
from trendstream.sources.tables import (
    read_hour_table,
    read_records,
    read_table,
    table_path,
)

REPORT_DATE = date(2024, 6, 7)
LOOKUP_HOURS = ("04", "09", "7", "default")


def top_topics(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the most viewed topics in the retained log."""
    return ranking.top_topics(counts.topic_counts(read_records(spark, data_dir)), top_n)


def distinct_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct topics in the retained log."""
    views = topic_views(read_records(spark, data_dir))
    return views.agg(F.count_distinct("topic").alias("total_topics"))


def hour_counts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per raw hour in the retained log."""
    return counts.raw_hour_counts(read_records(spark, data_dir))


def hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per cleaned hour in the retained log."""
    return counts.hour_counts(read_records(spark, data_dir))


def report_total_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the counter report from the stored topic set."""
    return reports.total_topics_report(read_table(spark, data_dir, "known_topics"))


def report_top_topics(
    spark: SparkSession, data_dir: str, report_date: date | None = REPORT_DATE
) -> DataFrame:
    """Build the bar chart report from the stored ranking."""
    return reports.top_topics_report(
        read_table(spark, data_dir, "stored_top_topics"), report_date
    )


def report_hour_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line chart report from the stored hourly table."""
    return reports.hour_views_report(
        read_hour_table(spark, data_dir, "stored_hour_views")
    )


def sort_topics_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all saved topic totals in ascending order of views, with row numbers."""
    totals = read_table(spark, data_dir, "topic_totals")
    return ranking.export_sorted(
        totals, ["times", "topic"], work_folder(spark, "sorted-topics")
    )


def lookup_hour(
    spark: SparkSession, data_dir: str, hours: Sequence[str] = LOOKUP_HOURS
) -> DataFrame:
    """Look up the stored counts for `hours` in the hourly snapshot table."""
    return stored_tables.lookup_hours(
        read_hour_table(spark, data_dir, "hour_snapshots"), hours
    )


def classify_hour_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the log's hourly totals by whether an upsert would insert or update them."""
    stored = read_hour_table(spark, data_dir, "stored_hour_views")
    return classify_changes(hour_counts(spark, data_dir), stored, ["hour"])


def merge_topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the retained log into a copy of the saved topic totals and return the result."""
    totals = FolderTable(
        spark, work_folder(spark, "totals"), stored_tables.MERGED_TOTALS_SCHEMA
    )
    totals.replace(
        read_table(spark, data_dir, "topic_totals").withColumn("change", F.lit("keep"))
    )
    load = Load(table_path(data_dir, "log_records"))
    stored_tables.merge_topic_totals(totals, read_records(spark, data_dir), load)
    return totals.read()


def repair_hour_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly snapshot table migrated to one row per cleaned hour."""
    folder = work_folder(spark, "repair")
    snapshots = read_hour_table(spark, data_dir, "hour_snapshots")
    repaired = FolderTable(
        spark, f"{folder}/hours", stored_tables.REPAIRED_HOURS_SCHEMA
    )
    quarantine = FolderTable(spark, f"{folder}/set_aside", snapshots.schema.toDDL())
    stored_tables.repair_hour_snapshots(snapshots, repaired, quarantine)
    return repaired.read()


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10 lines that arrived in each hour."""
    return replay.preview_lines(read_records(spark, data_dir))


def batch_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per topic in each 4-second batch."""
    return replay.batch_topic_counts(read_records(spark, data_dir))


def replay_hour_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the snapshots that the hour history job would have written with hourly batches."""
    return replay.replay_hour_history(read_records(spark, data_dir))


def replay_top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the all-time top 20 topics as of the end of each hour."""
    return replay.replay_top_topics(read_records(spark, data_dir))
