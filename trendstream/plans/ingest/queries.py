"""The loading jobs on the tables of a data folder. Each writes below `spark.checkpoint.dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstream.operators.reuse import write_and_read
from trendstream.plans.ingest import archive, daily_tables, lines
from trendstream.session import work_folder
from trendstream.sinks.folder import FolderTable
from trendstream.sources.tables import read_records, read_views


def parse_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all retained records into the typed log table."""
    parsed = lines.parse_records(read_records(spark, data_dir))
    return write_and_read(parsed, work_folder(spark, "log-table"))


def validate_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate log lines and return accepted and quarantined counts by feed and verdict."""
    output_dir = work_folder(spark, "validation")
    accepted_table = FolderTable(spark, f"{output_dir}/accepted", lines.ACCEPTED_SCHEMA)
    quarantine_table = FolderTable(
        spark, f"{output_dir}/quarantine", lines.QUARANTINE_SCHEMA
    )
    return lines.validate_lines(
        read_records(spark, data_dir), accepted_table, quarantine_table, strict=strict
    )


def archive_new_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the retained records into a new archive, adding the date missing from the log lines."""
    output_dir = work_folder(spark, "archive")
    views_table = archive.archive_table(spark, f"{output_dir}/views")
    rejects_table = archive.rejects_table(spark, f"{output_dir}/rejects")
    archive.archive_records(read_records(spark, data_dir), views_table, rejects_table)
    return views_table.read().drop("view_date")


def compact_view_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the view archive and return kept and dropped row counts per date."""
    compacted_table = archive.compacted_table(
        spark, work_folder(spark, "compacted-views")
    )
    return archive.compact_views(read_views(spark, data_dir), compacted_table)


def restate_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate published daily topic counts with late-arriving views and return the changed ones."""
    views = read_views(spark, data_dir)
    table = daily_tables.daily_topics_table(spark, work_folder(spark, "daily-topics"))
    daily_tables.publish_daily_topics(views, table)
    daily_tables.restate_late_days(views, table)
    return daily_tables.get_corrected_counts(table.read())
