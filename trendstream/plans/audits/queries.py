"""Entry points that run the audits on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstream.plans.audits import broker, reconcile, widths
from trendstream.session import work_folder
from trendstream.sources.tables import read_records, read_table


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, missing and resent records per broker partition."""
    return broker.delivery_audit(read_records(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of each consumer group in each partition."""
    commits = read_table(spark, data_dir, "offset_commits")
    return broker.consumer_lag(read_records(spark, data_dir), commits)


def reconcile_files_with_feed(
    spark: SparkSession, data_dir: str, feed: str = "app"
) -> DataFrame:
    """Find lines that were lost or duplicated between the server log files and the broker."""
    file_lines = read_table(spark, data_dir, "log_file_lines")
    return reconcile.reconcile_files_with_feed(
        file_lines, read_records(spark, data_dir), feed
    )


def reconcile_job_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the differences between the totals of the topic job and the two hour jobs."""
    return reconcile.reconcile_job_totals(read_records(spark, data_dir))


def check_table_widths(
    spark: SparkSession, data_dir: str, limits: widths.Limits = widths.NARROW_LIMITS
) -> DataFrame:
    """Report which columns of legacy result tables must be widened before the jobs write to them."""
    records = read_records(spark, data_dir)
    saved_totals = read_table(spark, data_dir, "topic_totals")
    return widths.check_table_widths(
        records, saved_totals, limits, work_folder(spark, "misfits")
    )
