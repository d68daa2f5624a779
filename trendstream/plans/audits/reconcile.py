"""Reconciliation of record counts across sources and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.functions import log_lines
from trendstream.operators.parsing import filter_not_null, with_fields, with_line


def reconcile_files_with_feed(
    file_lines: DataFrame, records: DataFrame, feed: str
) -> DataFrame:
    """Return lines whose counts differ between the server log files and the broker's `feed`.

    `finding` is `lost` if the feed has fewer occurrences, `unlogged` if the files have none, and
    `resent` otherwise. Redelivered records are deduplicated before counting.
    """
    feed_records = with_line(
        filter_not_null(records, "msg_value").filter(F.col("feed") == feed)
    )
    feed_lines = feed_records.select("msg_partition", "msg_offset", "line").distinct()
    combined = file_lines.select("line", F.lit(True).alias("in_file")).unionByName(
        feed_lines.select("line", F.lit(False).alias("in_file"))
    )
    counts = combined.groupBy("line").agg(
        F.count_if("in_file").alias("file_times"),
        F.count_if(~F.col("in_file")).alias("feed_times"),
    )
    file_count = F.col("file_times")
    feed_count = F.col("feed_times")
    finding = (
        F.when(feed_count < file_count, "lost")
        .when(file_count == 0, "unlogged")
        .otherwise("resent")
    )
    return counts.filter(file_count != feed_count).withColumn("finding", finding)


def reconcile_job_totals(records: DataFrame) -> DataFrame:
    """Count lines included by each of the three jobs, and by none, per feed and arrival date."""
    fields = F.col("fields")
    has_topic = log_lines.field(fields, "topic").isNotNull()
    has_hour = log_lines.extract_raw_hour(fields).isNotNull()
    return (
        with_fields(records)
        .groupBy("feed", F.to_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(has_topic).alias("topic_views"),
            F.count_if(has_hour).alias("raw_hour_views"),
            F.count_if(has_hour & log_lines.is_complete(fields)).alias(
                "checked_hour_views"
            ),
            F.count_if(~has_topic & ~has_hour).alias("uncounted"),
        )
    )
