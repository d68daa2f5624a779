"""Streaming jobs that count views by hour of day across all dates, including late records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.functions import log_lines
from trendstream.operators.parsing import filter_not_null, with_fields
from trendstream.sinks.table import Load, Table, check_widths
from trendstream.streaming.commits import ConsumerGroup, start_running_aggregation
from trendstream.streaming.runner import Job, StreamSettings, start_preview

HOURS_SCHEMA = "hour string, times bigint"
HISTORY_SCHEMA = "batch_id bigint, hour string, times bigint"


def start_hour_views(
    records: DataFrame,
    settings: StreamSettings,
    hours: Table,
    group: ConsumerGroup | None = None,
) -> Job:
    """Upsert running view counts per validated hour into `hours`, leaving other rows unchanged.

    If `group` is given, offsets are committed after each batch is written.
    """
    check_widths(hours, hour=len(log_lines.MALFORMED_HOUR))

    def write_batch(updates_df: DataFrame, load: Load) -> None:
        hours.upsert(updates_df.select("hour", "times"), ["hour"], load)

    aggregation_job = start_running_aggregation(
        with_fields(records).withColumn(
            "hour", log_lines.extract_validated_hour(F.col("fields"))
        ),
        "hour",
        [F.sum(log_lines.weight(F.col("fields"))).alias("times")],
        write_batch,
        settings.for_few_keys(),
        "hour-views",
        where=F.col("hour").isNotNull(),
        group=group,
    )
    return aggregation_job + start_preview(records, settings)


def start_hour_history(
    records: DataFrame,
    settings: StreamSettings,
    history: Table,
    group: ConsumerGroup | None = None,
) -> Job:
    """Append running view counts for every raw hour to `history` after each non-empty batch.

    Replaying a batch does not duplicate its snapshot. If `group` is given, offsets are
    committed after each batch is written.
    """
    check_widths(history)

    def write_batch(snapshot_df: DataFrame, load: Load) -> None:
        # Complete mode emits all totals even for an empty batch. Lines without an hour are counted
        # under a null key only to detect that a batch was not empty.
        if not snapshot_df.filter("touched").isEmpty():
            output_df = filter_not_null(snapshot_df, "hour").withColumn(
                "batch_id", F.lit(load.number)
            )
            history.append(output_df.hint("rebalance"), load)

    aggregation_job = start_running_aggregation(
        with_fields(records).withColumn(
            "hour", log_lines.extract_raw_hour(F.col("fields"))
        ),
        "hour",
        [F.count("*").alias("times")],
        write_batch,
        settings,
        "hour-history",
        where=F.lit(True),
        group=group,
        mode="complete",
        owns=history,
    )
    return aggregation_job + start_preview(records, settings)


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Return the history rows with the highest `batch_id`."""
    return history.filter(F.col("batch_id") == history.agg(F.max("batch_id")).scalar())
