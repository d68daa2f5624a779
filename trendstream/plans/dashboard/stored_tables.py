"""Lookups, merges and repairs on the output tables of the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.functions import log_lines
from trendstream.operators.counts import topic_counts
from trendstream.operators.parsing import filter_not_null
from trendstream.sinks.table import Load, Table

MERGED_TOTALS_SCHEMA = "topic string, times bigint, change string"
REPAIRED_HOURS_SCHEMA = (
    "hour string, times bigint, raw_keys bigint, snapshot_rows bigint"
)


def lookup_hours(snapshots: DataFrame, hours: Sequence[str]) -> DataFrame:
    """Return the row count (`stored_rows`) and latest running total (`times`) for each of `hours`."""
    hours = list(hours)
    requested_hours = snapshots.sparkSession.range(1).select(
        F.explode(F.array_distinct(F.lit(hours).cast("array<string>"))).alias("hour")
    )
    hour_stats = (
        snapshots.filter(F.col("hour").isin(hours))
        .groupBy("hour")
        .agg(F.count("*").alias("stored_rows"), F.max("times").alias("times"))
    )
    return requested_hours.join(hour_stats, "hour", "left").fillna({"stored_rows": 0})


def merge_topic_totals(totals: Table, records: DataFrame, load: Load) -> None:
    """Add the views in `records` to the saved `totals`, unless `load` has already been merged.

    The `change` column records this load's effect on each row: `insert`, `update` or `keep`.
    """
    saved_totals = totals.read().select("topic", F.col("times").alias("saved"))
    new_counts = topic_counts(records).withColumnRenamed("times", "new")
    change_type = (
        F.when(F.col("saved").isNull(), "insert")
        .when(F.col("new").isNull(), "keep")
        .otherwise("update")
    )
    total_views = F.coalesce("saved", F.lit(0)) + F.coalesce("new", F.lit(0))
    merged = saved_totals.join(new_counts, "topic", "full").withColumns(
        {"times": total_views, "change": change_type}
    )
    totals.replace(merged, load)


def repair_hour_snapshots(
    snapshots: DataFrame, repaired: Table, quarantine: Table
) -> None:
    """Consolidate unversioned snapshots with malformed hours into one row per cleaned hour.

    Snapshots are running totals, so a raw key's total is its maximum value. Rows with a null
    `hour` or `times` are written to `quarantine`.
    """
    raw_totals = (
        filter_not_null(snapshots, "hour", "times")
        .groupBy("hour")
        .agg(F.max("times").alias("times"), F.count("*").alias("snapshot_rows"))
    )
    cleaned_totals = raw_totals.groupBy(
        log_lines.clean_hour(F.col("hour")).alias("hour")
    ).agg(
        F.sum("times").alias("times"),
        F.count("*").alias("raw_keys"),
        F.sum("snapshot_rows").alias("snapshot_rows"),
    )
    quarantine.replace(
        snapshots.filter(F.col("hour").isNull() | F.col("times").isNull())
    )
    repaired.replace(cleaned_totals)
