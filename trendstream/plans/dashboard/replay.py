"""Per-batch output of the streaming jobs, rebuilt from retained records in a single run.

A batch is an arrival-time interval that contains at least one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstream.functions import clock, log_lines
from trendstream.operators.counts import topic_counts
from trendstream.operators.joins import lookup
from trendstream.operators.parsing import (
    POSITION_KEY,
    filter_not_null,
    with_fields,
    with_line,
)
from trendstream.operators.ranking import with_global_row_number, top_per_group
from trendstream.operators.reuse import materialize


def batch_start(batch_seconds: int) -> Column:
    """Return the start time of the batch that a record arrived in, aliased as `batch_start`."""
    return clock.floor_to_slot("arrived_at", batch_seconds).alias("batch_start")


def preview_lines(
    records: DataFrame, batch_seconds: int = clock.HOUR, num_lines: int = 10
) -> DataFrame:
    """Return the first `num_lines` lines of each batch, decoding only those lines."""
    batched = records.select(
        batch_start(batch_seconds), "arrived_at", *POSITION_KEY, "msg_value"
    )
    first_records = top_per_group(
        batched, ["batch_start"], ["arrived_at", *POSITION_KEY], num_lines
    )
    return with_line(first_records).select("batch_start", "place", "line")


def batch_topic_counts(records: DataFrame, batch_seconds: int = 4) -> DataFrame:
    """Count views per topic in each batch. These are the increments to the running totals."""
    return topic_counts(records, batch_start(batch_seconds))


def replay_hour_history(
    records: DataFrame, batch_seconds: int = clock.HOUR
) -> DataFrame:
    """Return each raw hour's view count and running total in every batch since it first appeared."""
    batches, changes = _total_changes(
        records, log_lines.extract_raw_hour(F.col("fields")), batch_seconds
    )
    is_updated = F.col("batch") == F.col("changed_in")
    return _expand_totals_to_batches(changes, batches).select(
        "batch_start",
        F.col("key").alias("hour"),
        F.when(is_updated, F.col("batch_times")).otherwise(0).alias("batch_times"),
        "times",
    )


def replay_top_topics(
    records: DataFrame, batch_seconds: int = clock.HOUR, top_n: int = 20
) -> DataFrame:
    """Rebuild the all-time top N topics as of the end of each batch.

    Totals never decrease, so a topic with no new views can rank only if it was in the top N of the
    topics updated in its last batch, and only until the entire top N of some batch exceeds it.
    Only those few candidate totals are forward-filled.
    """
    batches, changes = _total_changes(
        records, log_lines.field(F.col("fields"), "topic"), batch_seconds
    )
    order_by = [F.desc("times"), "key"]
    # This unpartitioned window holds at most `top_n` rows per batch.
    higher_totals_window = Window.orderBy(F.desc("times")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    eviction_batch = F.min(F.when(F.col("place") == top_n, F.col("changed_in"))).over(
        higher_totals_window
    )
    top_changes = (
        top_per_group(changes, ["changed_in"], order_by, top_n)
        .withColumn("valid_until", F.least("valid_until", eviction_batch - 1))
        .filter(F.col("valid_until") >= F.col("changed_in"))
    )
    candidates = _expand_totals_to_batches(top_changes, batches)
    return top_per_group(candidates, ["batch_start"], order_by, top_n).select(
        "batch_start", "place", F.col("key").alias("topic"), "times"
    )


def _total_changes(
    records: DataFrame, key: Column, batch_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered batches, and each key's running totals with their valid batch ranges."""
    counts = materialize(
        with_fields(records)
        .groupBy(batch_start(batch_seconds), key.alias("key"))
        .agg(F.count("*").alias("batch_times")),
        "batch-counts",
    )
    batch_starts = counts.select("batch_start").distinct()
    batches = materialize(
        with_global_row_number(batch_starts, ["batch_start"], name="batch"), "batches"
    )
    last_batch = F.lit(batches.count())
    key_window = Window.partitionBy("key").orderBy("batch")
    numbered_counts = lookup(
        filter_not_null(counts, "key"), batches, ["batch_start"], spread_by=["key"]
    )
    changes = numbered_counts.select(
        "key",
        "batch_times",
        F.sum("batch_times").over(key_window).alias("times"),
        F.col("batch").alias("changed_in"),
        F.coalesce(F.lead("batch").over(key_window) - 1, last_batch).alias(
            "valid_until"
        ),
    )
    return batches, changes


def _expand_totals_to_batches(changes: DataFrame, batches: DataFrame) -> DataFrame:
    """Forward-fill each total to every batch in which it is valid."""
    expanded = changes.withColumn(
        "batch", F.explode(F.sequence("changed_in", "valid_until"))
    )
    return expanded.join(batches, "batch")
