"""Streaming jobs for landing raw lines, deduplicating redeliveries and resuming from offsets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions import clock, log_lines
from trendstream.operators import offsets
from trendstream.operators.joins import lookup
from trendstream.operators.offsets import PARTITION_KEY
from trendstream.operators.parsing import (
    POSITION_KEY,
    filter_not_null,
    topic_views,
    with_fields,
    with_line,
)
from trendstream.sinks.folder import FolderTable, KeyedTable, SummedTable
from trendstream.sinks.table import Load
from trendstream.streaming.runner import Job, StreamSettings, start_batches, start_query
from trendstream.streaming.state import slot_overlap_filter
from trendstream.streaming.topics import TOTALS_SCHEMA

_LINES_SCHEMA = "feed string, msg_partition bigint, msg_offset bigint, line string"
_LEDGER_SCHEMA = (
    "feed string, msg_partition bigint, block bigint, mask bigint, hour bigint"
)
_BLOCK_KEY = [*PARTITION_KEY, "block"]


@dataclass(frozen=True)
class LandedLines:
    """A Parquet directory of decoded lines, written by Spark's built-in file sink."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the lines from all committed batches."""
        return self.spark.read.schema(_LINES_SCHEMA).parquet(self.path)


def start_landing(
    records: DataFrame, settings: StreamSettings, landed: LandedLines
) -> Job:
    """Append each delivered record's feed, partition, offset and decoded line exactly once."""
    lines_df = with_line(records).select(*POSITION_KEY, "line")
    writer = lines_df.writeStream.format("parquet").option("path", landed.path)
    return start_query(records.sparkSession, writer, settings, "landing")


def summed_totals_table(spark: SparkSession, path: str) -> SummedTable:
    """Return a table of topic totals that is updated by adding deltas."""
    return SummedTable(spark, path, TOTALS_SCHEMA)


def start_exactly_once_totals(
    records: DataFrame, settings: StreamSettings, totals: SummedTable
) -> Job:
    """Maintain topic totals that count each record once, despite duplicate or late deliveries.

    Deduplication stores one bit per record, whereas `dropDuplicates` would keep a state row.
    """
    ledger = FolderTable(
        records.sparkSession, settings.folder("ledger"), _LEDGER_SCHEMA, "hour"
    )
    merged_mask = F.bit_or("mask").alias("mask")

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        # A redelivered record keeps its arrival time, so only that hour needs to be scanned.
        hour = F.col("hour")
        ledger_df = ledger.read().filter(
            slot_overlap_filter("hour", "hour", batch_df, hour, hour)
        )
        matched_df = ledger_df.join(batch_df, _BLOCK_KEY, "left_semi")
        seen_df = matched_df.groupBy(_BLOCK_KEY).agg(F.bit_or("mask").alias("seen"))
        unseen_mask = F.col("mask").bitwiseAND(
            F.bitwise_not(F.coalesce("seen", F.lit(0)))
        )
        new_by_topic = (
            batch_df.join(seen_df, _BLOCK_KEY, "left")
            .filter(unseen_mask != 0)
            .groupBy("topic")
        )
        totals.add(
            new_by_topic.agg(F.sum(F.bit_count(unseen_mask)).alias("times")), load
        )
        # Write the ledger last: a replay must deduplicate against the state before this batch.
        ledger.append(batch_df.groupBy(*_BLOCK_KEY, "hour").agg(merged_mask), load)

    views_df = topic_views(records).select(
        *PARTITION_KEY,
        offsets.block(),
        offsets.bit().alias("mask"),
        clock.slot("arrived_at", clock.HOUR).alias("hour"),
        "topic",
    )
    return start_batches(
        views_df,
        write_batch,
        settings,
        "exactly-once-totals",
        reduce=lambda batch_df: batch_df.groupBy(*_BLOCK_KEY, "hour", "topic").agg(
            merged_mask
        ),
        owns=totals,
    )


def positions_table(spark: SparkSession, path: str) -> FolderTable:
    """Return a table of the next offset to read in each broker partition."""
    return FolderTable(
        spark, path, "feed string, msg_partition bigint, next_offset bigint"
    )


def takeover_positions(
    commits_df: DataFrame, retained_df: DataFrame, consumer_group: str
) -> DataFrame:
    """Return the group's latest committed offset per partition, defaulting to the end offset."""
    committed_df = offsets.latest_commits(
        commits_df.filter(F.col("consumer_group") == consumer_group)
    )
    end_offsets_df = retained_df.groupBy(*PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )
    return committed_df.join(end_offsets_df, list(PARTITION_KEY), "full").select(
        *PARTITION_KEY, F.coalesce("next_offset", "end_offset").alias("next_offset")
    )


def start_totals_from(
    records: DataFrame,
    settings: StreamSettings,
    totals: KeyedTable,
    positions: FolderTable,
    start: DataFrame,
) -> Job:
    """Count topic views from the `start` offsets onward, tracking progress in `positions`.

    `start` applies only to the first run. A partition missing from it is assumed to have been
    created later, and is counted from its earliest offset.
    """
    start_offsets = positions_table(records.sparkSession, settings.folder("origin"))
    start_offsets.replace(start, Load("takeover"))
    is_unread = F.col("next_offset").isNull() | (
        F.col("msg_offset") >= F.col("next_offset")
    )
    progress_df = (
        with_fields(
            lookup(
                records,
                start_offsets.read(),
                PARTITION_KEY,
                spread_by=["msg_offset"],
                how="left",
            )
        )
        .withColumn(
            "topic", F.when(is_unread, log_lines.field(F.col("fields"), "topic"))
        )
        .groupingSets([["topic"], PARTITION_KEY], "topic", *PARTITION_KEY)
        .agg(
            F.count("*").alias("times"), (F.max("msg_offset") + 1).alias("next_offset")
        )
    )

    def write_batch(updates_df: DataFrame, load: Load) -> None:
        totals.merge(filter_not_null(updates_df, "topic"), load)
        batch_offsets_df = filter_not_null(updates_df, "feed").select(
            *PARTITION_KEY, "next_offset"
        )
        offsets_df = batch_offsets_df.unionByName(positions.read()).unionByName(
            start_offsets.read()
        )
        max_offset = F.max("next_offset").alias("next_offset")
        positions.replace(offsets_df.groupBy(*PARTITION_KEY).agg(max_offset), load)

    return start_batches(
        progress_df, write_batch, settings, "resumed-totals", owns=totals
    )
