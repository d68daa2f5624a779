"""Audits of record delivery and consumer lag per broker partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstream.functions import clock
from trendstream.operators import offsets
from trendstream.operators.joins import lookup_with_counts
from trendstream.operators.offsets import PARTITION_KEY
from trendstream.operators.reuse import materialize


def delivery_audit(records: DataFrame, resend_seconds: int = clock.MINUTE) -> DataFrame:
    """Count redelivered, missing and resent records per partition in a single pass.

    A record counts as resent if its feed received the same payload up to `resend_seconds` earlier.
    Offsets are shuffled as bitmasks to avoid sorting an entire partition.
    """
    # Compare payloads by SHA-256 digest to avoid shuffling long lines.
    digest = F.unhex(F.sha2("msg_value", 256)).alias("digest")
    deliveries = records.groupBy(
        *PARTITION_KEY, offsets.block(), "arrived_at", digest
    ).agg(F.bit_or(offsets.bit()).alias("mask"), F.count("*").alias("deliveries"))
    blocks = _blocks(_with_resent_count(deliveries, resend_seconds))
    mask = F.col("mask")
    predecessor_mask = F.shiftleft(mask, 1).bitwiseOR(F.col("carry"))
    totals = blocks.groupBy(*PARTITION_KEY).agg(
        F.sum(F.bit_count(mask)).alias("records"),
        F.sum("deliveries").alias("deliveries"),
        F.min(offsets.min_block_offset(F.col("block"), mask)).alias("first_offset"),
        F.max(offsets.max_block_offset(F.col("block"), mask)).alias("last_offset"),
        F.sum(F.bit_count(mask.bitwiseAND(F.bitwise_not(predecessor_mask)))).alias(
            "runs"
        ),
        F.sum("resent").alias("resent"),
    )
    offset_span = F.col("last_offset") - F.col("first_offset") + 1
    return totals.select(
        *PARTITION_KEY,
        "records",
        (F.col("deliveries") - F.col("records")).alias("redelivered"),
        "first_offset",
        "last_offset",
        (offset_span - F.col("records")).alias("missing_offsets"),
        (F.col("runs") - 1).alias("gaps"),
        "resent",
    )


def _with_resent_count(deliveries: DataFrame, resend_seconds: int) -> DataFrame:
    """Add `resent`, the number of records in each row that duplicate a recent payload.

    Each row is replicated into the next time slot, so the window can be partitioned by slot and
    even a heavily skewed payload is processed in parallel.
    """
    replicated = (
        deliveries.withColumn("at", clock.to_micros("arrived_at"))
        .withColumn("step", F.explode(F.lit([0, 1])))
        .withColumn("slot", clock.slot("arrived_at", resend_seconds) + F.col("step"))
    )
    payload_window = Window.partitionBy("feed", "digest", "slot").orderBy("at")
    previous_arrival = F.max("at").over(
        payload_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_recent = (
        F.col("at") - previous_arrival <= resend_seconds * clock.MICROS_PER_SECOND
    )
    resent_count = F.when(
        F.col("digest").isNotNull() & is_recent, F.bit_count("mask")
    ).otherwise(0)
    return replicated.withColumn("resent", resent_count).filter(F.col("step") == 0)


def _blocks(deliveries: DataFrame) -> DataFrame:
    """Build one bitmask per offset block; `carry` is 1 if the offset just before it is present."""
    block_row = F.struct(
        "block", "mask", "deliveries", "resent", F.lit(0).alias("carry")
    )
    zero_columns = (F.lit(0).alias(name) for name in ("mask", "deliveries", "resent"))
    carry_row = F.struct(
        (F.col("block") + 1).alias("block"), *zero_columns, F.lit(1).alias("carry")
    )
    has_last_offset = F.col("mask") < 0
    block_rows = F.when(has_last_offset, F.array(block_row, carry_row)).otherwise(
        F.array(block_row)
    )
    return (
        deliveries.select(*PARTITION_KEY, F.inline(block_rows))
        .groupBy(*PARTITION_KEY, "block")
        .agg(
            *(F.bit_or(name).alias(name) for name in ("mask", "carry")),
            *(F.sum(name).alias(name) for name in ("deliveries", "resent")),
        )
        .filter(F.col("mask") != 0)
    )


def consumer_lag(
    records: DataFrame, commits: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the committed offset, end offset and lag per consumer group and partition.

    If `groups` is empty, report on every group that has committed an offset.
    """
    committed_offsets = materialize(offsets.latest_commits(commits), "positions")
    # A deployment has one consumer group per job, so their names fit in one array.
    committed_groups = committed_offsets.agg(F.collect_set("consumer_group")).scalar()
    consumer_group = F.explode(F.lit(list(groups)) if groups else committed_groups)
    partitions = _offset_stats(records, "whole", *PARTITION_KEY).withColumn(
        "consumer_group", consumer_group
    )
    arrivals = records.select(*PARTITION_KEY, "msg_offset", "arrived_at")
    pending = lookup_with_counts(arrivals, committed_offsets, PARTITION_KEY).filter(
        F.col("msg_offset") >= F.col("next_offset")
    )
    join_keys = ["consumer_group", *PARTITION_KEY]
    unread_stats = F.when(F.col("next_offset").isNull(), F.col("whole")).otherwise(
        F.col("pending")
    )
    return (
        partitions.join(committed_offsets, join_keys, "left")
        .join(_offset_stats(pending, "pending", *join_keys), join_keys, "left")
        .select(
            *join_keys,
            "next_offset",
            "whole.end_offset",
            F.coalesce(unread_stats["records"], F.lit(0)).alias("unread"),
            unread_stats["first_arrival"].alias("oldest_unread_at"),
        )
    )


def _offset_stats(records: DataFrame, struct_name: str, *group_by: str) -> DataFrame:
    """Aggregate each group's distinct offset count, first arrival and end offset into a struct."""
    blocks = records.groupBy(*group_by, offsets.block()).agg(
        F.bit_or(offsets.bit()).alias("mask"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("msg_offset").alias("last_offset"),
    )
    stats = F.struct(
        F.sum(F.bit_count("mask")).alias("records"),
        F.min("first_arrival").alias("first_arrival"),
        (F.max("last_offset") + 1).alias("end_offset"),
    )
    return blocks.groupBy(*group_by).agg(stats.alias(struct_name))
