"""Helpers for committed consumer offsets and for encoding sets of broker offsets as bitmasks.

Offsets are nearly consecutive, so one 64-bit mask represents up to 64 records. Masks are merged
with `bit_or`, which deduplicates redeliveries and supports partial aggregation before the shuffle.
Exact offset sets therefore cost a small fraction of a `distinct`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_KEY = ("feed", "msg_partition")


def block() -> Column:
    """Return the index of the 64-offset block containing `msg_offset`, aliased as `block`."""
    return F.shiftright("msg_offset", 6).alias("block")


def bit() -> Column:
    """Return the single-bit mask that represents `msg_offset` within its block."""
    bit_index = F.pmod("msg_offset", F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def max_block_offset(block_index: Column, mask: Column) -> Column:
    """Return the highest offset in a block's mask. The mask must be nonzero."""
    return block_index * 64 + F.length(F.bin(mask)) - 1


def min_block_offset(block_index: Column, mask: Column) -> Column:
    """Return the lowest offset in a block's mask. The mask must be nonzero."""
    return block_index * 64 + F.instr(F.reverse(F.bin(mask)), "1") - 1


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest `next_offset` per consumer group and partition, even after a rewind."""
    latest_offset = F.max(F.struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("consumer_group", *PARTITION_KEY).agg(
        latest_offset.alias("next_offset")
    )
