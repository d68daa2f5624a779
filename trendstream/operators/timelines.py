"""Time-ordered operations per key: sessionization, lag and sliding window counts.

A window partitioned only by key would sort all rows of a hot user or topic in a single task. These
operators split each key's rows into time slots or blocks and process those in parallel. Windows
over an entire key receive at most one row per slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstream.functions import clock
from trendstream.operators.joins import lookup_with_counts
from trendstream.operators.ranking import with_global_row_number
from trendstream.operators.skew import SALT_COLUMN, Salting

# Inactivity timeout: a longer gap between two views ends the session.
SESSION_GAP = 30 * clock.MINUTE

# `with_previous` processes blocks of 2^8 rows.
_BLOCK_BITS = 8


def activity_spans(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Aggregate rows to `started_at`, `ended_at` and `views` per key and `slot` of `gap` seconds.

    Rows in one slot are less than `gap` apart, so they always belong to the same session.
    """
    return df.groupBy(*keys, clock.slot(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        F.count("*").alias("views"),
    )


def with_session_start(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add `session_start`, shared by spans that overlap or are at most `gap` seconds apart."""
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.col(
        "started_at"
    ) <= max_previous_end + clock.interval_literal(gap)
    return (
        spans.withColumn(
            "_opens", F.when(continues_session, None).otherwise(F.col("started_at"))
        )
        .withColumn("session_start", F.max("_opens").over(window))
        .drop("_opens")
    )


def sessions(df: DataFrame, keys: Sequence[str], time_col: str, gap: int) -> DataFrame:
    """Return one row per session, with the keys, `started_at`, `ended_at` and `views`."""
    spans = with_session_start(activity_spans(df, keys, time_col, gap), keys, gap)
    return spans.groupBy(*keys, F.col("session_start").alias("started_at")).agg(
        F.max("ended_at").alias("ended_at"), F.sum("views").alias("views")
    )


def with_previous_within(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreak_col: str, gap: int
) -> DataFrame:
    """Return rows within `gap` seconds of their key's preceding row, which is added as `previous`.

    Rows are deduplicated. Rows near the end of a day are replicated to the next, so one window per
    key and day is sufficient. Only days too large for a single task fall back to `with_previous`.
    """
    days = F.sequence(
        *(
            clock.slot(F.col(time_col) + clock.interval_literal(s), clock.DAY)
            for s in (0, gap)
        )
    )
    daily_df = df.withColumn("_day", F.explode(days))
    partition_cols = [*keys, "_day"]
    regular_df, hot_df = Salting(daily_df, partition_cols).separate(daily_df)
    values = F.struct(*(name for name in df.columns if name not in keys))
    window = Window.partitionBy(partition_cols).orderBy(time_col, tiebreak_col)
    lagged_df = regular_df.withColumn("previous", F.lag(values).over(window))
    if hot_df is not None:
        lagged_df = lagged_df.unionByName(
            with_previous(hot_df.distinct(), partition_cols, time_col, tiebreak_col)
        )
    return (
        lagged_df.filter(
            (F.col("_day") == clock.slot(time_col, clock.DAY))
            & (F.col("previous") != values)
        )
        .filter(
            F.col(time_col) <= F.col("previous")[time_col] + clock.interval_literal(gap)
        )
        .drop("_day")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreak_col: str
) -> DataFrame:
    """Add `previous`, the non-key columns of the key's preceding row, or null for its first row.

    Rows are numbered globally and split into fixed-size blocks, regardless of key or timestamp.
    The last row of each block is replicated to the next block.
    """
    current_block, next_row_block = (
        F.shiftright(F.col("_place") + offset, _BLOCK_BITS) for offset in (0, 1)
    )
    values = F.struct(*(name for name in df.columns if name not in keys))
    block_window = Window.partitionBy("_block", *keys).orderBy("_place")
    return (
        with_global_row_number(df, [*keys, time_col, tiebreak_col], name="_place")
        .withColumn("_block", F.explode(F.sequence(current_block, next_row_block)))
        .withColumn("previous", F.lag(values).over(block_window))
        .filter(F.col("_block") == current_block)
        .select(*df.columns, "previous")
    )


def count_events_ahead(
    starts: DataFrame,
    event_counts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    seconds: int,
) -> DataFrame:
    """For each row of `starts`, count its key's events from `time_col` to `seconds` later, inclusive.

    `event_counts` holds the number of `events` per key and timestamp. The result adds `ahead`, the
    count, and `next_at`, the time of the earliest event in the range. Slots are as long as the
    range, so a range covers the rest of its own slot and the start of the next. Event counts are
    therefore replicated to the previous slot, and one pass in descending time order replaces a
    range join: the running total down to each start, minus the events beyond its range.
    """
    slot = clock.slot(time_col, seconds)
    slot_offset = F.col("_step")
    slotted_starts = starts.withColumn("_slot", slot)
    replicated = event_counts.withColumn("_step", F.explode(F.lit([0, 1]))).withColumn(
        "_slot", slot - slot_offset
    )
    salting = Salting(slotted_starts, [*keys, "_slot"])

    partition_cols = [*keys, "_slot", SALT_COLUMN]
    range_micros = seconds * clock.MICROS_PER_SECOND
    desc_window = Window.partitionBy(partition_cols).orderBy(F.desc("_micros"))
    after_range_window = desc_window.rangeBetween(
        Window.unboundedPreceding, -range_micros - 1
    )
    totals = [
        F.coalesce(F.sum("events").over(frame), F.lit(0))
        for frame in (desc_window, after_range_window)
    ]
    next_event_time = F.min(F.when(slot_offset.isNotNull(), F.col(time_col))).over(
        desc_window
    )
    in_range = F.col("_following") <= F.col(time_col) + clock.interval_literal(seconds)
    return (
        salting.spread(slotted_starts, starts.columns)
        .unionByName(salting.copy(replicated), allowMissingColumns=True)
        # Repartition for the window first, to keep window-only columns out of the shuffle.
        .repartition(*partition_cols)
        .withColumn("_micros", clock.to_micros(time_col))
        .withColumns({"ahead": totals[0] - totals[1], "_following": next_event_time})
        .filter(slot_offset.isNull())
        .select(
            *starts.columns,
            "ahead",
            F.when(in_range, F.col("_following")).alias("next_at"),
        )
    )


def with_views_before(hourly_counts: DataFrame, key: str) -> DataFrame:
    """Add `views_before`, the cumulative `views` per `key` over all earlier `hour` slots."""
    running_total = F.sum("views").over(Window.partitionBy(key).orderBy("hour"))
    return hourly_counts.withColumn("views_before", running_total - F.col("views"))


def with_nth_event_time(
    events: DataFrame, targets: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add `reached_at` to `targets`: the timestamp of the key's `nth` event in the slot `hour`.

    Callers derive the hour from hourly counts, so only that hour's events are sorted, and only
    after being pre-aggregated by timestamp.
    """
    hourly_events = events.select(
        key, time_col, clock.slot(time_col, clock.HOUR).alias("hour")
    )
    event_counts = (
        lookup_with_counts(hourly_events, targets, [key, "hour"])
        .groupBy(*targets.columns, time_col)
        .agg(F.sum("copies").alias("_rows"))
    )
    running_total = F.sum("_rows").over(
        Window.partitionBy(key, "hour", "nth").orderBy(time_col)
    )
    contains_nth = F.col("nth").between(
        F.col("_so_far") - F.col("_rows") + 1, F.col("_so_far")
    )
    return (
        event_counts.withColumn("_so_far", running_total)
        .filter(contains_nth)
        .select(*targets.columns, F.col(time_col).alias("reached_at"))
    )
