"""Helpers for stateful jobs that maintain exact counts without evicting keys."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.files import HadoopPath
from trendstream.sinks.folder import FolderTable, KeyedTable

# Maximum number of ranges in a history filter. Beyond this, the closest ranges are merged.
_MAX_RANGES = 48


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add a `batch_time` column that is constant within a batch and stable across replays."""
    return stream_df.withColumn("batch_time", F.current_timestamp())


def is_new() -> Column:
    """Return an aggregate expression that flags keys first seen in the current batch.

    Requires `with_batch_time` and update mode. It replaces `dropDuplicates`, which would send
    every row of a hot key to one task.
    """
    return (F.min("batch_time") == F.max("batch_time")).alias("is_new")


def with_stored(
    stream_df: DataFrame, stored_df: DataFrame, path: str, version: str = ""
) -> DataFrame:
    """Union `stored_df` into the stream's next batch, flagged as `stored`, once per `version`.

    This seeds the aggregation state and avoids a table lookup in every batch.
    `path` is inside the job's checkpoint. Some rows may be duplicated after a crash.
    """
    if not has_initial_state(stream_df.sparkSession, path, version):
        stored_df.write.mode("append").parquet(path)
        HadoopPath(stream_df.sparkSession, path).publish_text(f"_copied{version}", "")
    initial_state_df = stream_df.sparkSession.readStream.schema(
        stored_df.schema
    ).parquet(path)
    return stream_df.withColumn("stored", F.lit(False)).unionByName(
        initial_state_df.withColumn("stored", F.lit(True)), allowMissingColumns=True
    )


def has_initial_state(spark: SparkSession, path: str, version: str) -> bool:
    """Return whether `with_stored` has already staged this `version` of the initial state."""
    return (HadoopPath(spark, path) / f"_copied{version}").exists()


def slot_overlap_filter(
    first_slot_col: str,
    last_slot_col: str,
    batch_df: DataFrame,
    start: Column,
    end: Column,
    history: FolderTable | KeyedTable | None = None,
) -> Column:
    """Build a predicate for history rows whose slots overlap `start` to `end` in `batch_df`.

    The predicate is pushed down to the scan, so a late row reads only its own slots, not all later
    ones. Slots are integers because Spark does not push wall-clock timestamp filters down to
    Parquet. One row per slot in the batch is collected to the driver, regardless of data volume.
    That pass over the batch is skipped if `history` is given and has never been written to.
    """
    if history is not None and history.is_unwritten():
        return F.lit(False)
    ranges: list[list[int]] = []
    for low, high in sorted(batch_df.groupBy(start).agg(F.max(end)).collect()):
        if ranges and low <= ranges[-1][1] + 1:
            ranges[-1][1] = max(ranges[-1][1], high)
        else:
            ranges.append([low, high])
    widest_gaps = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_indices = sorted({0, *widest_gaps[: _MAX_RANGES - 1], len(ranges)})
    overlap_predicates = (
        (F.col(last_slot_col) >= ranges[i][0])
        & (F.col(first_slot_col) <= ranges[j - 1][1])
        for i, j in zip(split_indices, split_indices[1:])
    )
    return reduce(or_, overlap_predicates, F.lit(False))
