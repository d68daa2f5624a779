"""Top-k and global ranking operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstream.operators.reuse import checkpoint, write_and_read

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def validate_ranking_limit(limit: int) -> int:
    """Return `limit`, raising `ValueError` if it is less than 1."""
    if limit < 1:
        raise ValueError(f"a ranking needs at least one place, not {limit}")
    return limit


def top_topics(totals: DataFrame, limit: int, count: str = "times") -> DataFrame:
    """Return the top `limit` rows by `count`, breaking ties by topic in ascending order."""
    validate_ranking_limit(limit)
    return totals.orderBy(F.desc(count), "topic").limit(limit)


def rank_topics(totals: DataFrame, limit: int, count: str = "times") -> DataFrame:
    """Return `top_topics` with each row's 1-based rank in `place`."""
    rank = F.row_number().over(Window.orderBy(F.desc(count), "topic"))
    return top_topics(totals, limit, count).withColumn("place", rank)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based rank in the column `name`.

    For limits up to 1,000, Spark applies the limit within each task before the shuffle, so even a
    very large group shuffles only `limit` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(name, rank).filter(
        F.col(name) <= validate_ranking_limit(limit)
    )


def most_frequent(value_col: str, count: str) -> Column:
    """Aggregate to the non-null `value_col` with the highest `count`, taking the smallest on ties."""
    candidate = F.struct(
        (-F.col(count)).alias("order"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), candidate))["value"]


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "place"
) -> DataFrame:
    """Add a 1-based global row number as the column `name`. `order_by` must not produce ties.

    Range partitions are sorted in parallel, then offset by the row counts of preceding partitions.
    The result is sorted both across and within partitions.
    """
    # Range boundaries are sampled, so checkpoint to give both passes the same partitions.
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [1, *(row_counts.get(i, 0) for i in range(max(row_counts, default=0)))]
    )
    row_number = F.lit(offsets)[partition_id] + F.col("_id") % (1 << _ROW_BITS)
    return sorted_df.select(*df.columns, row_number.alias(name))


def export_sorted(
    df: DataFrame, order_by: Sequence[Column | str], path: str
) -> DataFrame:
    """Write `df` with its row number in `place`. Files read in name order are globally sorted."""
    return write_and_read(with_global_row_number(df, order_by), path)
