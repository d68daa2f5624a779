"""Approximate heavy-hitter topics, using state that does not grow with the number of topics.

The state is a Misra-Gries summary, merged batch by batch as in Agarwal et al., "Mergeable
Summaries" (2012). With k counters and N views, counts are underestimated by at most N / (k + 1)
and never overestimated, regardless of batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.operators.counts import topic_counts
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.ranking import rank_topics
from trendstream.sinks.folder import FolderTable
from trendstream.sinks.table import Load, Table
from trendstream.streaming.runner import Job, StreamSettings, start_batches
from trendstream.streaming.topics import TOTALS_SCHEMA


def heavy_topics_table(spark: SparkSession, path: str) -> FolderTable:
    """Return the table of heavy-hitter topics and their estimated view counts."""
    return FolderTable(spark, path, "topic string, times bigint, total_views bigint")


def start_heavy_topics(
    records: DataFrame,
    settings: StreamSettings,
    heavy: Table,
    min_share: float = 0.005,
    counters: int = 2000,
) -> Job:
    """Publish every topic with at least `min_share` of all views after each batch.

    Topics less than 1 / `counters` below that share may appear as false positives.
    """
    if not 1 / counters < min_share <= 1:
        raise ValueError(
            f"{counters} counters cannot single out a share of {min_share}"
        )
    spark = records.sparkSession
    settings.pin(spark, "counters", counters)
    summary = FolderTable(spark, settings.folder("summary"), TOTALS_SCHEMA)

    def write_batch(counts_df: DataFrame, load: Load) -> None:
        summary.replace(merge_summary(summary.read(), counts_df, counters), load)
        heavy.replace(
            _filter_heavy_hitters(summary.read(), min_share - 1 / counters), load
        )

    return start_batches(
        records.select("msg_value"),
        write_batch,
        settings,
        "heavy-topics",
        reduce=topic_counts,
    )


def merge_summary(
    summary_df: DataFrame, counts_df: DataFrame, counters: int
) -> DataFrame:
    """Merge exact counts into the summary. Its null-topic row holds the total view count."""
    combined_df = counts_df.unionByName(filter_not_null(summary_df, "topic"))
    ranked_df = rank_topics(
        combined_df.groupBy("topic").agg(F.sum("times").alias("times")), counters + 1
    )
    decrement = F.max(F.when(F.col("place") > counters, F.col("times")).otherwise(0))
    reduced_df = ranked_df.withColumn(
        "times", F.col("times") - decrement.over(Window.partitionBy())
    )
    total_df = counts_df.unionByName(summary_df.filter(F.col("topic").isNull())).agg(
        F.lit(None).cast("string").alias("topic"), F.sum("times").alias("times")
    )
    return (
        reduced_df.filter(F.col("times") > 0)
        .select("topic", "times")
        .unionByName(total_df)
    )


def _filter_heavy_hitters(summary_df: DataFrame, threshold: float) -> DataFrame:
    total_views = summary_df.filter(F.col("topic").isNull()).select("times").scalar()
    return (
        filter_not_null(summary_df, "topic")
        .withColumn("total_views", total_views)
        .filter(F.col("times") >= threshold * F.col("total_views"))
    )
