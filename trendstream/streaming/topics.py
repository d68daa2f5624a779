"""Streaming jobs for all-time topic aggregates: ranking, topic set, distinct count and totals."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions import log_lines
from trendstream.operators.counts import topic_counts
from trendstream.operators.parsing import topic_views, with_fields
from trendstream.operators.ranking import validate_ranking_limit, top_topics
from trendstream.sinks.folder import FolderTable, KeyedTable
from trendstream.sinks.table import Load, Table, check_widths
from trendstream.streaming.commits import ConsumerGroup, start_running_aggregation
from trendstream.streaming.runner import (
    Job,
    StreamSettings,
    start_batches,
    start_preview,
)
from trendstream.streaming.state import (
    has_initial_state,
    is_new,
    with_batch_time,
    with_stored,
)

TOTALS_SCHEMA = "topic string, times bigint"
TOPIC_SET_SCHEMA = "topic string"
DEFAULT_PLACES = 20


def totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of running totals per topic."""
    return KeyedTable(spark, path, TOTALS_SCHEMA, ["topic"])


def topic_count_table(spark: SparkSession, path: str) -> FolderTable:
    """Return the single-row table holding the distinct topic count."""
    return FolderTable(spark, path, "total_topics bigint")


class _IncrementalTopicSet:
    """Adds new topics from the per-topic aggregation of query `name` to a stored topic set.

    Stored topics seed the query's state once, so a batch only appends and never reads the
    table. The state is reseeded if another job has since written to the table.
    """

    def __init__(
        self, spark: SparkSession, table: Table, settings: StreamSettings, name: str
    ):
        self._table = table
        self._folder = settings.folder(f"{name}-stored")
        stream_id = settings.stream_id(spark, name)
        other_loads = sorted(
            load for load in table.loads().items() if load[0] != stream_id
        )
        self._edition = hashlib.sha256(repr(other_loads).encode()).hexdigest()
        # An interrupted batch is replayed before the other job's topics are loaded into state.
        is_restart = stream_id is not None
        self._may_hold_them = is_restart and not has_initial_state(
            spark, self._folder, self._edition
        )

    def with_stored(self, views_df: DataFrame) -> DataFrame:
        return with_stored(views_df, self._table.read(), self._folder, self._edition)

    def is_missing(self) -> Column:
        """Return an aggregate that flags topics first seen in this batch and not already stored."""
        return (is_new() & ~F.bool_or("stored")).alias("is_missing")

    def add(self, topics_df: DataFrame, load: Load) -> None:
        if self._may_hold_them:
            self._table.add_missing(topics_df, ["topic"], load)
        else:
            self._table.append(topics_df, load)
        self._may_hold_them = False


def start_top_topics(
    records: DataFrame,
    settings: StreamSettings,
    ranking: Table,
    topic_set: Table,
    places: int = DEFAULT_PLACES,
    group: ConsumerGroup | None = None,
) -> Job:
    """Maintain the most viewed topics in `ranking` and add new topics to `topic_set`.

    Totals start at zero. Existing rows in `ranking` are kept until the first topic arrives. If
    `group` is given, offsets are committed after each batch is written.
    """
    spark = records.sparkSession
    check_widths(ranking, topic_set)
    settings.pin(spark, "places", validate_ranking_limit(places))
    ranking_state = FolderTable(spark, settings.folder("leaders"), TOTALS_SCHEMA)
    incremental_set = _IncrementalTopicSet(spark, topic_set, settings, "top-topics")

    def write_batch(updates_df: DataFrame, load: Load) -> None:
        ranking_state.replace(
            update_ranking(ranking_state.read(), updates_df, places), load
        )
        ranking.replace(ranking_state.read(), load)
        incremental_set.add(updates_df.filter("is_missing"), load)

    parsed_df = with_fields(records).withColumn(
        "topic", log_lines.field(F.col("fields"), "topic")
    )
    aggregation_job = start_running_aggregation(
        incremental_set.with_stored(parsed_df),
        "topic",
        [F.count_if(~F.col("stored")).alias("times"), incremental_set.is_missing()],
        write_batch,
        settings,
        "top-topics",
        where=F.col("topic").isNotNull() & (F.col("times") > 0),
        group=group,
    )
    return aggregation_job + start_preview(records, settings)


def update_ranking(
    ranking_df: DataFrame, updates_df: DataFrame, places: int
) -> DataFrame:
    """Compute the new ranking from the previous ranking and the batch's updated totals.

    Totals only increase, so an unranked topic with no updates cannot enter the ranking. This
    avoids sorting all topics ever seen on each batch.
    """
    candidates_df = top_topics(
        updates_df.select(ranking_df.columns), places
    ).unionByName(ranking_df)
    return top_topics(
        candidates_df.groupBy("topic").agg(F.max("times").alias("times")), places
    )


def start_topic_set(
    records: DataFrame, settings: StreamSettings, topic_set: Table
) -> Job:
    """Append topics that are not already in `topic_set`."""
    check_widths(topic_set)
    incremental_set = _IncrementalTopicSet(
        records.sparkSession, topic_set, settings, "topic-set"
    )
    views_df = with_batch_time(incremental_set.with_stored(topic_views(records)))
    new_topics_df = (
        views_df.groupBy("topic").agg(incremental_set.is_missing()).filter("is_missing")
    )
    return start_batches(new_topics_df, incremental_set.add, settings, "topic-set")


def start_topic_totals(
    records: DataFrame, settings: StreamSettings, totals: KeyedTable
) -> Job:
    """Maintain each topic's running total in `totals`, upserting only the rows a batch changed."""
    return start_batches(
        topic_counts(records), totals.merge, settings, "topic-totals", owns=totals
    )


def start_topic_count(
    records: DataFrame, settings: StreamSettings, counter: FolderTable
) -> Job:
    """Publish the exact number of distinct topics after each batch."""
    topics_df = with_batch_time(topic_views(records)).groupBy("topic").agg(is_new())

    def write_batch(updates_df: DataFrame, load: Load) -> None:
        increments_df = updates_df.select(
            F.col("is_new").cast("long").alias("total_topics")
        )
        counter.replace(topic_count(increments_df.unionByName(counter.read())), load)

    return start_batches(
        topics_df.select("is_new"), write_batch, settings, "topic-count", owns=counter
    )


def topic_count(counts_df: DataFrame) -> DataFrame:
    """Return a single row with the sum of `total_topics`, or 0 if the input is empty."""
    return counts_df.agg(
        F.coalesce(F.sum("total_topics"), F.lit(0)).alias("total_topics")
    )
