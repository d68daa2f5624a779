"""Streaming jobs that alert editors to new topics, bursts and milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.functions import clock
from trendstream.operators.counts import count_views, topic_counts
from trendstream.operators.parsing import filter_not_null, topic_views
from trendstream.operators.reuse import cached
from trendstream.operators.timelines import with_nth_event_time, with_views_before
from trendstream.sinks.folder import FolderTable, KeyedTable
from trendstream.sinks.table import Load, Table
from trendstream.streaming.runner import Job, StreamSettings, start_batches
from trendstream.streaming.state import with_batch_time, with_stored

BURST_WINDOW = 10 * clock.MINUTE
BURST_MIN_VIEWS = 5
BURST_PACE_FACTOR = 3
_WINDOWS_PER_HOUR = clock.HOUR // BURST_WINDOW

# All powers of ten, starting at 10, that fit in a 64-bit total.
MILESTONES = [10**power for power in range(1, 19)]


def new_topics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alerts table for previously unseen topics."""
    schema = "topic string, first_arrived_at timestamp_ntz, feed string"
    return KeyedTable(spark, path, schema, ["topic"])


def start_new_topic_alerts(
    records: DataFrame,
    settings: StreamSettings,
    alerts: KeyedTable,
    known_topics: DataFrame,
) -> Job:
    """Maintain one alert per topic not in `known_topics`, with its first arrival time and feed.

    If an earlier record is read out of order, the alert is updated in place. `known_topics` is read
    only once, on the first run; after that, each batch accesses state only for its own topics.
    """
    views = topic_views(records).select("topic", "feed", "arrived_at")
    rows = with_stored(
        views, known_topics.select("topic"), settings.folder("known-topics")
    )
    arrival = F.struct(
        F.col("arrived_at").alias("first_arrived_at"), "feed", "batch_time"
    )
    first_arrival = F.min(arrival)
    should_alert = ~F.bool_or("stored") & (
        first_arrival["batch_time"] == F.max("batch_time")
    )
    topics = (
        with_batch_time(rows)
        .groupBy("topic")
        .agg(first_arrival.alias("first"), should_alert.alias("news"))
    )
    alert_updates = topics.filter("news").select("topic", "first.*")
    return start_batches(
        alert_updates, alerts.merge, settings, "new-topic-alerts", owns=alerts
    )


def bursts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alerts table for topics with a spike in views."""
    schema = (
        "window_start timestamp_ntz, topic string, views bigint, prior_views bigint"
    )
    return KeyedTable(spark, path, schema, ["window_start", "topic"])


def start_burst_alerts(
    records: DataFrame, settings: StreamSettings, alerts: KeyedTable
) -> Job:
    """Alert on each ten-minute window in which a topic's view rate far exceeds the prior hour's.

    Out-of-order records can raise the baseline rate; an alert that no longer holds is retracted.
    """
    views = F.col("views")
    prior_views = F.col("prior_views")
    alert_updates = (
        _windows_with_prior_views(records)
        .filter(views >= BURST_MIN_VIEWS)
        .withColumn(
            "removed", views * _WINDOWS_PER_HOUR < prior_views * BURST_PACE_FACTOR
        )
    )
    return start_batches(
        alert_updates, alerts.merge, settings, "burst-alerts", owns=alerts
    )


def _windows_with_prior_views(records: DataFrame) -> DataFrame:
    """Count each topic's `views` per window and its `prior_views` in the preceding hour.

    One state row per topic and hour holds the window counts for that hour and the previous one.
    This is enough to evaluate every window in the hour, so a batch never looks up other state.
    """
    per_hour = _WINDOWS_PER_HOUR
    arrival_hour = clock.slot("arrived_at", clock.HOUR)
    window_index = F.col("window") - (F.col("hour") - 1) * per_hour
    window_counts = (
        topic_views(records)
        .withColumn("window", clock.slot("arrived_at", BURST_WINDOW))
        .withColumn("hour", F.explode(F.array(arrival_hour, arrival_hour + 1)))
        .groupBy("topic", "hour")
        .agg(
            *(
                F.count_if(window_index == i).alias(f"views_{i}")
                for i in range(2 * per_hour)
            )
        )
    )
    windows = [
        F.struct(
            (F.col("hour") * per_hour + i).alias("window"),
            F.col(f"views_{per_hour + i}").alias("views"),
            sum(F.col(f"views_{i + offset}") for offset in range(per_hour)).alias(
                "prior_views"
            ),
        )
        for i in range(per_hour)
    ]
    return window_counts.select("topic", F.inline(F.array(*windows))).select(
        clock.slot_start("window", BURST_WINDOW).alias("window_start"),
        "topic",
        "views",
        "prior_views",
    )


def milestones_table(spark: SparkSession, path: str) -> FolderTable:
    """Return the table that records when each topic reached each milestone."""
    return FolderTable(
        spark, path, "topic string, milestone bigint, reached_at timestamp_ntz"
    )


def start_milestones(
    records: DataFrame, settings: StreamSettings, milestones: Table
) -> Job:
    """Append the timestamp at which each topic's running total reaches 10, 100, 1,000 and so on.

    Timestamps are exact if batches are ordered by arrival time; rows within a batch may be in any
    order. Totals are kept in Spark's state store, so each batch contains both its views and its
    topics' totals and does not need to read a table.
    """

    def publish(batch_df: DataFrame, load: Load) -> None:
        views = filter_not_null(batch_df, "arrived_at")
        totals = filter_not_null(batch_df, "times").drop("arrived_at")
        hourly_counts = count_views(
            views, "topic", clock.slot("arrived_at", clock.HOUR).alias("hour")
        )
        with cached(_milestones_passed(hourly_counts, totals)) as (
            reached_milestones,
            _,
        ):
            milestones.append(
                with_nth_event_time(views, reached_milestones, "topic", "arrived_at"),
                load,
            )

    totals = topic_counts(records).filter(F.col("times") >= MILESTONES[0])
    views = topic_views(records).select("topic", "arrived_at")
    views_and_totals = views.unionByName(totals, allowMissingColumns=True)
    return start_batches(
        views_and_totals, publish, settings, "milestones", owns=milestones
    )


def _milestones_passed(hourly_counts: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Return each `milestone` reached, its `hour`, and which view (`nth`) of that hour hit it."""
    batch_views = F.sum("views").over(Window.partitionBy("topic"))
    return (
        with_views_before(hourly_counts.join(new_totals, "topic"), "topic")
        .withColumn("earlier", F.col("times") - batch_views + F.col("views_before"))
        .withColumn("milestone", F.explode(F.lit(MILESTONES)))
        .withColumn("nth", F.col("milestone") - F.col("earlier"))
        .filter(F.col("nth").between(1, F.col("views")))
        .select("topic", "hour", "nth", "milestone")
    )
