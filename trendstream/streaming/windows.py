"""Windowed aggregation jobs. None uses a watermark, because late rows must still be counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions import clock, log_lines
from trendstream.operators.counts import topic_counts
from trendstream.operators.parsing import filter_not_null, with_fields
from trendstream.operators.ranking import validate_ranking_limit, top_per_group
from trendstream.sinks.folder import FolderTable, KeyedTable
from trendstream.sinks.table import Load, Table
from trendstream.streaming.runner import Job, StreamSettings, start_batches
from trendstream.streaming.state import is_new, with_batch_time
from trendstream.streaming.topics import DEFAULT_PLACES

RANKING_WINDOW = "60 minutes"
RANKING_SLIDE = "15 minutes"
DEGRADED_PERCENT = 5


def sliding_rankings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the most viewed topics per window."""
    schema = "window_start timestamp_ntz, place int, topic string, times bigint"
    return KeyedTable(spark, path, schema, ["window_start", "place"])


def start_sliding_top_topics(
    records: DataFrame,
    settings: StreamSettings,
    rankings: KeyedTable,
    places: int = DEFAULT_PLACES,
) -> Job:
    """Rank topics over one-hour arrival-time windows that slide every 15 minutes.

    Counts never decrease, so a ranking can be updated from the stored one and the changed counts.
    """
    settings.pin(records.sparkSession, "places", validate_ranking_limit(places))
    counts_df = topic_counts(
        records, F.window("arrived_at", RANKING_WINDOW, RANKING_SLIDE)
    ).select(F.col("window.start").alias("window_start"), "topic", "times")

    def rank_topics(df: DataFrame) -> DataFrame:
        return top_per_group(df, ["window_start"], [F.desc("times"), "topic"], places)

    def write_batch(updates_df: DataFrame, load: Load) -> None:
        stored_df = rankings.read(among=updates_df.select("window_start").distinct())
        grouped_candidates = (
            rank_topics(updates_df)
            .unionByName(stored_df)
            .groupBy("window_start", "topic")
        )
        rankings.merge(
            rank_topics(grouped_candidates.agg(F.max("times").alias("times"))), load
        )

    return start_batches(
        counts_df, write_batch, settings, "sliding-top-topics", owns=rankings
    )


def audience_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of hourly view, user and topic counts."""
    schema = "hour_start timestamp_ntz, views bigint, users bigint, topics bigint"
    return KeyedTable(spark, path, schema, ["hour_start"])


def start_hourly_audience(
    views: DataFrame, settings: StreamSettings, audience: KeyedTable
) -> Job:
    """Maintain exact counts of views, distinct users and distinct topics per event-time hour.

    State has one row per hour, (hour, user) and (hour, topic), so an hour's audience is never
    collected under a single key. Each micro-batch adds its newly seen users and topics.
    """
    totals_df = (
        with_batch_time(filter_not_null(views, "viewed_at"))
        .withColumn("hour_start", clock.floor_to_slot("viewed_at", clock.HOUR))
        .groupingSets(
            [["hour_start"], ["hour_start", "user_id"], ["hour_start", "topic"]],
            "hour_start",
            "user_id",
            "topic",
        )
        .agg(F.count("*").alias("views"), is_new())
        .select(
            "hour_start",
            "views",
            (F.col("is_new") & F.col("user_id").isNotNull())
            .cast("long")
            .alias("users"),
            (F.col("is_new") & F.col("topic").isNotNull()).cast("long").alias("topics"),
        )
    )

    def write_batch(updates_df: DataFrame, load: Load) -> None:
        stored_df = audience.read(among=updates_df.select("hour_start").distinct())
        # The hour-level running total is the maximum view count among that hour's rows.
        agg_exprs = [
            F.max("views").alias("views"),
            *(F.sum(col_name).alias(col_name) for col_name in ("users", "topics")),
        ]
        audience.merge(
            updates_df.unionByName(stored_df).groupBy("hour_start").agg(*agg_exprs),
            load,
        )

    return start_batches(
        totals_df, write_batch, settings, "hourly-audience", owns=audience
    )


def feed_health_table(spark: SparkSession, path: str) -> FolderTable:
    """Return the table of hourly statuses per feed."""
    schema = "feed string, hour_start timestamp_ntz, records bigint, malformed bigint, status string"
    return FolderTable(spark, path, schema)


def start_feed_health(
    records: DataFrame, settings: StreamSettings, health: Table
) -> Job:
    """Track hourly feed status: `silent` (no records), `degraded` (by malformed lines) or `ok`."""
    hourly_df = (
        with_fields(records)
        .groupBy("feed", clock.slot("arrived_at", clock.HOUR).alias("hour"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(~log_lines.is_complete(F.col("fields"))).alias("malformed"),
        )
    )

    def write_batch(counts_df: DataFrame, load: Load) -> None:
        health.replace(_hourly_feed_statuses(counts_df), load)

    return start_batches(
        hourly_df, write_batch, settings.for_few_keys(), "feed-health", mode="complete"
    )


def _hourly_feed_statuses(counts_df: DataFrame) -> DataFrame:
    """Return each feed's status for every hour in the observed range, including empty hours."""
    min_hour, max_hour = counts_df.agg(F.min("hour"), F.max("hour")).first()
    hours = F.explode(F.sequence(F.lit(min_hour), F.lit(max_hour)))
    feed_hours_df = counts_df.select("feed").distinct().withColumn("hour", hours)
    status = (
        F.when(F.col("records") == 0, "silent")
        .when(
            F.col("malformed") * 100 > F.col("records") * DEGRADED_PERCENT, "degraded"
        )
        .otherwise("ok")
    )
    return (
        feed_hours_df.join(counts_df, ["feed", "hour"], "left")
        .fillna({"records": 0, "malformed": 0})
        .withColumns(
            {"hour_start": clock.slot_start("hour", clock.HOUR), "status": status}
        )
    )
