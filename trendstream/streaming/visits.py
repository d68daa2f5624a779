"""Streaming jobs for user activity: sessionization and follow-up clicks after a first click.

Spark's session windows and stream-stream outer joins require a watermark, which drops late rows.
These jobs must count arbitrarily late data, so they store their history in tables sorted by time,
and read and recompute only the time slots affected by each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.functions import clock
from trendstream.operators.joins import lookup
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.reuse import cached
from trendstream.operators.timelines import (
    SESSION_GAP,
    activity_spans,
    count_events_ahead,
    with_session_start,
)
from trendstream.sinks.folder import FolderTable, KeyedTable
from trendstream.sinks.table import Load
from trendstream.streaming.runner import Job, StreamSettings, start_batches
from trendstream.streaming.state import slot_overlap_filter

FOLLOW_UP_SECONDS = 10 * clock.MINUTE
SESSION_SLOTS = ("first_slot", "last_slot")

_SLOT_TOPICS_SCHEMA = "user_id string, slot bigint, topic string"
_CLICKS_SCHEMA = (
    "view_id bigint, user_id string, topic string, slot bigint, viewed_at timestamp_ntz, "
    "is_first boolean"
)
_SEARCH_KEY = ["user_id", "topic"]


def sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the user sessions table. The `SESSION_SLOTS` columns are used only for lookups."""
    schema = (
        "user_id string, started_at timestamp_ntz, ended_at timestamp_ntz, views bigint, "
        "topics bigint, first_slot bigint, last_slot bigint"
    )
    return KeyedTable(
        spark, path, schema, ["user_id", "started_at"], sorted_by="last_slot"
    )


def start_user_sessions(
    views: DataFrame, settings: StreamSettings, sessions: KeyedTable
) -> Job:
    """Sessionize views per user, extending and merging sessions as views arrive in any order."""
    spark = views.sparkSession
    topic_history = FolderTable(
        spark, settings.folder("topics"), _SLOT_TOPICS_SCHEMA, "slot"
    )

    def write_batch(activity_df: DataFrame, load: Load) -> None:
        if sessions.has(load):
            return
        slot_filter = slot_overlap_filter(
            *SESSION_SLOTS, activity_df, F.col("slot") - 1, F.col("slot") + 1, sessions
        )
        stored_df = sessions.read(
            among=activity_df.select("user_id").distinct(), where=slot_filter
        )
        with cached(_affected_spans(activity_df, stored_df)) as (spans_df, _):
            changes_df = _session_changes(
                spans_df, _span_topics(spans_df, activity_df, topic_history)
            )
            topic_history.append(activity_df, load)
            sessions.merge(
                changes_df.withColumns(
                    dict(zip(SESSION_SLOTS, _session_boundary_slots()))
                ),
                load,
            )

    return start_batches(
        filter_not_null(views, "user_id", "viewed_at").select(
            "user_id", "viewed_at", "topic"
        ),
        write_batch,
        settings,
        "user-sessions",
        reduce=lambda batch_df: activity_spans(
            batch_df, ["user_id", "topic"], "viewed_at", SESSION_GAP
        ),
        owns=sessions,
    )


def _session_boundary_slots() -> list[Column]:
    return [
        clock.slot(time_col, SESSION_GAP) for time_col in ("started_at", "ended_at")
    ]


def _affected_spans(activity_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return new spans and the stored sessions they merge with, each with its `session_start`.

    The `alone` column is true when a span is the only one in its session.
    """
    new_spans_df = activity_df.groupBy("user_id", "slot").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("views").alias("views"),
        F.count("topic").alias("topics"),
        F.lit(True).alias("is_new"),
    )
    stored_spans_df = stored_df.drop(*SESSION_SLOTS).withColumn("is_new", F.lit(False))
    spans_df = new_spans_df.drop("slot").unionByName(stored_spans_df)
    session_window = Window.partitionBy("user_id", "session_start")
    flag_cols = {
        "touched": F.bool_or("is_new").over(session_window),
        "alone": F.count("*").over(session_window) == 1,
    }
    sessionized_df = with_session_start(spans_df, ["user_id"], SESSION_GAP)
    return sessionized_df.withColumns(flag_cols).filter("touched").drop("touched")


def _span_topics(
    spans_df: DataFrame, activity_df: DataFrame, topic_history: FolderTable
) -> DataFrame:
    """Return topics per user and slot covering `spans_df`, possibly with duplicates.

    `activity_df` has the topics of new spans, so `topic_history` is read only for stored sessions.
    """
    stored_spans_df = spans_df.filter(~F.col("is_new"))
    stored_topics_df = topic_history.read().filter(
        slot_overlap_filter(
            "slot", "slot", stored_spans_df, *_session_boundary_slots(), topic_history
        )
    )
    return stored_topics_df.unionByName(activity_df.select(stored_topics_df.columns))


def _session_changes(spans_df: DataFrame, slot_topics_df: DataFrame) -> DataFrame:
    """Return upserts for the sessions in `spans_df` and deletes for superseded stored sessions."""
    # Spans in a session may share topics, so only multi-span sessions need a distinct recount.
    multi_span_df = spans_df.filter(~F.col("alone"))
    merged_df = multi_span_df.groupBy(
        "user_id", F.col("session_start").alias("started_at")
    ).agg(F.max("ended_at").alias("ended_at"), F.sum("views").alias("views"))
    # Each (user_id, slot) belongs to at most one session, so it can be the join key for topics.
    slots_df = merged_df.withColumn(
        "slot", F.explode(F.sequence(*_session_boundary_slots()))
    )
    recounted_df = (
        lookup(slot_topics_df, slots_df, ["user_id", "slot"], spread_by=["topic"])
        .groupBy(merged_df.columns)
        .agg(F.count_distinct("topic").alias("topics"), F.lit(False).alias("removed"))
    )
    is_superseded = ~F.col("is_new") & (F.col("started_at") != F.col("session_start"))
    single_or_removed_df = spans_df.withColumn("removed", is_superseded).filter(
        F.col("alone") | F.col("removed")
    )
    return recounted_df.unionByName(single_or_removed_df.select(recounted_df.columns))


def follow_ups_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of first clicks with their follow-up count and next click time."""
    schema = "view_id bigint, follow_ups bigint, next_click_at timestamp_ntz"
    return KeyedTable(spark, path, schema, ["view_id"])


def start_follow_up_clicks(
    views: DataFrame, settings: StreamSettings, matches: KeyedTable
) -> Job:
    """Count follow-up clicks for the same user and topic within ten minutes of each first click.

    A high count indicates an unsatisfactory first result. Clicks may arrive out of order.
    """
    click_history = FolderTable(
        views.sparkSession, settings.folder("clicks"), _CLICKS_SCHEMA, "slot"
    )
    clicks_df = (
        filter_not_null(views, "user_id", "topic", "viewed_at")
        .filter(F.col("click_order") >= 1)
        .select(
            "view_id",
            *_SEARCH_KEY,
            clock.slot("viewed_at", FOLLOW_UP_SECONDS).alias("slot"),
            "viewed_at",
            (F.col("click_order") == 1).alias("is_first"),
        )
    )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        with cached(_stored_neighbours(batch_df, click_history)) as (
            neighbours_df,
            neighbour_count,
        ):
            new_clicks_df = batch_df.withColumn("affected", F.lit(True))
            candidates_df = (
                new_clicks_df.unionByName(neighbours_df)
                if neighbour_count
                else new_clicks_df
            )
            matches.merge(_match_follow_ups(candidates_df), load)
        click_history.append(batch_df, load)

    return start_batches(
        clicks_df,
        write_batch,
        settings,
        "follow-up-clicks",
        reduce=lambda batch_df: batch_df.distinct(),
        owns=matches,
    )


def _stored_neighbours(batch_df: DataFrame, click_history: FolderTable) -> DataFrame:
    """Return deduplicated stored clicks within one slot of the batch's clicks, excluding those.

    A new click can affect first clicks in its own or the previous slot, so these slots are flagged
    `affected` for recomputation. Their follow-ups extend at most one slot past the new click.
    """
    slot = F.col("slot")
    slots_df = (
        batch_df.withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy(*_SEARCH_KEY, (slot + F.col("step")).alias("slot"))
        .agg((F.min("step") <= 0).alias("affected"))
    )
    stored_df = click_history.read().filter(
        slot_overlap_filter("slot", "slot", batch_df, slot - 1, slot + 1, click_history)
    )
    neighbours_df = lookup(
        stored_df, slots_df, [*_SEARCH_KEY, "slot"], spread_by=["view_id"]
    )
    return neighbours_df.distinct().join(batch_df, "view_id", "left_anti")


def _match_follow_ups(clicks_df: DataFrame) -> DataFrame:
    first_clicks_df = clicks_df.filter(F.col("is_first") & F.col("affected"))
    group_cols = [*_SEARCH_KEY, "viewed_at"]
    follow_up_counts_df = (
        clicks_df.filter(~F.col("is_first"))
        .groupBy(group_cols)
        .agg(F.count("*").alias("events"))
    )
    matched_df = count_events_ahead(
        first_clicks_df.select("view_id", *group_cols),
        follow_up_counts_df,
        _SEARCH_KEY,
        "viewed_at",
        FOLLOW_UP_SECONDS,
    )
    return matched_df.withColumnsRenamed(
        {"ahead": "follow_ups", "next_at": "next_click_at"}
    )
