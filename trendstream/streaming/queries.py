"""Entry points that run each streaming job once over all available input in a data directory.

Each call uses a new directory under `spark.checkpoint.dir` and returns the contents of the job's
output table. Existing tables that a job updates are copied there first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstream.session import work_folder
from trendstream.sinks.folder import FolderTable
from trendstream.sources.streams import parse_feeds, stream_files, subscribe
from trendstream.sources.tables import SCHEMAS, read_hour_table, read_table, table_path
from trendstream.streaming import (
    alerts,
    dashboard,
    delivery,
    heavy_topics,
    hours,
    topics,
    visits,
    windows,
)
from trendstream.streaming.runner import StreamSettings


class _RunContext:
    """The input stream, checkpoint and output paths of one run."""

    def __init__(
        self, spark: SparkSession, data_dir: str, source: str = "log_records"
    ) -> None:
        self._spark = spark
        self._folder = work_folder(spark, "stream")
        path = table_path(data_dir, source)
        self.stream = stream_files(spark, path, SCHEMAS[source])
        self.settings = StreamSettings.for_one_run(spark, self.path("checkpoint"), path)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def copy(self, name: str, df: DataFrame) -> FolderTable:
        table = FolderTable(self._spark, self.path(name), df.schema.toDDL())
        table.replace(df)
        return table


def top_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published ranking of the 20 most viewed topics."""
    run = _RunContext(spark, data_dir)
    ranking = run.copy("ranking", read_table(spark, data_dir, "stored_top_topics"))
    topic_set = run.copy("topic_set", read_table(spark, data_dir, "known_topics"))
    topics.start_top_topics(run.stream, run.settings, ranking, topic_set).wait()
    return ranking.read()


def topic_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored topic set after adding new topics from the stream."""
    run = _RunContext(spark, data_dir)
    topic_set = run.copy("topic_set", read_table(spark, data_dir, "known_topics"))
    topics.start_topic_set(run.stream, run.settings, topic_set).wait()
    return topic_set.read()


def running_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running view count for each topic."""
    run = _RunContext(spark, data_dir)
    totals = topics.totals_table(spark, run.path("totals"))
    topics.start_topic_totals(run.stream, run.settings, totals).wait()
    return totals.read()


def live_distinct_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct topics in the stream."""
    run = _RunContext(spark, data_dir)
    counter = topics.topic_count_table(spark, run.path("counter"))
    topics.start_topic_count(run.stream, run.settings, counter).wait()
    return topics.topic_count(counter.read())


def hour_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of running view counts per raw hour."""
    run = _RunContext(spark, data_dir)
    history = FolderTable(spark, run.path("history"), hours.HISTORY_SCHEMA)
    hours.start_hour_history(run.stream, run.settings, history).wait()
    return hours.latest_snapshot(history.read())


def hour_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table after upserting the stream's view counts per validated hour."""
    run = _RunContext(spark, data_dir)
    table = run.copy("hours", read_hour_table(spark, data_dir, "stored_hour_views"))
    hours.start_hour_views(run.stream, run.settings, table).wait()
    return table.read()


def live_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's three reports as rows, all from the same batch."""
    run = _RunContext(spark, data_dir)
    tables = dashboard.Dashboard(spark, run.path("dashboard"))
    dashboard.start_dashboard(run.stream, run.settings, tables).wait()
    return tables.read()


def subscribe_and_decode(
    spark: SparkSession, data_dir: str, feeds: str = "web,app"
) -> DataFrame:
    """Land the records from the given feeds as decoded text lines and return them."""
    run = _RunContext(spark, data_dir)
    records = subscribe(run.stream, parse_feeds(feeds))
    landed = delivery.LandedLines(spark, run.path("lines"))
    delivery.start_landing(records, run.settings, landed).wait()
    return landed.read()


def resume_from_commits(
    spark: SparkSession, data_dir: str, consumer_group: str = "top_topics"
) -> DataFrame:
    """Return topic totals for the records that `consumer_group` has not yet consumed."""
    run = _RunContext(spark, data_dir)
    start_offsets_df = delivery.takeover_positions(
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "log_records"),
        consumer_group,
    )
    totals = topics.totals_table(spark, run.path("totals"))
    positions = delivery.positions_table(spark, run.path("positions"))
    delivery.start_totals_from(
        run.stream, run.settings, totals, positions, start_offsets_df
    ).wait()
    return totals.read()


def stream_exactly_once_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic totals with redelivered records deduplicated."""
    run = _RunContext(spark, data_dir)
    totals = delivery.summed_totals_table(spark, run.path("totals"))
    delivery.start_exactly_once_totals(run.stream, run.settings, totals).wait()
    return totals.read()


def stream_sliding_top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 topics per one-hour window, sliding every 15 minutes."""
    run = _RunContext(spark, data_dir)
    rankings = windows.sliding_rankings_table(spark, run.path("rankings"))
    windows.start_sliding_top_topics(run.stream, run.settings, rankings).wait()
    return rankings.read()


def stream_hourly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view, user and topic counts per hour of click time, including late views."""
    run = _RunContext(spark, data_dir, "search_views")
    audience = windows.audience_table(spark, run.path("audience"))
    windows.start_hourly_audience(run.stream, run.settings, audience).wait()
    return audience.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's hourly status: silent, degraded or ok."""
    run = _RunContext(spark, data_dir)
    health = windows.feed_health_table(spark, run.path("health"))
    windows.start_feed_health(run.stream, run.settings, health).wait()
    return health.read()


def stream_new_topic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each topic missing from the stored topic set."""
    run = _RunContext(spark, data_dir)
    table = alerts.new_topics_table(spark, run.path("alerts"))
    known_topics_df = read_table(spark, data_dir, "known_topics")
    alerts.start_new_topic_alerts(
        run.stream, run.settings, table, known_topics_df
    ).wait()
    return table.read()


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute windows where a topic reached 3x its previous hour's view rate."""
    run = _RunContext(spark, data_dir)
    table = alerts.bursts_table(spark, run.path("alerts"))
    alerts.start_burst_alerts(run.stream, run.settings, table).wait()
    return table.read()


def stream_topic_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which each topic reached 10, 100, 1,000 views and so on.

    The input files are not ordered by time, so they are all processed in a single batch.
    """
    run = _RunContext(spark, data_dir)
    milestones = alerts.milestones_table(spark, run.path("milestones"))
    alerts.start_milestones(run.stream, run.settings, milestones).wait()
    return milestones.read()


def approx_heavy_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics with at least 0.5% of all views, estimated from a fixed-size summary."""
    run = _RunContext(spark, data_dir)
    heavy_hitters = heavy_topics.heavy_topics_table(spark, run.path("heavy"))
    heavy_topics.start_heavy_topics(run.stream, run.settings, heavy_hitters).wait()
    return heavy_hitters.read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions with their view and distinct topic counts."""
    run = _RunContext(spark, data_dir, "search_views")
    sessions = visits.sessions_table(spark, run.path("sessions"))
    visits.start_user_sessions(run.stream, run.settings, sessions).wait()
    return sessions.read().drop(*visits.SESSION_SLOTS)


def stream_follow_up_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each first click with its follow-up clicks within ten minutes."""
    run = _RunContext(spark, data_dir, "search_views")
    matches = visits.follow_ups_table(spark, run.path("matches"))
    visits.start_follow_up_clicks(run.stream, run.settings, matches).wait()
    return matches.read()
