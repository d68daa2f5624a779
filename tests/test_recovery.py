"""Test that streaming results are independent of micro-batch boundaries and crash points."""

from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_matches_sql
from trendstream import catalog
from trendstream.files import HadoopPath
from trendstream.operators.reuse import cached
from trendstream.plans.audits.broker import consumer_lag
from trendstream.session import session_settings
from trendstream.sinks.folder import FolderTable
from trendstream.sinks.table import Load
from trendstream.sources.streams import stream_files, subscribe
from trendstream.sources.tables import SCHEMAS, read_hour_table, read_table
from trendstream.streaming import (
    alerts,
    dashboard,
    delivery,
    hours,
    runner,
    topics,
    visits,
    windows,
)
from trendstream.streaming.commits import CommitFolder
from trendstream.streaming.runner import StreamSettings

DEFINITIONS = catalog.definitions()


@contextmanager
def cached_and_lost(rows):
    """Cache a batch, then simulate executor loss by dropping cached blocks and shuffle output."""
    java_context = rows.sparkSession._jsc
    with cached(rows) as batch_df:
        spark_env = java_context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in java_context.getPersistentRDDs().keySet().toArray():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        yield batch_df


class RecoveryHarness:
    """Run a job over the edge-case rows in three micro-batches, injecting failures.

    The job crashes after each write of the second batch. The third batch simulates executor loss
    before any write. If `after_crash` is given, the job also crashes in the first batch, and the
    callback runs after every crash.
    """

    def __init__(self, spark, work_dir, data_dir, monkeypatch):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._folder = work_dir
        self._monkeypatch = monkeypatch

    def path(self, name):
        return str(self._folder / name)

    def copy(self, table_name, read_fn=read_table):
        source_df = read_fn(self.spark, self.data_dir, table_name)
        table = FolderTable(self.spark, self.path(table_name), source_df.schema.toDDL())
        table.replace(source_df)
        return table

    def run(self, start_job, *args, source="log_records", order=None, after_crash=None):
        rows = samples.generate_edge_case_tables()[source]
        if order:
            rows.sort(key=order)
        batch_size = len(rows) // 3
        settings = StreamSettings(self.path("checkpoint"), preview_lines=0)

        def write_batch(name, batch_rows):
            samples.write_file(
                self._folder / "inbox" / f"{name}.parquet", source, batch_rows
            )

        def run_once():
            stream_df = stream_files(self.spark, self.path("inbox"), SCHEMAS[source])
            start_job(stream_df, settings, *args).wait()

        write_batch("first", rows[:batch_size])
        if after_crash:
            self._crash_until_done(run_once, after_crash)
        run_once()
        write_batch("second", rows[batch_size:-batch_size])
        assert (
            self._crash_until_done(run_once, after_crash) > 0
            or start_job is land_web_and_app
        )
        write_batch("third", rows[-batch_size:])
        self._monkeypatch.setattr(runner, "cached", cached_and_lost)
        run_once()

    def check(self, result_df, query_name):
        assert_matches_sql(result_df, DEFINITIONS[query_name], self.data_dir)

    def _crash_until_done(self, run_once, after_crash):
        original_publish = HadoopPath.publish_text

        def publish_and_crash(*args):
            original_publish(*args)
            raise RuntimeError("planned crash")

        with self._monkeypatch.context() as patch:
            patch.setattr(HadoopPath, "publish_text", publish_and_crash)
            for crash_count in count():
                assert crash_count < 10, "a replayed batch keeps writing"
                try:
                    run_once()
                    return crash_count
                except (StreamingQueryException, RuntimeError) as error:
                    assert "planned crash" in str(error)
                if after_crash:
                    after_crash()


@pytest.fixture
def ordeal(spark, tmp_path, odd_folder, monkeypatch):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with session_settings(spark, settings):
        yield RecoveryHarness(spark, tmp_path, odd_folder, monkeypatch)


def land_web_and_app(records, settings, landed):
    return delivery.start_landing(subscribe(records, ["web", "app"]), settings, landed)


RECORD_JOBS = {
    "running_topic_counts": (topics.start_topic_totals, topics.totals_table),
    "live_distinct_topic_count": (topics.start_topic_count, topics.topic_count_table),
    "subscribe_and_decode": (land_web_and_app, delivery.LandedLines),
    "stream_exactly_once_totals": (
        delivery.start_exactly_once_totals,
        delivery.summed_totals_table,
    ),
    "stream_sliding_top_topics": (
        windows.start_sliding_top_topics,
        windows.sliding_rankings_table,
    ),
    "stream_feed_health": (windows.start_feed_health, windows.feed_health_table),
    "stream_burst_alerts": (alerts.start_burst_alerts, alerts.bursts_table),
}
VIEW_JOBS = {
    "stream_hourly_audience": (windows.start_hourly_audience, windows.audience_table),
    "stream_follow_up_clicks": (visits.start_follow_up_clicks, visits.follow_ups_table),
}


def test_dashboard_updates_are_atomic_across_crashes(ordeal):
    board = dashboard.Dashboard(ordeal.spark, ordeal.path("dashboard"))
    snapshots = []

    def capture_snapshot():
        snapshots.append(frozenset(map(tuple, board.read().collect())))

    ordeal.run(dashboard.start_dashboard, board, after_crash=capture_snapshot)
    ordeal.check(board.read(), "live_dashboard_job")
    empty_snapshot, *batch_snapshots = dict.fromkeys(snapshots)
    assert empty_snapshot == {("total", "totalTopics", 0)}
    assert len(batch_snapshots) == 2


def test_offsets_are_committed_once_after_batch_is_written(ordeal):
    ranking = ordeal.copy("stored_top_topics")
    topic_set = ordeal.copy("known_topics")
    commits = CommitFolder(ordeal.spark, ordeal.path("commits"))
    group = commits.group("top_topics")

    def assert_committed_batches_written():
        assert all(topic_set.has(Load(*load)) for load in group.commits.loads().items())

    job = (topics.start_top_topics, ranking, topic_set, 20, group)
    ordeal.run(*job, after_crash=assert_committed_batches_written)
    ordeal.check(ranking.read(), "top_topics_job")
    ordeal.check(topic_set.read(), "topic_set_job")
    lag_df = consumer_lag(
        read_table(ordeal.spark, ordeal.data_dir, "log_records"), commits.read()
    )
    assert [row.unread for row in lag_df.collect()] == [0] * 4
    assert commits.read().dropna().count() == 3 * 4


def test_top_topics(ordeal):
    ranking = ordeal.copy("stored_top_topics")
    topic_set = ordeal.copy("known_topics")
    ordeal.run(topics.start_top_topics, ranking, topic_set)
    ordeal.check(ranking.read(), "top_topics_job")
    ordeal.check(topic_set.read(), "topic_set_job")


def test_topic_set(ordeal):
    topic_set = ordeal.copy("known_topics")
    ordeal.run(topics.start_topic_set, topic_set)
    ordeal.check(topic_set.read(), "topic_set_job")


def test_hour_views(ordeal):
    table = ordeal.copy("stored_hour_views", read_hour_table)
    ordeal.run(hours.start_hour_views, table)
    ordeal.check(table.read(), "hour_views_job")


def test_hour_history(ordeal):
    history = FolderTable(ordeal.spark, ordeal.path("history"), hours.HISTORY_SCHEMA)
    ordeal.run(hours.start_hour_history, history)
    snapshots = (
        history.read().filter(F.col("hour") == "07").orderBy("batch_id").collect()
    )
    assert [row.batch_id for row in snapshots] == [0, 1, 2]
    assert snapshots[0].times < snapshots[1].times < snapshots[2].times
    latest_df = hours.latest_snapshot(history.read())
    ordeal.check(
        latest_df.withColumn("batch_id", F.col("batch_id") - 2), "hour_history_job"
    )


@pytest.mark.parametrize(
    "order", [None, lambda view: view[2]], ids=["shuffled", "by_arrival"]
)
def test_user_sessions(ordeal, order):
    sessions = visits.sessions_table(ordeal.spark, ordeal.path("sessions"))
    ordeal.run(visits.start_user_sessions, sessions, source="search_views", order=order)
    ordeal.check(sessions.read().drop(*visits.SESSION_SLOTS), "stream_user_sessions")


def test_new_topic_alerts(ordeal):
    table = alerts.new_topics_table(ordeal.spark, ordeal.path("alerts"))
    ordeal.run(alerts.start_new_topic_alerts, table, ordeal.copy("known_topics").read())
    ordeal.check(table.read(), "stream_new_topic_alerts")


def test_milestones(ordeal):
    table = alerts.milestones_table(ordeal.spark, ordeal.path("milestones"))
    ordeal.run(alerts.start_milestones, table, order=lambda record: record[3])
    ordeal.check(table.read(), "stream_topic_milestones")


def test_resumes_from_committed_offsets(ordeal):
    spark = ordeal.spark
    records_df = read_table(spark, ordeal.data_dir, "log_records")
    commits_df = read_table(spark, ordeal.data_dir, "offset_commits")
    start_offsets_df = delivery.takeover_positions(commits_df, records_df, "top_topics")
    totals = topics.totals_table(spark, ordeal.path("totals"))
    offsets = delivery.positions_table(spark, ordeal.path("positions"))
    ordeal.run(delivery.start_totals_from, totals, offsets, start_offsets_df)
    ordeal.check(totals.read(), "resume_from_commits")
    end_offsets_df = records_df.groupBy("feed", "msg_partition").agg(
        F.max("msg_offset") + 1
    )
    assert set(end_offsets_df.collect()) <= set(offsets.read().collect())
    assert offsets.read().count() == start_offsets_df.count()
