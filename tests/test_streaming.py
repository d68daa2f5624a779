"""Tests for streaming job output between micro-batches, and for validation errors."""

import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal
from tests.samples import at, line, make_record, view, write_file
from trendstream.files import HadoopPath
from trendstream.session import session_settings
from trendstream.sinks.folder import FolderTable
from trendstream.sinks.table import Load
from trendstream.sources.streams import stream_files
from trendstream.sources.tables import SCHEMAS
from trendstream.streaming import alerts, delivery, heavy_topics, hours, topics, visits
from trendstream.streaming.commits import CommitFolder
from trendstream.streaming.runner import STATE_DEFAULTS, StreamSettings


class StreamSource:
    """A file-based streaming source and the checkpoint of the job that reads it."""

    def __init__(self, spark, work_dir, source):
        self._spark = spark
        self._folder = work_dir
        self._source = source
        self._deliveries = 0
        self.settings = StreamSettings(self.path("checkpoint"))

    def path(self, name):
        return str(self._folder / name)

    def table(self, name, schema):
        return FolderTable(self._spark, self.path(name), schema)

    def deliver(self, rows):
        self._deliveries += 1
        staging_path = self._folder / "inbox" / "_draft"
        write_file(staging_path, self._source, rows)
        staging_path.rename(staging_path.with_name(f"{self._deliveries}.parquet"))

    def stream(self, **options):
        return stream_files(
            self._spark, self.path("inbox"), SCHEMAS[self._source], options
        )

    def run(self, rows, start_job, *args, **kwargs):
        self.deliver(rows)
        start_job(self.stream(), self.settings, *args, **kwargs).wait()


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def feed(spark, tmp_path):
    return StreamSource(spark, tmp_path, "log_records")


@pytest.fixture
def view_feed(spark, tmp_path):
    return StreamSource(spark, tmp_path, "search_views")


def make_view_records(topic_names, seconds=0):
    return [
        make_record(offset, line(topic), seconds)
        for offset, topic in enumerate(topic_names)
    ]


def test_ranking_ignores_invalid_records_and_retains_inactive_topic_totals(spark, feed):
    ranking = feed.table("ranking", topics.TOTALS_SCHEMA)
    ranking.replace(spark.sql("SELECT 'old' AS topic, 99 AS times"))
    job = (topics.start_top_topics, ranking, feed.table("set", topics.TOPIC_SET_SCHEMA))

    feed.run([make_record(0, None), make_record(1, "too\tshort")], *job, places=2)
    assert_rows_equal(ranking.read(), [("old", 99)])
    feed.run(make_view_records("aaabbcc"), *job, places=2)
    assert_rows_equal(ranking.read(), [("a", 3), ("b", 2)])
    feed.run(make_view_records("cc"), *job, places=2)
    assert_rows_equal(ranking.read(), [("c", 4), ("a", 3)])

    with pytest.raises(ValueError, match="places 2, not 3"):
        feed.run([], *job, places=3)
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)


def test_history_appends_full_snapshot_per_non_empty_batch(feed):
    history = feed.table("history", hours.HISTORY_SCHEMA)
    for rows in (
        [make_record(0, line(time="07:00"))],
        [],
        [make_record(1, line(time="8:00"))],
    ):
        feed.run(rows, hours.start_hour_history, history)
    assert_rows_equal(history.read(), [(0, "07", 1), (2, "07", 1), (2, "8", 1)])


def test_preview_shows_first_ten_lines(feed, capsys):
    table = feed.table("hours", hours.HOURS_SCHEMA)
    feed.run(make_view_records("abcdefghijkl"), hours.start_hour_views, table)
    stderr = capsys.readouterr().err
    assert [topic for topic in "abcdefghijkl" if repr(line(topic)) in stderr] == list(
        "abcdefghij"
    )


def test_job_with_trigger_interval_runs_until_stopped(spark, feed):
    totals = topics.totals_table(spark, feed.path("totals"))
    reader = topics.totals_table(spark, feed.path("totals"))
    feed.deliver([])
    job = topics.start_topic_totals(
        feed.stream(), StreamSettings(feed.path("state"), 1), totals
    )
    try:
        for expected in (1, 2):
            feed.deliver(make_view_records("a"))
            deadline = time.monotonic() + 120
            while reader.read().collect() != [("a", expected)]:
                assert time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        job.stop()
    assert not spark.streams.active


def test_offsets_do_not_advance_when_totals_write_fails(spark, feed, monkeypatch):
    def fail_merge(*_):
        raise OSError("disk full")

    totals = topics.totals_table(spark, feed.path("totals"))
    offsets = delivery.positions_table(spark, feed.path("positions"))
    start_df = spark.sql("SELECT 'web' AS feed, 0 AS msg_partition, 1 AS next_offset")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(totals, "merge", fail_merge)
        feed.run(
            make_view_records("abb"),
            delivery.start_totals_from,
            totals,
            offsets,
            start_df,
        )
    assert_rows_equal(offsets.read(), [])

    new_partition_records = [make_record(0, line("c"), partition=1)]
    feed.run(
        new_partition_records, delivery.start_totals_from, totals, offsets, start_df
    )
    assert_rows_equal(totals.read(), [("b", 2), ("c", 1)])
    assert_rows_equal(offsets.read(), [("web", 0, 3), ("web", 1, 1)])


def test_topic_count_is_published_after_each_micro_batch(spark, feed):
    for topic_names in ("ab", "bc", "ca"):
        feed.deliver(make_view_records(topic_names))
    table = topics.topic_count_table(spark, feed.path("counter"))
    topics.start_topic_count(
        feed.stream(maxFilesPerTrigger="1"), feed.settings, table
    ).wait()
    all_versions_df = spark.read.parquet(feed.path("counter/data")).orderBy("segment")
    assert [row.total_topics for row in all_versions_df.collect()] == [2, 3, 3]


def test_rejects_table_owned_by_another_checkpoint(spark, feed):
    table = topics.topic_count_table(spark, feed.path("counter"))
    feed.run(make_view_records("ab"), topics.start_topic_count, table)
    with pytest.raises(StreamingQueryException, match="belongs to another checkpoint"):
        topics.start_topic_count(
            feed.stream(), StreamSettings(feed.path("new")), table
        ).wait()
    assert_rows_equal(table.read(), [(2,)])


def test_full_replay_leaves_topic_set_unchanged(feed):
    topic_set = feed.table("set", topics.TOPIC_SET_SCHEMA)
    feed.run(make_view_records("aab"), topics.start_topic_set, topic_set)
    topics.start_topic_set(
        feed.stream(), StreamSettings(feed.path("new")), topic_set
    ).wait()
    assert_rows_equal(topic_set.read(), [("a",), ("b",)])


def test_resumed_job_does_not_duplicate_topics_added_by_another_job(spark, feed):
    topic_set = feed.table("set", topics.TOPIC_SET_SCHEMA)
    feed.run(make_view_records("a"), topics.start_topic_set, topic_set)
    topic_set.append(spark.sql("SELECT 'b' AS topic"), Load("another job"))
    for topic_names in ("c", "abd"):
        feed.run(make_view_records(topic_names), topics.start_topic_set, topic_set)
    assert_rows_equal(topic_set.read(), [(topic,) for topic in "abcd"])


def test_offsets_advance_on_invalid_records_but_not_on_empty_batches(spark, feed):
    history = feed.table("history", hours.HISTORY_SCHEMA)
    commits = CommitFolder(spark, feed.path("commits"))
    for rows in (
        [make_record(7, None)],
        [],
        [make_record(3, line()), make_record(0, "broken", partition=1)],
    ):
        feed.run(rows, hours.start_hour_history, history, commits.group("history"))
    assert_rows_equal(
        commits.read()[["msg_partition", "next_offset"]], [(0, 8), (0, 8), (1, 1)]
    )


def test_late_data_retracts_burst_alert(spark, feed):
    table = alerts.bursts_table(spark, feed.path("alerts"))
    feed.run(make_view_records("a" * 5, seconds=3600), alerts.start_burst_alerts, table)
    assert_rows_equal(table.read(), [(at(3600), "a", 5, 0)])
    feed.run(make_view_records("a" * 11), alerts.start_burst_alerts, table)
    assert_rows_equal(table.read(), [(at(0), "a", 11, 0)])


def test_late_view_merges_two_sessions(spark, view_feed, no_broadcast):
    sessions = visits.sessions_table(spark, view_feed.path("sessions"))
    view_feed.run([view(1, 0), view(2, 3600)], visits.start_user_sessions, sessions)
    assert sessions.read().count() == 2
    view_feed.run([view(3, 1800, topic="[b]")], visits.start_user_sessions, sessions)
    assert_rows_equal(
        sessions.read().drop(*visits.SESSION_SLOTS), [("u", at(0), at(3600), 3, 2)]
    )


def test_session_extends_across_midnight(spark, view_feed):
    sessions = visits.sessions_table(spark, view_feed.path("sessions"))
    for view_id, seconds in enumerate([-1800, 1700, 0, 3500]):
        view_feed.run([view(view_id, seconds)], visits.start_user_sessions, sessions)
    assert_rows_equal(
        sessions.read().drop(*visits.SESSION_SLOTS), [("u", at(-1800), at(3500), 4, 1)]
    )


def test_sessions_count_duplicate_views_and_distinct_topics(
    spark, view_feed, no_broadcast
):
    sessions = visits.sessions_table(spark, view_feed.path("sessions"))
    # Synthetic views covering duplicates, a null topic, user or timestamp, and one or more slots.
    invalid = [view(1, 0, user=None), view(2, None)]
    batches = [
        [
            *invalid,
            view(3, 0),
            view(3, 0),
            view(4, 5, topic=None),
            view(5, 0, "mute", None),
        ],
        [view(6, 0, "", ""), view(7, 1800, "", ""), view(8, 9000, "", None)],
        [],
        invalid,
        [
            view(3, 0),
            view(9, -5, topic="[b]"),
            view(10, 9000),
            view(11, 1800, "mute", None),
        ],
    ]
    for rows in batches:
        view_feed.run(rows, visits.start_user_sessions, sessions)
    assert_rows_equal(
        sessions.read().drop(*visits.SESSION_SLOTS),
        [
            ("u", at(-5), at(5), 5, 2),
            ("u", at(9000), at(9000), 1, 1),
            ("mute", at(0), at(1800), 2, 0),
            ("", at(0), at(1800), 2, 1),
            ("", at(9000), at(9000), 1, 0),
        ],
    )


def test_deduplicates_records_redelivered_days_later(spark, feed):
    totals = delivery.summed_totals_table(spark, feed.path("totals"))
    first = make_record(63, line("a"))
    later = make_record(0, line("a"), seconds=5 * 86400)
    for rows in (
        [first],
        [later],
        [first],
        [later, make_record(64, line("a"), seconds=9 * 86400)],
    ):
        feed.run(rows, delivery.start_exactly_once_totals, totals)
    assert_rows_equal(totals.read(), [("a", 3)])


def test_follow_ups_match_regardless_of_arrival_order(spark, view_feed, no_broadcast):
    matches = visits.follow_ups_table(spark, view_feed.path("matches"))
    early_views = [view(1, 599), view(2, 1199, order=2), view(3, 1200, order=2)]
    view_feed.run(early_views, visits.start_follow_up_clicks, matches)
    assert_rows_equal(matches.read(), [(1, 1, at(1199))])
    late_views = [view(4, 600), view(5, 600, order=3), early_views[1]]
    view_feed.run(late_views, visits.start_follow_up_clicks, matches)
    assert_rows_equal(matches.read(), [(1, 2, at(600)), (4, 3, at(600))])


def test_follow_ups_skip_invalid_views_and_deduplicate(spark, view_feed):
    matches = visits.follow_ups_table(spark, view_feed.path("matches"))
    # Synthetic views: duplicates, empty strings, a null user, topic or timestamp, or invalid order.
    nulls = [{"user": None}, {"topic": None}, {"seconds": None}]
    invalid = [
        view(10 * n + k, order=n, **field)
        for n in (1, 2)
        for k, field in enumerate(nulls)
    ]
    invalid += [view(30, order=None), view(31, order=0)]
    duplicates = [view(1, 0), view(2, 5, order=2)] * 2
    blank_views = [
        view(3, 0, "", ""),
        view(4, 600, "", "", order=2),
        view(5, 601, "", ""),
    ]
    for rows in (invalid, duplicates, [], blank_views, duplicates):
        view_feed.run(rows, visits.start_follow_up_clicks, matches)
    assert_rows_equal(matches.read(), [(1, 1, at(5)), (3, 1, at(600)), (5, 0, None)])


def test_heavy_hitters_stay_within_error_bounds_with_few_counters(spark, feed):
    capacity, share = 20, 0.1
    table = heavy_topics.heavy_topics_table(spark, feed.path("heavy"))
    summary = feed.table("checkpoint/summary", topics.TOTALS_SCHEMA)
    exact = Counter()
    for batch in range(3):
        names = (
            ["steady"] * 20
            + [f"flash{batch}"] * 30
            + [f"{batch}-{n % 60}" for n in range(150)]
        )
        exact.update(names)
        feed.run(
            make_view_records(names),
            heavy_topics.start_heavy_topics,
            table,
            share,
            capacity,
        )

        total = exact.total()
        heavy_hitters = {row.topic: row for row in table.read().collect()}
        assert {
            topic for topic in exact if exact[topic] >= share * total
        } <= heavy_hitters.keys()
        for topic, row in heavy_hitters.items():
            assert exact[topic] - total / capacity <= row.times <= exact[topic]
            assert exact[topic] >= (share - 1 / capacity) * total
            assert row.total_views == total
        assert summary.read().count() <= capacity + 1


@pytest.mark.parametrize("arguments", [("",), ("folder", 0), ("folder", 1, -1)])
def test_rejects_invalid_settings(arguments):
    with pytest.raises(ValueError):
        StreamSettings(*arguments)


def test_state_reporting_overhead_scales_at_most_linearly_with_input(
    spark, tmp_path, monkeypatch
):
    def partitions_for(size_mb, limit=10**7):
        monkeypatch.setattr(HadoopPath, "size", lambda _: size_mb * 2**20)
        with session_settings(spark, {"spark.sql.shuffle.partitions": str(limit)}):
            return StreamSettings.for_one_run(
                spark, "folder", str(tmp_path)
            ).state_partitions

    cores = spark.sparkContext.defaultParallelism
    small_count = partitions_for(4 * cores**2)
    large_count = partitions_for(400 * cores**2)
    # Each partition's task reports on all partitions, so overhead is quadratic in partition count.
    assert large_count**2 <= 100 * small_count**2
    assert cores < small_count < large_count
    assert [
        partitions_for(0),
        partitions_for(cores),
        partitions_for(10**6, limit=3),
    ] == [1, cores, 3]
