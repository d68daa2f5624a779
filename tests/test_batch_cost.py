"""Test that a small micro-batch's read cost stays roughly constant as a job's history grows."""

import threading

import pytest
from pyspark.sql import functions as F

from tests.samples import at
from trendstream.functions import clock
from trendstream.session import session_settings
from trendstream.sinks.folder import FolderTable, _VersionedFolder
from trendstream.sources.streams import stream_files
from trendstream.sources.tables import SCHEMAS
from trendstream.streaming import alerts, delivery, topics, visits
from trendstream.streaming.runner import StreamSettings
from trendstream.streaming.state import slot_overlap_filter

ROWS_PER_HOUR = 1000

# Scale pages and row groups to the test data; disable vectored I/O so file system statistics count reads.
SMALL_PARQUET_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "parquet.block.size": "65536",
    "parquet.hadoop.vectored.io.enabled": "false",
}


def generate_traffic(spark, source, hours, rows=ROWS_PER_HOUR, first_id=0):
    """Generate synthetic rows for the given `hours`, each with a unique user and topic."""
    row_id = F.col("id") + first_id
    hour = F.lit(list(hours))[(F.col("id") / rows).cast("int")]
    event_time = (
        clock.timestamp_literal(at(0)) + clock.interval_literal(clock.HOUR) * hour
    )
    id_hash = F.md5(row_id.cast("string"))
    line = F.concat_ws("\t", F.lit("07:00:01"), id_hash, id_hash).cast("binary")
    columns_by_source = {
        "log_records": [
            row_id,
            F.lit(0).cast("long"),
            F.lit("web"),
            event_time,
            line,
            line,
        ],
        "search_views": [
            row_id,
            event_time,
            event_time,
            id_hash,
            id_hash,
            F.lit(1),
            F.lit(1),
            id_hash,
        ],
    }
    column_names = [column.split()[0] for column in SCHEMAS[source].split(", ")]
    return (
        spark.range(0, len(hours) * rows, 1, 1)
        .select(columns_by_source[source])
        .toDF(*column_names)
    )


def run(rows, source, folder, start_job, *tables):
    rows.write.mode("append").parquet(f"{folder}/inbox")
    stream_df = stream_files(rows.sparkSession, f"{folder}/inbox", SCHEMAS[source])
    start_job(
        stream_df, StreamSettings(f"{folder}/state", preview_lines=0), *tables
    ).wait()


@pytest.fixture(autouse=True)
def small_parquet(spark):
    with session_settings(spark, SMALL_PARQUET_CONF):
        yield


@pytest.mark.parametrize(
    "job", ["top_topics", "topic_set", "new_topics", "totals", "milestones"]
)
def test_batch_does_not_scan_full_topic_table(spark, tmp_path, monkeypatch, job):
    path = f"{tmp_path}/table"
    topic_set = FolderTable(spark, path, topics.TOPIC_SET_SCHEMA)
    ranking = FolderTable(spark, f"{tmp_path}/ranking", topics.TOTALS_SCHEMA)
    known_topics_df = spark.sql("SELECT 'old' AS topic")
    job_args = {
        "top_topics": (topics.start_top_topics, ranking, topic_set),
        "topic_set": (topics.start_topic_set, topic_set),
        "new_topics": (
            alerts.start_new_topic_alerts,
            alerts.new_topics_table(spark, path),
            known_topics_df,
        ),
        "totals": (
            delivery.start_exactly_once_totals,
            delivery.summed_totals_table(spark, path),
        ),
        "milestones": (alerts.start_milestones, alerts.milestones_table(spark, path)),
    }[job]
    run(generate_traffic(spark, "log_records", [0]), "log_records", tmp_path, *job_args)

    scanned_tables = set()
    original_scan = _VersionedFolder._scan

    def track_scan(table, segments):
        # Micro-batches run on a separate thread; ignore scans from job startup.
        if threading.current_thread() is not threading.main_thread():
            scanned_tables.add(table.path.rpartition("/")[2])
        return original_scan(table, segments)

    monkeypatch.setattr(_VersionedFolder, "_scan", track_scan)
    run(
        generate_traffic(spark, "log_records", [1], first_id=500),
        "log_records",
        tmp_path,
        *job_args,
    )
    assert scanned_tables == {"top_topics": {"leaders"}, "totals": {"ledger"}}.get(
        job, set()
    )


@pytest.mark.parametrize(
    ("start", "open_table"),
    [
        (visits.start_user_sessions, visits.sessions_table),
        (visits.start_follow_up_clicks, visits.follow_ups_table),
    ],
)
def test_late_row_does_not_trigger_full_history_scan(
    spark, tmp_path, start, open_table
):
    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    def measure_batch_bytes(history_hours):
        folder = tmp_path / str(history_hours)
        job_args = (start, open_table(spark, f"{folder}/table"))
        run(
            generate_traffic(spark, "search_views", range(history_hours)),
            "search_views",
            folder,
            *job_args,
        )
        bytes_before = get_bytes_read()
        run(
            generate_traffic(spark, "search_views", [0, history_hours], rows=1),
            "search_views",
            folder,
            *job_args,
        )
        return get_bytes_read() - bytes_before

    assert measure_batch_bytes(200) < 10 * measure_batch_bytes(2)


def test_sessions_scan_only_topic_segments_from_earlier_batches(
    spark, tmp_path, monkeypatch
):
    segment_counts = []
    original_scan = _VersionedFolder._scan

    def track_scan(table, segments):
        if table.path.endswith("/topics"):
            segment_counts.append(len(segments))
        return original_scan(table, segments)

    monkeypatch.setattr(_VersionedFolder, "_scan", track_scan)
    job_args = (
        visits.start_user_sessions,
        visits.sessions_table(spark, f"{tmp_path}/table"),
    )
    for hour in (0, 1):
        run(
            generate_traffic(spark, "search_views", [hour], rows=10),
            "search_views",
            tmp_path,
            *job_args,
        )
    assert segment_counts == [0, 1]


def test_slot_filter_skips_batch_scan_when_history_is_empty(spark, tmp_path):
    history = FolderTable(spark, f"{tmp_path}/history", "slot bigint")
    slot = F.col("slot")
    slots_df = spark.range(3).toDF("slot")
    unreadable_df = slots_df.select(
        F.raise_error("the batch was read").cast("long").alias("slot")
    )
    assert slots_df.filter(
        slot_overlap_filter("slot", "slot", unreadable_df, slot, slot, history)
    ).isEmpty()
    history.append(slots_df)
    overlap_filter = slot_overlap_filter(
        "slot", "slot", slots_df.filter(slot == 1), slot, slot, history
    )
    assert history.read().filter(overlap_filter).collect() == [(1,)]


def test_slot_filter_covers_sparse_slots_and_stays_selective(spark):
    slots_df = spark.range(5000).toDF("slot")
    batch_df = spark.range(70).select((F.col("id") * F.col("id")).alias("slot"))
    matched_df = slots_df.filter(
        slot_overlap_filter("slot", "slot", batch_df, F.col("slot"), F.col("slot") + 1)
    )
    assert (
        batch_df.union(batch_df.select(F.col("slot") + 1))
        .subtract(matched_df)
        .isEmpty()
    )
    assert matched_df.count() < 700
    empty_batch_filter = slot_overlap_filter(
        "slot", "slot", batch_df.limit(0), F.col("slot"), F.col("slot")
    )
    assert slots_df.filter(empty_batch_filter).isEmpty()
