"""Tests for the output and idempotency of the load and maintenance jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.samples import at, create_df, line, make_record, view
from trendstream.plans.audience import queries as audience
from trendstream.plans.dashboard import stored_tables
from trendstream.plans.ingest import archive, daily_tables, lines
from trendstream.sinks.folder import FolderTable
from trendstream.sinks.table import Load
from trendstream.sources.log_files import read_rolled_logs

SATURDAY = date(2024, 3, 9)
SUNDAY = date(2024, 3, 10)


def test_validation_quarantines_raw_bytes_and_supports_strict_mode(spark, tmp_path):
    accepted = FolderTable(spark, str(tmp_path / "accepted"), lines.ACCEPTED_SCHEMA)
    quarantine = FolderTable(
        spark, str(tmp_path / "quarantine"), lines.QUARANTINE_SCHEMA
    )
    # The malformed values are synthetic.
    values = [line(time=" 07:00"), line(time="7:00"), b"\xff", line(time="0700"), None]
    records = create_df(
        spark, "log_records", [make_record(n, value) for n, value in enumerate(values)]
    )

    for offset, reason in ((3, "no_colon"), (4, "null_value")):
        failing_batch = records.filter(F.col("msg_offset").isin(0, offset))
        with pytest.raises(
            Exception, match=f"{reason} in feed web, partition 0, offset {offset}"
        ):
            lines.validate_lines(failing_batch, accepted, quarantine, strict=True)
    assert_rows_equal(accepted.read(), [])
    lines.validate_lines(
        records.filter("msg_offset < 3"), accepted, quarantine, strict=True
    )

    lines.validate_lines(records, accepted, quarantine)
    assert_rows_equal(
        accepted.read().select("hour", "line"), [("07", values[0]), ("7", values[1])]
    )
    assert_rows_equal(
        quarantine.read().select("msg_offset", "verdict", "msg_value"),
        [
            (2, "field_count", b"\xff"),
            (3, "no_colon", values[3].encode()),
            (4, "null_value", None),
        ],
    )


def test_archive_deduplicates_records_across_loads(spark, tmp_path):
    views = archive.archive_table(spark, str(tmp_path / "views"))
    rejects = archive.rejects_table(spark, str(tmp_path / "rejects"))
    rows = [
        make_record(0, line(time="00:01:00"), seconds=1700),
        make_record(1, "junk"),
        make_record(2, line(time="23:59:00"), seconds=3600),
        make_record(3, None, seconds=3600),
    ]
    for batch in (rows[:2], rows + rows[2:], rows):
        archive.archive_records(create_df(spark, "log_records", batch), views, rejects)
    assert_rows_equal(
        views.read().select("msg_offset", "viewed_at", "view_date"),
        [(0, at(1860), SUNDAY), (2, at(1740), SATURDAY)],
    )
    assert_rows_equal(
        rejects.read().select("msg_offset", "msg_value"), [(1, b"junk"), (3, None)]
    )


def test_compaction_preserves_values_and_validates_before_publishing(spark, tmp_path):
    table = archive.compacted_table(spark, str(tmp_path))
    rows = [view(1), view(2), view(3, None, None, None, delay=3600)]
    report = archive.compact_views(
        create_df(spark, "search_views", rows + rows[1:]), table
    )
    assert_rows_equal(report, [(SATURDAY, 2, 1), (SUNDAY, 1, 1)])
    rerun_report = archive.compact_views(table.read().drop("view_date"), table)
    assert_rows_equal(rerun_report, [(SATURDAY, 2, 0), (SUNDAY, 1, 0)])

    conflicting = create_df(spark, "search_views", [view(1), view(1, topic="[b]")])
    with pytest.raises(ValueError, match="2 rows for 1 views"):
        archive.compact_views(conflicting, table)
    assert_rows_equal(table.read().drop("view_date"), rows)


def test_restatement_rewrites_only_partitions_with_late_data_and_is_idempotent(
    spark, tmp_path
):
    table = daily_tables.daily_topics_table(spark, str(tmp_path))
    rows = [view(1), view(2, topic="[b]"), view(3, delay=1800), view(4, 3600)]
    views = create_df(spark, "search_views", rows)
    daily_tables.publish_daily_topics(views, table)
    sunday_files = {file for file in table.read().inputFiles() if str(SUNDAY) in file}
    for _ in range(2):
        daily_tables.restate_late_days(views, table)
        assert_rows_equal(
            table.read(),
            [(SATURDAY, "[a]", 1, 2), (SATURDAY, "[b]", 1, 1), (SUNDAY, "[a]", 1, 1)],
        )
    assert sunday_files and sunday_files <= set(table.read().inputFiles())


def test_backfill_skips_active_logs_and_overwrites_only_affected_partitions(
    spark, tmp_path
):
    files = {
        "all/one/search.log.2024-03-09": f"\ufeff{line(time='7:0')}\n\n\ufeff{line(time='7:0')}\n",
        "all/two/search.log.2024-03-09": f"{line(time='7:0')}\r\n{line(time='none')}",
        "all/two/search.log.2024-03-10": line(),
        "all/two/search.log.2024-02-30": line(),
        "all/two/search.log": line(),
        "redo/search.log.2024-03-10": line(time="08:00"),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    table = daily_tables.daily_hours_table(spark, str(tmp_path / "table"))
    saturday_rows = [(SATURDAY, "7", 3), (SATURDAY, "default", 0)]
    for folder, sunday_row in (("all", (SUNDAY, "07", 1)), ("redo", (SUNDAY, "08", 1))):
        daily_tables.backfill_hours(
            read_rolled_logs(spark, str(tmp_path / folder)), table
        )
        assert_rows_equal(table.read(), [*saturday_rows, sunday_row])


def test_merging_same_load_is_idempotent(spark, tmp_path):
    totals = FolderTable(spark, str(tmp_path), stored_tables.MERGED_TOTALS_SCHEMA)
    for name, topics in (
        ("first", "ab"),
        ("second", "bc"),
        ("second", "bc"),
        ("first", "ab"),
    ):
        records = create_df(
            spark,
            "log_records",
            [make_record(n, line(t)) for n, t in enumerate(topics)],
        )
        stored_tables.merge_topic_totals(totals, records, Load(name))
    assert_rows_equal(
        totals.read(), [("a", 1, "keep"), ("b", 2, "update"), ("c", 1, "insert")]
    )


def test_repair_quarantines_rows_with_nulls(spark, tmp_path):
    rows = [("07", 1), ("07", 5), (" 07", 2), ("07", None), (None, 3)]
    snapshots = create_df(spark, "hour_snapshots", rows).toDF("hour", "times")
    repaired = FolderTable(
        spark, str(tmp_path / "hours"), stored_tables.REPAIRED_HOURS_SCHEMA
    )
    quarantine = FolderTable(
        spark, str(tmp_path / "aside"), "hour string, times bigint"
    )
    stored_tables.repair_hour_snapshots(snapshots, repaired, quarantine)
    assert_rows_equal(repaired.read(), [("07", 7, 2, 3)])
    assert_rows_equal(quarantine.read(), rows[3:])


def test_detected_bots_are_written_to_parquet(spark, odd_folder, tmp_path):
    audience.top_topics_without_robots(spark, str(odd_folder), str(tmp_path / "robots"))
    assert_rows_equal(spark.read.parquet(str(tmp_path / "robots")), [("robot",)])
