"""Tests for the file-based and JDBC table sinks."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from trendstream.sinks import folder
from trendstream.sinks.database import DatabaseTable
from trendstream.sinks.folder import DatedTable, FolderTable, KeyedTable
from trendstream.sinks.table import Load
from trendstream.streaming import hours, topics
from trendstream.streaming.runner import StreamSettings

SCHEMA = "hour string, times bigint"
MONDAY = date(2024, 6, 3)
TUESDAY = date(2024, 6, 4)


@pytest.fixture
def rows(spark):
    return lambda *values, schema=SCHEMA: spark.createDataFrame(
        list(values), schema
    ).coalesce(1)


@pytest.fixture(params=["folder", "database"])
def open_table(request, spark, tmp_path, database_url):
    if request.param == "folder":
        return lambda: FolderTable(spark, str(tmp_path / "table"), SCHEMA)
    return lambda: DatabaseTable(spark, database_url, "hours", SCHEMA)


def get_parquet_mtimes(path):
    return {file: file.stat().st_mtime_ns for file in path.rglob("*.parquet")}


def test_loads_are_idempotent_across_restarts(open_table, rows):
    assert_rows_equal(open_table().read(), [])
    open_table().replace(rows(("07", 1)), Load("job", 0))
    for _ in range(2):
        open_table().append(rows(("08", 2**40)), Load("job", 1))
    open_table().replace(rows(("stale", 0)), Load("job", 0))
    open_table().append(rows(("09", 3)), Load("other job", 0))
    assert_rows_equal(open_table().read(), [("07", 1), ("08", 2**40), ("09", 3)])


def test_upsert_updates_all_matching_rows_and_inserts_new_keys_once(open_table, rows):
    table = open_table()
    table.replace(rows(("07", 1), ("07", 1), ("08", None), ("09", 4), (None, 5)))
    table.upsert(rows(("07", 10), ("08", 11), ("it's", 12)), ["hour"])
    upserted = [("07", 10), ("07", 10), ("08", 11), ("it's", 12)]
    assert_rows_equal(table.read(), [*upserted, ("09", 4), (None, 5)])


def test_add_missing_compares_keys_exactly(open_table, rows):
    table = open_table()
    table.replace(rows(("a", 1), ("", 1)))
    table.add_missing(rows(("a", 2), ("A", 2), ("a ", 2), (" ", 2), ("", 2)), ["hour"])
    assert_rows_equal(table.read(), [("a", 1), ("", 1), ("A", 2), ("a ", 2), (" ", 2)])


def test_failed_write_leaves_table_unchanged(open_table, rows):
    table = open_table()
    table.replace(rows(("07", 1)))
    failing_df = rows(("08", 2)).withColumn("hour", F.raise_error(F.lit("bad row")))
    with pytest.raises(Exception, match="bad row"):
        table.replace(failing_df, Load("job"))
    assert_rows_equal(table.read(), [("07", 1)])
    assert not table.has(Load("job"))


def test_long_keys_do_not_collide(open_table, rows):
    key_a = "天" * 19_999 + "a"
    key_b = "天" * 19_999 + "b"
    longest_key = "x" * 200_000
    table = open_table()
    table.replace(rows((key_a, 1)))
    table.add_missing(rows((key_a, 2), (key_b, 2)), ["hour"])
    table.upsert(rows((key_b, 3), (longest_key, 3)), ["hour"])
    assert_rows_equal(table.read(), [(key_a, 1), (key_b, 3), (longest_key, 3)])
    assert_rows_equal(table.read().filter(F.col("hour") == key_a), [(key_a, 1)])
    assert table.limits() == {}


def test_new_table_has_index_on_key_hash(spark, database_url):
    DatabaseTable(spark, database_url, "hours", SCHEMA)
    connection = spark._jvm.java.sql.DriverManager.getConnection(database_url)
    indexes = connection.getMetaData().getIndexInfo(None, None, "HOURS", False, False)
    assert indexes.next() and indexes.getString("COLUMN_NAME") == "hour_sha256"


def test_job_reports_undersized_columns_before_starting(
    spark, database_url, run_sql, tmp_path
):
    run_sql("CREATE TABLE ranking (topic VARCHAR(200), times INT)")
    run_sql('CREATE TABLE hours ("hour" VARCHAR(10), times INT)')
    records_df = spark.range(0)
    settings = StreamSettings(str(tmp_path))
    ranking = DatabaseTable(spark, database_url, "ranking", topics.TOTALS_SCHEMA)
    topic_set = DatabaseTable(spark, database_url, "topics", topics.TOPIC_SET_SCHEMA)
    with pytest.raises(
        ValueError, match=r": topic in ranking \(up to 200\), times in ranking"
    ):
        topics.start_top_topics(records_df, settings, ranking, topic_set)
    with pytest.raises(ValueError, match=r": times in hours \(up to 2147483647\)$"):
        hourly_table = DatabaseTable(spark, database_url, "hours", SCHEMA)
        hours.start_hour_views(records_df, settings, hourly_table)


def test_existing_table_keeps_schema_and_rolls_back_on_error(
    spark, database_url, run_sql, rows
):
    run_sql('CREATE TABLE hours ("hour" VARCHAR(4), times BIGINT)')
    table = DatabaseTable(spark, database_url, "hours", SCHEMA)
    table.replace(rows(("07", 0), (None, 0)))
    table.upsert(rows(("07", 1), ("07 ", 2)), ["hour"])
    assert_rows_equal(table.read(), [("07", 1), ("07 ", 2), (None, 0)])
    table.replace(rows(("07", 1)))
    with pytest.raises(Py4JJavaError, match="truncation"):
        table.upsert(rows(("07", 2), ("too long", 3)), ["hour"])
    assert_rows_equal(table.read(), [("07", 1)])
    tables_df = spark.read.jdbc(database_url, "SYS.SYSTABLES").filter("TABLETYPE = 'T'")
    assert_rows_equal(tables_df.select("TABLENAME"), [("HOURS",), ("HOURS_LOADS",)])


def test_rows_staged_twice_by_task_retry_are_inserted_once(
    spark, database_url, rows, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, *args, **kwargs):
        original_jdbc(writer, *args, **kwargs)
        original_jdbc(writer.mode("append"), *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    table = DatabaseTable(spark, database_url, "hours", SCHEMA)
    values = [("7", 1), ("7", 1), ("7 ", 1)]
    table.append(rows(*values))
    assert_rows_equal(table.read(), values)


def test_rejects_sql_injection_in_table_name(spark, database_url):
    with pytest.raises(ValueError, match="plain table name"):
        DatabaseTable(spark, database_url, "hours; DROP TABLE hours", SCHEMA)


def test_reads_have_snapshot_isolation(spark, tmp_path, rows):
    table = FolderTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(("07", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("times", F.col("times") + 1))
    assert_rows_equal(snapshot_df, [("07", 1)])
    assert_rows_equal(table.read(), [("07", 2)])


def test_keyed_table_matches_reference_dict_across_compactions(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(folder, "SEGMENTS_PER_TIER", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["hour"])
    expected = {}
    for step in range(11):
        changes = [(f"{step}", step, False), (f"{step - 3}", -step, step % 2 == 0)]
        table.merge(rows(*changes, schema=f"{SCHEMA}, removed boolean"))
        for hour, times, removed in changes:
            expected[hour] = None if removed else times
        assert_rows_equal(
            table.read(), [item for item in expected.items() if item[1] is not None]
        )
    assert len(table.read().inputFiles()) == 3
    assert_rows_equal(table.read(among=rows(("10", 0)).select("hour")), [("10", 10)])


def test_writer_deletes_only_its_own_outdated_files(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(folder, "KEPT_VERSIONS", 2)
    FolderTable(spark, str(tmp_path), SCHEMA).replace(rows(("earlier run", 0)))
    previous_run_files = get_parquet_mtimes(tmp_path).keys()
    table = FolderTable(spark, str(tmp_path), SCHEMA)
    for step in range(5):
        table.replace(rows(("07", step)))
    assert_rows_equal(table.read(), [("07", 4)])
    assert previous_run_files <= get_parquet_mtimes(tmp_path).keys()
    assert len(get_parquet_mtimes(tmp_path)) == len(previous_run_files) + 2


def test_lists_outdated_paths_from_previous_runs(spark, tmp_path, rows):
    for step in range(5):
        FolderTable(spark, str(tmp_path), SCHEMA).replace(rows(("07", step)))
    FolderTable(spark, str(tmp_path), SCHEMA).append(rows(("08", 5)))
    (tmp_path / "data" / "segment=0000000007-unpublished").mkdir()
    outdated = folder.outdated_paths(spark, str(tmp_path), kept_versions=1)
    assert len(outdated) == 5 + 4
    active_files = FolderTable(spark, str(tmp_path), SCHEMA).read().inputFiles()
    assert not [path for path in outdated for file in active_files if path in file]


def test_full_compaction_drops_tombstones(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(folder, "SEGMENTS_PER_TIER", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["hour"])
    table.merge(rows(("07", 1), ("08", 1)))
    table.merge(
        rows(("07", 1, True), ("09", 1, True), schema=f"{SCHEMA}, removed boolean")
    )
    assert_rows_equal(
        spark.read.parquet(*table.read().inputFiles()), [("08", 1, False)]
    )


def test_summed_table_adds_each_load_once(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(folder, "SEGMENTS_PER_TIER", 3)
    table = folder.SummedTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1, 1, 2, 3):
        table.add(rows(("all", 1), (f"{batch_id % 2}", 10)), Load("job", batch_id))
    assert_rows_equal(table.read(), [("all", 4), ("0", 20), ("1", 20)])


def test_dated_table_overwrites_only_matching_partitions(spark, tmp_path, rows):
    schema = "day date, times bigint"
    table = DatedTable(spark, str(tmp_path), schema, "day")
    table.append(rows((MONDAY, 1), (TUESDAY, 2), schema=schema))
    table.append(rows((TUESDAY, 3), schema=schema))
    mtimes_before = get_parquet_mtimes(tmp_path)
    table.replace_dates(rows((TUESDAY, 4), schema=schema))
    assert_rows_equal(table.read(), [(MONDAY, 1), (TUESDAY, 4)])
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()

    def fail_validation(staged_df):
        raise ValueError(f"{staged_df.count()} rows refused")

    with pytest.raises(ValueError, match="1 rows refused"):
        table.replace_dates(rows((MONDAY, 5), schema=schema), fail_validation)
    assert_rows_equal(table.read(), [(MONDAY, 1), (TUESDAY, 4)])
