"""Tests for record sources and the shared work directory. Kafka tests run without a broker."""

import json
from types import SimpleNamespace

import pytest

from tests.compare import assert_rows_equal
from tests.samples import create_df, make_record
from trendstream.session import session_settings, work_folder
from trendstream.sources import streams


def test_parse_feeds_deduplicates_and_rejects_empty_names():
    assert streams.parse_feeds("web, app,web") == ["web", "app"]
    with pytest.raises(ValueError, match="empty name"):
        streams.parse_feeds("web,,app")


def test_converts_kafka_rows_to_log_records(spark):
    kafka_df = spark.sql(
        "SELECT CAST(NULL AS BINARY) AS key, X'61' AS value, 'web' AS topic, 2 AS partition, "
        "7L AS offset, TIMESTAMP '2024-03-09 23:30:00' AS timestamp, 0 AS timestampType"
    )
    expected_df = create_df(spark, "log_records", [make_record(7, "a", partition=2)])
    assert streams.from_kafka(kafka_df).dtypes == expected_df.dtypes
    assert_rows_equal(streams.from_kafka(kafka_df), expected_df.collect())


def test_kafka_can_start_from_saved_offsets(spark):
    offsets_df = spark.createDataFrame(
        [("web", 0, 2**33), ("web", 1, 5), ("app", 0, 0)],
        ["feed", "msg_partition", "next_offset"],
    )
    overrides = {"startingOffsets": streams.kafka_offsets(offsets_df)}
    options = streams.kafka_options("broker.test:9092", ["web", "app"], overrides)
    assert options["subscribe"] == "web,app"
    assert json.loads(options["startingOffsets"]) == {
        "web": {"0": 2**33, "1": 5},
        "app": {"0": 0},
    }


def test_work_folders_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, settings):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            work_dirs = {work_folder(spark, "test") for _ in range(2)}
    assert len(work_dirs) == 2 and all(
        path.startswith(f"{tmp_path}/") for path in work_dirs
    )


def test_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
