"""Readers for the tables in a data directory, using explicit schemas.

Each table is stored as `<name>.parquet`, either a single file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "log_records": (
        "msg_offset bigint, msg_partition bigint, feed string, arrived_at timestamp_ntz, "
        "msg_key binary, msg_value binary"
    ),
    "log_file_lines": "file_name string, line_no bigint, line string",
    "offset_commits": (
        "consumer_group string, feed string, msg_partition bigint, next_offset bigint, "
        "committed_at timestamp_ntz"
    ),
    "search_views": (
        "view_id bigint, viewed_at timestamp_ntz, arrived_at timestamp_ntz, user_id string, "
        "topic string, result_rank int, click_order int, url string"
    ),
    "known_topics": "topic string",
    "topic_totals": "topic string, times bigint",
    "hour_snapshots": "hour_key string, times bigint",
    "stored_hour_views": "hour_key string, times bigint",
    "stored_top_topics": "topic string, times bigint",
    "topic_labels": "label_id bigint, topic string, category string, labelled_at timestamp_ntz",
    "search_impressions": (
        "search_id bigint, searched_at timestamp_ntz, user_id string, topic string, "
        "shuffled boolean, results array<struct<result_rank:int,url:string,clicked:boolean>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_hour_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored hourly table with the columns that the jobs use: `hour` and `times`."""
    return read_table(spark, data_dir, name).withColumnRenamed("hour_key", "hour")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retained broker records."""
    return read_table(spark, data_dir, "log_records")


def read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived search views."""
    return read_table(spark, data_dir, "search_views")
