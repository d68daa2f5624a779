"""Kafka and Parquet streaming sources that produce broker records with the same schema."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.files import HadoopPath


def parse_feeds(text: str) -> list[str]:
    """Parse a comma-separated feed list such as `web,app`, removing duplicates."""
    feeds = [name.strip() for name in text.split(",")]
    if not all(feeds):
        raise ValueError(f"the feed list {text!r} has an empty name")
    return list(dict.fromkeys(feeds))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a single Parquet file or a folder of incoming Parquet files.

    `options` are passed to Spark's file source; `maxBytesPerTrigger` limits the batch size.
    """
    if HadoopPath(spark, path).is_file():
        # The file source accepts only directories and globs, so convert the file path to a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return spark.readStream.schema(schema).options(**(options or {})).parquet(path)


def subscribe(records: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Filter records to the listed feeds; names must match exactly."""
    return records.filter(F.col("feed").isin(list(feeds)))


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    feeds: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the listed feeds from Kafka. Requires Spark's Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").options(
        **kafka_options(bootstrap_servers, feeds, options)
    )
    return from_kafka(reader.load())


def kafka_options(
    bootstrap_servers: str,
    feeds: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Build Kafka source options. A job without a checkpoint defaults to the latest offsets."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(feeds),
        "startingOffsets": "latest",
        **(options or {}),
    }


def kafka_offsets(offsets_df: DataFrame) -> str:
    """Serialize offsets, one row per broker partition, as JSON for `startingOffsets`."""
    offsets: dict[str, dict[str, int]] = {}
    for row in offsets_df.select("feed", "msg_partition", "next_offset").collect():
        offsets.setdefault(row.feed, {})[str(row.msg_partition)] = row.next_offset
    return json.dumps(offsets, sort_keys=True)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka records to the `log_records` schema, with timestamps in the session time zone."""
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("topic").alias("feed"),
        F.col("timestamp").cast("timestamp_ntz").alias("arrived_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
