"""Parse broker records into lines, fields and aggregation keys, in batch or streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.functions import log_lines

# Unique key of a broker record. Rows with the same key are duplicate deliveries of one record.
POSITION_KEY = ("feed", "msg_partition", "msg_offset")


def with_line(records: DataFrame) -> DataFrame:
    """Add `line`, the record's value decoded as text."""
    return records.withColumn("line", log_lines.decode(F.col("msg_value")))


def with_fields(df: DataFrame) -> DataFrame:
    """Add `fields` to broker records, or to rows that already have a `line`."""
    lines = df if "line" in df.columns else with_line(df)
    # Catalyst would inline a plain column expression into every downstream filter, decoding and
    # splitting each line several times. A generator's output is evaluated only once.
    return lines.withColumn(
        "fields", F.explode(F.array(log_lines.split_fields(F.col("line"))))
    )


def topic_views(records: DataFrame) -> DataFrame:
    """Add the raw `topic` and keep the lines that have one, including incomplete lines."""
    topic = log_lines.field(F.col("fields"), "topic")
    return filter_not_null(with_fields(records).withColumn("topic", topic), "topic")


def raw_hour_views(records: DataFrame) -> DataFrame:
    """Add the raw `hour` and keep the lines that have one, including incomplete lines."""
    hour = log_lines.extract_raw_hour(F.col("fields"))
    return filter_not_null(with_fields(records).withColumn("hour", hour), "hour")


def checked_hour_views(records: DataFrame) -> DataFrame:
    """Add the validated `hour` and the line's `weight`, and keep the lines that have an hour."""
    fields = F.col("fields")
    parsed_cols = {
        "hour": log_lines.extract_validated_hour(fields),
        "weight": log_lines.weight(fields),
    }
    return filter_not_null(with_fields(records).withColumns(parsed_cols), "hour")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df
