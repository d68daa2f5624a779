"""View counts per topic and per hour of day.

Each count is a single aggregation in batch mode and a running total in streaming mode. Spark
aggregates map-side before the shuffle, so a hot topic contributes only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.operators.parsing import (
    checked_hour_views,
    filter_not_null,
    raw_hour_views,
    topic_views,
)


def topic_counts(records: DataFrame, *by: Column | str) -> DataFrame:
    """Count views as `times`, grouped by `topic` and any `by` columns."""
    return topic_views(records).groupBy(*by, "topic").agg(F.count("*").alias("times"))


def raw_hour_counts(records: DataFrame, *by: Column | str) -> DataFrame:
    """Count views as `times`, grouped by raw `hour` and any `by` columns."""
    return raw_hour_views(records).groupBy(*by, "hour").agg(F.count("*").alias("times"))


def hour_counts(records: DataFrame, *by: Column | str) -> DataFrame:
    """Count views as `times`, grouped by cleaned `hour` and any `by` columns.

    Malformed lines appear under the hour `default`, with a count of 0.
    """
    return (
        checked_hour_views(records)
        .groupBy(*by, "hour")
        .agg(F.sum("weight").alias("times"))
    )


def count_views(views: DataFrame, *by: Column | str) -> DataFrame:
    """Count rows as `views`, grouped by the `by` columns."""
    return views.groupBy(*by).agg(F.count("*").alias("views"))


def count_views_per_topic(views: DataFrame) -> DataFrame:
    """Count `views` per raw, non-null `topic` in the view archive."""
    return count_views(filter_not_null(views, "topic"), "topic")
