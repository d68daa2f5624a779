"""Editorial topic labels. Later labels override earlier ones; a null category removes the label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_labels(labels: DataFrame) -> DataFrame:
    """Return the `category` and `labelled_at` of the latest label for each topic."""
    latest = F.max(F.struct("labelled_at", "label_id", "category")).alias("last")
    return (
        labels.groupBy("topic")
        .agg(latest)
        .select("topic", "last.category", "last.labelled_at")
    )


def label_changes(labels: DataFrame) -> DataFrame:
    """Return the `category` history, with one row per topic and `valid_from` timestamp."""
    latest_category = F.max(F.struct("label_id", "category"))["category"].alias(
        "category"
    )
    return labels.groupBy("topic", F.col("labelled_at").alias("valid_from")).agg(
        latest_category
    )
