"""Change detection and upserts between source and target DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_new_rows(
    source: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the `source` rows whose key is not in `target`.

    Spark cannot broadcast the left side of an anti join, so a plain anti join would shuffle the
    whole target table for every small batch. A semi join first filters the target to the batch's
    keys, which Spark broadcasts as long as the key set is small.
    """
    key_cols = list(key_cols)
    matched_keys = target.select(key_cols).join(
        source.select(key_cols), key_cols, "left_semi"
    )
    return source.join(matched_keys, key_cols, "left_anti")


def classify_changes(
    source: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add `change`: `update` if the key is in `target`, else `insert`. Values are not compared."""
    key_cols = list(key_cols)
    existing_keys = (
        target.select(key_cols).distinct().withColumn("change", F.lit("update"))
    )
    return source.join(existing_keys, key_cols, "left").fillna({"change": "insert"})


def apply_upsert(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return `target` after upserting `source`, which must have one row per key.

    As with SQL `UPDATE`, target rows with duplicate keys are all kept and all get the new values.
    """
    key_cols = list(key_cols)
    upserts = source.join(target.select(key_cols), key_cols, "left")
    return target.join(source, key_cols, "left_anti").unionByName(upserts)
