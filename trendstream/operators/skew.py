"""Detect hot keys and salt them to distribute skewed data across tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.session import SHUFFLE_PARTITIONS

SALT_COLUMN = "_salt"

# Salt hot keys so that each bucket is at most a quarter of the average partition size.
_SALT_BUCKETS_PER_PARTITION = 4

# A stream's keys cannot be counted in advance, so every key gets this many salt buckets.
_STREAMING_SALT_BUCKETS = 32


class Salting:
    """Salting strategy for the key columns `on` of `facts`. The keys are scanned once, on first use.

    `spread` assigns each fact to one of its key's salt buckets, and `copy` replicates the other
    side's rows to all of them. Both add `SALT_COLUMN`, to be used as an additional key.
    """

    def __init__(self, facts: DataFrame, on: Sequence[str]) -> None:
        # Equal values of different types hash differently, so cast keys to the facts' types first.
        cast_keys = (F.col(name).try_cast(facts.schema[name].dataType) for name in on)
        self._key = F.xxhash64(*cast_keys).alias("_key")
        self._usual_pieces = _STREAMING_SALT_BUCKETS if facts.isStreaming else 1
        self._facts = facts

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        return (
            None
            if self._facts.isStreaming
            else _find_hot_keys(self._facts.select(self._key))
        )

    def separate(self, facts: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split `facts` into regular-key and hot-key rows. The latter is None if no key is hot."""
        if self._hot_keys is None:
            return facts, None
        annotated = self._with_pieces(facts)
        is_hot = F.col("_pieces") > 1
        return annotated.filter(~is_hot).drop("_pieces"), annotated.filter(is_hot).drop(
            "_pieces"
        )

    def spread(self, facts: DataFrame, by: Sequence[Column | str]) -> DataFrame:
        """Salt each row by a hash of `by`, so that salts are deterministic across task retries."""
        salt = F.pmod(F.xxhash64(*by), "_pieces")
        return self._with_pieces(facts).withColumn(SALT_COLUMN, salt).drop("_pieces")

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        return self._with_pieces(rows).withColumn(SALT_COLUMN, salts).drop("_pieces")

    def _with_pieces(self, rows: DataFrame) -> DataFrame:
        if self._hot_keys is None:
            return rows.withColumn("_pieces", F.lit(self._usual_pieces))
        annotated = rows.select("*", self._key).join(
            F.broadcast(self._hot_keys), "_key", "left"
        )
        return annotated.drop("_key").fillna({"_pieces": self._usual_pieces})


def _find_hot_keys(keys: DataFrame) -> DataFrame | None:
    """Return each hot `_key` with its salt bucket count in `_pieces`, or None if no key is hot.

    Fewer than `total_buckets` keys can exceed one bucket, which bounds the size of the result.
    """
    spark = keys.sparkSession
    total_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        spark.conf.get(SHUFFLE_PARTITIONS)
    )
    # The rollup's grand total row sorts first.
    key_counts = (
        keys.rollup("_key").count().orderBy(F.desc("count"), "_key").take(total_buckets)
    )
    hot_key_literals = [
        f"({key}L, {num_buckets}L)"
        for key, row_count in key_counts[1:]
        if (
            num_buckets := math.ceil(total_buckets * row_count / key_counts[0]["count"])
        )
        > 1
    ]
    return (
        spark.sql(f"VALUES {', '.join(hot_key_literals)} AS hot(_key, _pieces)")
        if hot_key_literals
        else None
    )
