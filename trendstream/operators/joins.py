"""Skew-aware joins that keep work balanced across the cluster when one key dominates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstream.functions import clock
from trendstream.operators.reuse import repartition_and_sort, materialize
from trendstream.operators.skew import SALT_COLUMN, Salting


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for `rows` is within `autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[Column | str],
    how: str = "inner",
    salting: Salting | None = None,
) -> DataFrame:
    """Join potentially skewed `facts` to a `dimension` with few rows per join key.

    The dimension is broadcast if it passes `fits_broadcast`. Otherwise, one scan of the fact keys
    detects hot keys. Their fact rows are salted by a hash of `spread_by`, and their dimension rows
    are replicated to every salt bucket. `how` is `inner`, `left`, `left_semi` or `left_anti`.

    If `facts` is expensive to compute, pass the `salting` of a materialized table with its keys.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(on), how)
    salting = salting or Salting(facts, on)
    salted = salting.spread(facts, spread_by)
    return salted.join(salting.copy(dimension), [*on, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


class SkewAwareFacts:
    """Context manager for repeatedly joining a materialized fact table on the same key.

    The first dimension too large to broadcast triggers hot key detection and caches the facts,
    partitioned and sorted by the salted join key. Later joins shuffle only the dimension.
    """

    def __init__(
        self, facts: DataFrame, on: Sequence[str], *, spread_by: Sequence[str]
    ) -> None:
        self.rows = facts
        self._on, self._spread_by = list(on), spread_by
        self._salting = Salting(facts, on)
        self._in_order: DataFrame | None = None

    def __enter__(self) -> SkewAwareFacts:
        return self

    def __exit__(self, *_: object) -> None:
        if self._in_order is not None:
            self._in_order.unpersist()

    def lookup(self, dimension: DataFrame) -> DataFrame:
        """Inner join the facts to `dimension` using a broadcast or salted join."""
        if fits_broadcast(dimension):
            return self.rows.join(F.broadcast(dimension), self._on)
        if self._in_order is None:
            salted = self._salting.spread(self.rows, self._spread_by)
            self._in_order = repartition_and_sort(
                salted, *self._on, SALT_COLUMN
            ).persist()
        return self._in_order.join(
            self._salting.copy(dimension), [*self._on, SALT_COLUMN]
        ).drop(SALT_COLUMN)


def lookup_with_counts(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    few_repeats: bool = False,
) -> DataFrame:
    """Join like `lookup` for facts with duplicates. Each output row represents `copies` fact rows.

    Hash-based salting cannot distribute identical rows, so they are pre-aggregated into counts.
    This costs an extra shuffle and saves little when duplicates are rare. Set `few_repeats` to
    pre-aggregate only the rows of hot keys, at the cost of one more scan if any key is hot.
    """
    if fits_broadcast(dimension):
        return facts.withColumn("copies", F.lit(1)).join(
            F.broadcast(dimension), list(on), how
        )
    salting = Salting(facts, on)
    passthrough, to_aggregate = (
        salting.separate(facts) if few_repeats else (None, facts)
    )
    if to_aggregate is None:
        return facts.join(dimension, list(on), how).withColumn("copies", F.lit(1))
    fact_counts = to_aggregate.groupBy(facts.columns).agg(F.count("*").alias("copies"))
    if passthrough is not None:
        fact_counts = fact_counts.unionByName(
            passthrough.withColumn("copies", F.lit(1))
        )
    salted = salting.spread(fact_counts, facts.columns)
    return salted.join(salting.copy(dimension), [*on, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def as_of_join(
    facts: DataFrame, changes: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add `value_col` as of each fact's `time_col` (null if none) and the fact's `copies` count.

    `changes` has the columns `key`, `valid_from` and `value_col`, with one row per key and
    timestamp. Each fact is compared only with changes in its own hour, regardless of the length of
    the key's history.
    """
    hourly_facts = facts.withColumn("_hour", clock.slot(time_col, clock.HOUR))
    intervals = materialize(
        _hourly_spans(hourly_facts.select(key, "_hour"), changes, key, value_col),
        "spans",
    )
    joined = lookup_with_counts(
        hourly_facts, intervals, [key, "_hour"], "left", few_repeats=True
    )
    in_interval = (F.col("valid_from") <= F.col(time_col)) & (
        F.col(time_col) < F.col("_until")
    )
    no_history = F.col("valid_from").isNull()
    return joined.filter(no_history | in_interval).select(
        *facts.columns, value_col, "copies"
    )


def _hourly_spans(
    key_hours: DataFrame, changes: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Split each key's hours into validity intervals. Keys without changes are omitted."""
    changes = changes.withColumn("_hour", clock.slot("valid_from", clock.HOUR))
    last_change_per_hour = (
        changes.select(key, "_hour", F.struct("valid_from", value_col).alias("_change"))
        .unionByName(key_hours, allowMissingColumns=True)
        .groupBy(key, "_hour")
        .agg(F.max("_change").alias("_change"))
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hour_start_values = (
        last_change_per_hour.withColumn(
            "_opening", F.max("_change").over(preceding_window)
        )
        .filter(F.coalesce("_opening", "_change").isNotNull())
        .select(
            key,
            "_hour",
            # Start one second early to sort before any change exactly on the hour.
            (clock.slot_start("_hour", clock.HOUR) - clock.interval_literal(1)).alias(
                "valid_from"
            ),
            F.col("_opening")[value_col].alias(value_col),
        )
    )
    next_change = F.lead("valid_from").over(
        Window.partitionBy(key, "_hour").orderBy("valid_from")
    )
    hour_end = clock.slot_start(F.col("_hour") + 1, clock.HOUR)
    return hour_start_values.unionByName(changes).withColumn(
        "_until", F.coalesce(next_change, hour_end)
    )
