"""Checks that job output fits the column widths of legacy result tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.functions import log_lines
from trendstream.operators.parsing import filter_not_null, with_fields
from trendstream.operators.reuse import materialize

# Maximum key length in characters, or maximum total, by table and column. Omitted means unlimited.
Limits = Mapping[str, Mapping[str, int]]

KEY_COLUMNS = {"topics": "topic", "hours": "hour"}

# Tables declared with VARCHAR(200) topics, VARCHAR(10) hours and 32-bit totals.
NARROW_LIMITS: Limits = {
    "topics": {"topic": 200, "times": 2**31 - 1},
    "hours": {"hour": 10, "times": 2**31 - 1},
}


def check_table_widths(
    records: DataFrame, saved_totals: DataFrame, limits: Limits, violations_path: str
) -> DataFrame:
    """Report each column's limit (`allowed`), required size (`needed`) and violations (`misfits`).

    The `topics` table must fit every topic in the log and `saved_totals`, with their views summed,
    and `hours` must fit every raw hour. Keys that violate a limit are written untruncated, with
    their totals, to the new directory `violations_path`. Nothing else is modified.
    """
    totals = materialize(_key_totals(records, saved_totals), "key-totals")
    reports, exceeds_limit = [], F.lit(False)
    for table, key_column in KEY_COLUMNS.items():
        for column, width in ((key_column, F.length("key")), ("times", F.col("times"))):
            allowed = F.lit(limits[table].get(column)).cast("long")
            needed = F.when(F.col("table_name") == table, width.cast("long"))
            exceeds_limit |= needed > allowed
            report = F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                allowed.alias("allowed"),
                F.coalesce(F.max(needed), F.lit(0)).alias("needed"),
                F.count_if(needed > allowed).alias("misfits"),
            )
            reports.append(report)
    totals.filter(exceeds_limit).write.parquet(violations_path)
    column_reports = totals.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )
    return column_reports.withColumn("must_widen", F.col("misfits") > 0)


def _key_totals(records: DataFrame, saved_totals: DataFrame) -> DataFrame:
    """Sum logged and saved `times` per `table_name` and `key`, scanning the log once."""
    topic = log_lines.field(F.col("fields"), "topic")
    hour = log_lines.extract_raw_hour(F.col("fields"))
    keys = F.stack(F.lit(2), F.lit("topics"), topic, F.lit("hours"), hour)
    log_counts = with_fields(records).select(
        keys.alias("table_name", "key"), F.lit(1).alias("times")
    )
    combined = log_counts.union(saved_totals.select(F.lit("topics"), "topic", "times"))
    return (
        filter_not_null(combined, "key")
        .groupBy("table_name", "key")
        .agg(F.sum("times").alias("times"))
    )
