"""Parse and validate log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.functions import log_lines
from trendstream.operators.parsing import POSITION_KEY, with_fields
from trendstream.sinks.table import Table

POSITION_SCHEMA = "feed string, msg_partition bigint, msg_offset bigint"
ACCEPTED_SCHEMA = f"{POSITION_SCHEMA}, verdict string, hour string, line string"
QUARANTINE_SCHEMA = f"{POSITION_SCHEMA}, verdict string, msg_value binary"

ACCEPTED_VERDICTS = ("ok", "odd_hour")
FATAL_VERDICTS = ("null_value", "no_colon")

_NUMBER_FIELDS = ("result_rank", "click_order")
_CLOCK_HOURS = [f"{hour:02d}" for hour in range(24)]


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record into a typed row, keeping all rows. Missing or malformed fields are null."""
    fields = F.col("fields")
    values = {name: log_lines.field(fields, name) for name in log_lines.FIELD_NAMES}
    values |= {name: log_lines.parse_int(values[name]) for name in _NUMBER_FIELDS}
    values["access_time"] = F.when(fields != F.lit([""]), values["access_time"])
    return with_fields(records).select(
        *POSITION_KEY,
        *(value.alias(name) for name, value in values.items()),
        log_lines.is_complete(fields).alias("six_fields"),
    )


def with_verdicts(records: DataFrame) -> DataFrame:
    """Add each line's cleaned `hour`, its `verdict`, and whether the hour job would accept it."""
    fields, hour = F.col("fields"), F.col("hour")
    verdict = (
        F.when(fields.isNull(), "null_value")
        .when(~log_lines.is_complete(fields), "field_count")
        .when(hour.isNull(), "no_colon")
        .when(~hour.isin(_CLOCK_HOURS), "odd_hour")
        .otherwise("ok")
    )
    is_accepted = (
        log_lines.is_complete(fields) & log_lines.extract_raw_hour(fields).isNotNull()
    )
    return (
        with_fields(records)
        .withColumn("hour", log_lines.extract_validated_hour(fields))
        .withColumns({"verdict": verdict, "accepted": is_accepted})
    )


def validate_lines(
    records: DataFrame,
    accepted_table: Table,
    quarantine_table: Table,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write accepted lines to `accepted_table` and quarantine the rest with their raw bytes.

    Returns record counts by feed and verdict, read back from both tables. With `strict`, a null
    value or a time field without a colon fails the job before anything is published.
    """
    validated = with_verdicts(records)
    rejected = validated.filter(~F.col("accepted"))
    if strict:
        rejected = rejected.withColumn("verdict", _raise_if_fatal(F.col("verdict")))
    quarantine_table.replace(rejected)
    accepted_table.replace(validated.filter("accepted"))
    written = accepted_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    is_accepted = F.col("verdict").isin(*ACCEPTED_VERDICTS).alias("accepted")
    return written.groupBy("feed", "verdict", is_accepted).agg(
        F.count("*").alias("records")
    )


def _raise_if_fatal(verdict: Column) -> Column:
    message = F.format_string(
        "%s in feed %s, partition %d, offset %d", verdict, *POSITION_KEY
    )
    return F.when(verdict.isin(*FATAL_VERDICTS), F.raise_error(message)).otherwise(
        verdict
    )
