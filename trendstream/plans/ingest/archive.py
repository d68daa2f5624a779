"""Ingestion of broker records into the date-partitioned view archive, and archive compaction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.files import HadoopPath
from trendstream.functions import clock, log_lines
from trendstream.operators.changes import find_new_rows
from trendstream.operators.parsing import POSITION_KEY, filter_not_null, with_fields
from trendstream.operators.reuse import materialize
from trendstream.plans.ingest.lines import POSITION_SCHEMA
from trendstream.session import work_folder
from trendstream.sinks.folder import DatedTable
from trendstream.sources.tables import SCHEMAS

# Allowed clock skew: how far a web server's clock may be ahead of the broker's.
CLOCK_TOLERANCE = 5 * clock.MINUTE


def archive_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the table of ingested records, partitioned by view date."""
    schema = (
        f"{POSITION_SCHEMA}, viewed_at timestamp_ntz, user_id string, topic string, url string, "
        "view_date date"
    )
    return DatedTable(spark, path, schema, "view_date")


def rejects_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the table of rejected records, partitioned by arrival date."""
    schema = f"{POSITION_SCHEMA}, msg_value binary, arrival_date date"
    return DatedTable(spark, path, schema, "arrival_date")


def infer_view_timestamp(time_of_day: Column, arrived_at: Column) -> Column:
    """Return the latest timestamp with `time_of_day` at or before `arrived_at` + `CLOCK_TOLERANCE`.

    The result is null if there is no valid time of day.
    """
    latest_second = clock.slot(arrived_at, 1) + CLOCK_TOLERANCE
    age_seconds = F.pmod(
        latest_second - log_lines.parse_second_of_day(time_of_day), F.lit(clock.DAY)
    )
    return clock.slot_start(latest_second - age_seconds, 1)


def archive_records(
    records: DataFrame, archive: DatedTable, rejects: DatedTable
) -> None:
    """Append records that are not yet in `archive`, one arrival date at a time.

    Each date is committed separately, so a failed run keeps its completed dates and a rerun adds
    only the missing records. The input is read once, regardless of how many dates it spans.
    """
    arrivals, arrival_dates = _partition_by_arrival_date(_parse(records))
    rejected = arrivals.filter(F.col("viewed_at").isNull()).distinct()
    existing_rejects = rejects.read().filter(F.col("arrival_date").isin(arrival_dates))
    rejects.append(find_new_rows(rejected, existing_rejects, POSITION_KEY))
    for day in arrival_dates:
        views = (
            filter_not_null(arrivals, "viewed_at")
            .filter(F.col("arrival_date") == day)
            .distinct()
        )
        # A view is within one day of its arrival, so only three partitions can contain a duplicate.
        partition_filter = F.col("view_date").between(
            day - timedelta(days=1), day + timedelta(days=1)
        )
        new_views = views.join(
            archive.read().filter(partition_filter), list(POSITION_KEY), "left_anti"
        )
        archive.append(new_views.withColumn("view_date", F.to_date("viewed_at")))


def _partition_by_arrival_date(parsed: DataFrame) -> tuple[DataFrame, list[date]]:
    """Stage rows by arrival date to allow partition pruning; return the staged rows and dates."""
    spark = parsed.sparkSession
    staging_dir = work_folder(spark, "arrivals")
    parsed.write.partitionBy("arrival_date").parquet(staging_dir)
    partition_names = HadoopPath(spark, staging_dir).names()
    arrival_dates = [
        date.fromisoformat(name.removeprefix("arrival_date="))
        for name in partition_names
    ]
    return spark.read.schema(parsed.schema).parquet(staging_dir), arrival_dates


def _parse(records: DataFrame) -> DataFrame:
    """Parse records into views. Invalid records get a null `viewed_at` and keep their raw payload."""
    fields = F.col("fields")
    viewed_at = infer_view_timestamp(
        log_lines.field(fields, "access_time"), F.col("arrived_at")
    )
    timestamped = with_fields(records).withColumn(
        "viewed_at", F.when(log_lines.is_complete(fields), viewed_at)
    )
    return timestamped.select(
        *POSITION_KEY,
        "viewed_at",
        *(
            log_lines.field(fields, name).alias(name)
            for name in ("user_id", "topic", "url")
        ),
        F.when(F.col("viewed_at").isNull(), F.col("msg_value")).alias("msg_value"),
        F.to_date("arrived_at").alias("arrival_date"),
    )


def compacted_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the table of compacted views with all their columns, partitioned by view date."""
    return DatedTable(
        spark, path, f"{SCHEMAS['search_views']}, view_date date", "view_date"
    )


def compact_views(views: DataFrame, compacted: DatedTable) -> DataFrame:
    """Deduplicate `views` into `compacted`; return the `kept` and `dropped` row counts per date.

    Nothing is published unless each date's written row count equals its distinct `view_id` count.
    """
    dated_views = views.withColumn(
        "view_date", F.to_date(F.coalesce("viewed_at", "arrived_at"))
    )
    count_exprs = [
        F.count("*").alias("loaded"),
        F.count_distinct("view_id").alias("view_ids"),
    ]
    expected_counts = materialize(
        dated_views.groupBy("view_date").agg(*count_exprs), "archive-sizes"
    )

    def compare_counts(df: DataFrame) -> DataFrame:
        actual_counts = df.groupBy("view_date").agg(F.count("*").alias("kept"))
        return expected_counts.join(actual_counts, "view_date", "left")

    def validate_counts(written: DataFrame) -> None:
        mismatch = (
            compare_counts(written)
            .filter(~F.col("kept").eqNullSafe(F.col("view_ids")))
            .first()
        )
        if mismatch:
            raise ValueError(
                f"{mismatch.view_date} has {mismatch.kept} rows for {mismatch.view_ids} views"
            )

    compacted.replace_dates(dated_views.distinct(), validate_counts)
    dropped_count = (F.col("loaded") - F.col("kept")).alias("dropped")
    return compare_counts(compacted.read()).select("view_date", "kept", dropped_count)
