"""Streaming job that builds the dashboard's three reports from the raw stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions import log_lines
from trendstream.operators.parsing import filter_not_null, with_fields
from trendstream.operators.ranking import validate_ranking_limit
from trendstream.plans.dashboard import reports
from trendstream.sinks.folder import FolderTable
from trendstream.sinks.table import Load
from trendstream.streaming.hours import HOURS_SCHEMA
from trendstream.streaming.runner import Job, StreamSettings, start_batches
from trendstream.streaming.state import is_new, with_batch_time
from trendstream.streaming.topics import (
    DEFAULT_PLACES,
    TOPIC_SET_SCHEMA,
    TOTALS_SCHEMA,
    update_ranking,
)

_REPORT_MEMBERS = (
    "totalTopics bigint, topics array<string>, topicsTimes array<bigint>, "
    "hourList array<string>, topicNumList array<bigint>"
)


class Dashboard:
    """The dashboard's tables, stored under one base path.

    `reports` has one row of JSON per panel. The three rows are published as one version of that
    table, so a reader never combines reports from different batches.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.ranking = FolderTable(spark, f"{base_path}/ranking", TOTALS_SCHEMA)
        self.hours = FolderTable(spark, f"{base_path}/hours", HOURS_SCHEMA)
        self.topic_set = FolderTable(spark, f"{base_path}/topic_set", TOPIC_SET_SCHEMA)
        self.reports = FolderTable(
            spark, f"{base_path}/reports", "panel string, report string"
        )

    def build_reports(self, report_date: date | None = None) -> DataFrame:
        """Build the three reports from the current table contents."""
        return _build_reports(
            self.topic_set.read(), self.ranking.read(), self.hours.read(), report_date
        )

    def published_reports(self) -> DataFrame:
        """Return the last completed batch's reports, or empty reports before the first batch."""
        if self.reports.loads():
            return self.reports.read()
        return _build_reports(
            *(t.read().limit(0) for t in (self.topic_set, self.ranking, self.hours))
        )

    def read(self) -> DataFrame:
        """Return the published reports as rows of `panel`, `label` and `amount`."""
        report = F.col("members")
        entries = F.coalesce(
            _entries(report["topics"], report["topicsTimes"]),
            _entries(report["hourList"], report["topicNumList"]),
            _entries(F.array(F.lit("totalTopics")), F.array(report["totalTopics"])),
        )
        report_struct = F.from_json("report", _REPORT_MEMBERS)
        parsed_df = self.published_reports().withColumn("members", report_struct)
        return parsed_df.select("panel", F.inline(entries))


def start_dashboard(
    records: DataFrame,
    settings: StreamSettings,
    dashboard: Dashboard,
    places: int = DEFAULT_PLACES,
) -> Job:
    """Keep the ranking, the hourly table, the topic set and their reports up to date.

    Topics and hours are counted in one aggregation, so each line is read and split only once.
    """
    settings.pin(records.sparkSession, "places", validate_ranking_limit(places))
    fields = F.col("fields")
    totals_df = (
        with_batch_time(with_fields(records))
        .select(
            log_lines.field(fields, "topic").alias("topic"),
            log_lines.extract_validated_hour(fields).alias("hour"),
            log_lines.weight(fields).alias("weight"),
            "batch_time",
        )
        .groupingSets([["topic"], ["hour"]], "topic", "hour")
        .agg(F.count("*").alias("times"), F.sum("weight").alias("weight"), is_new())
    )

    def write_batch(updates_df: DataFrame, load: Load) -> None:
        topics_df = filter_not_null(updates_df, "topic")
        ranking_df = update_ranking(
            dashboard.ranking.read(), topics_df.select("topic", "times"), places
        )
        hours_df = filter_not_null(updates_df, "hour").select(
            "hour", F.col("weight").alias("times")
        )
        dashboard.ranking.replace(ranking_df, load)
        dashboard.topic_set.append(topics_df.filter("is_new"), load)
        dashboard.hours.upsert(hours_df, ["hour"], load)
        dashboard.reports.replace(dashboard.build_reports(), load)

    return start_batches(
        totals_df, write_batch, settings, "dashboard", owns=dashboard.ranking
    )


def _build_reports(
    topics_df: DataFrame,
    ranking_df: DataFrame,
    hours_df: DataFrame,
    report_date: date | None = None,
) -> DataFrame:
    return (
        _panel_row("total", reports.total_topics_report(topics_df))
        .union(_panel_row("top", reports.top_topics_report(ranking_df, report_date)))
        .union(_panel_row("hours", reports.hour_views_report(hours_df)))
    )


def _panel_row(name: str, report_df: DataFrame) -> DataFrame:
    return report_df.select(F.lit(name).alias("panel"), "report")


def _entries(labels: Column, amounts: Column) -> Column:
    return F.arrays_zip(labels, amounts).cast(
        "array<struct<label: string, amount: bigint>>"
    )
