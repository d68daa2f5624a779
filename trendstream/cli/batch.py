"""Batch CLI commands: reports, lookups, checks, imports, backfills and predefined queries."""

from __future__ import annotations

import inspect
import json
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trendstream import catalog
from trendstream.cli.arguments import (
    AddCommand,
    add_database_arguments,
    add_table_arguments,
    open_table,
    positive,
    text,
)
from trendstream.plans.audits import broker, widths
from trendstream.plans.dashboard import reports, stored_tables
from trendstream.plans.ingest import archive, daily_tables
from trendstream.sinks.database import read_column_limits
from trendstream.sinks.folder import KEPT_VERSIONS, outdated_paths
from trendstream.sources.log_files import read_rolled_logs
from trendstream.sources.tables import read_hour_table, read_records, read_table
from trendstream.streaming.commits import CommitFolder
from trendstream.streaming.dashboard import Dashboard
from trendstream.streaming.hours import HOURS_SCHEMA
from trendstream.streaming.topics import TOPIC_SET_SCHEMA, TOTALS_SCHEMA


def add_commands(add_command: AddCommand) -> None:
    """Register the batch subcommands."""
    report = add_command(
        "report", "Print a JSON report, or all three of a dashboard.", _run_report
    )
    report.add_argument(
        "report", choices=["total-topics", "top-topics", "hour-views", "dashboard"]
    )
    report.add_argument(
        "--date", type=date.fromisoformat, help="the date shown (default: today)"
    )
    add_table_arguments(report, database=True)

    lookup = add_command(
        "lookup-hour", "Look up hours in an hour job's table.", _run_lookup_hour
    )
    lookup.add_argument(
        "hours", nargs="+", metavar="HOUR", help="such as 07 or default"
    )
    add_table_arguments(lookup, database=True)

    lag = add_command(
        "lag", "Show how far the jobs are behind the retained records.", _run_lag
    )
    lag.add_argument(
        "--commits", required=True, type=text, help="the jobs' --commit-to folder"
    )

    check = add_command(
        "check-widths", "Say which columns of old tables to widen.", _run_check_widths
    )
    check.add_argument(
        "--misfits", required=True, type=text, help="a new folder for such keys"
    )
    add_database_arguments(check, "take the limits from the tables in this database")
    for name in widths.KEY_COLUMNS:
        check.add_argument(
            f"--{name}-table", default=name, help="its name in the database"
        )

    outdated = add_command(
        "outdated", "List the files that a table no longer needs.", _run_outdated
    )
    outdated.add_argument(
        "--keep", type=positive, default=KEPT_VERSIONS, help="versions to keep"
    )
    add_table_arguments(outdated, database=False)

    import_cmd = add_command(
        "import", "Fill a job's empty table with what earlier runs left.", _run_import
    )
    import_cmd.add_argument(
        "name", choices=["known_topics", "stored_top_topics", "stored_hour_views"]
    )
    add_table_arguments(import_cmd, database=True)

    archive_cmd = add_command(
        "archive", "Load the records that the view archive lacks.", _run_archive
    )
    add_table_arguments(archive_cmd, database=False)

    backfill = add_command(
        "backfill", "Rebuild views per day and hour from text logs.", _run_backfill
    )
    backfill.add_argument(
        "--logs", required=True, type=text, help="folder of rolled log files"
    )
    add_table_arguments(backfill, database=False)

    query = add_command("query", "Run a ready-made query on a data folder.", _run_query)
    query_names = sorted(catalog.queries())
    query.add_argument(
        "name", choices=query_names, metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "--output", help="a new folder for the result (default: print 20 rows)"
    )
    query.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="for learned jobs: learn from before this date",
    )
    query.add_argument("--hours", nargs="+", metavar="HOUR", help="for lookup_hour")
    query.add_argument(
        "--date",
        dest="report_date",
        type=date.fromisoformat,
        help="for reports (default: today)",
    )

    for command in (lag, check, import_cmd, archive_cmd, query):
        command.add_argument("--data", required=True, type=text, help="the data folder")


def _run_report(spark: SparkSession, args: Namespace) -> None:
    if args.report == "total-topics":
        topic_set_table = open_table(spark, args, args.table, TOPIC_SET_SCHEMA)
        report_df = reports.total_topics_report(topic_set_table.read())
    elif args.report == "top-topics":
        ranking_table = open_table(spark, args, args.table, TOTALS_SCHEMA)
        report_df = reports.top_topics_report(ranking_table.read(), args.date)
    elif args.report == "hour-views":
        hours_table = open_table(spark, args, args.table, HOURS_SCHEMA)
        report_df = reports.hour_views_report(hours_table.read())
    else:
        report_df = Dashboard(spark, args.table).published_reports().orderBy("panel")
    for row in report_df.collect():
        print(row.report)


def _run_lookup_hour(spark: SparkSession, args: Namespace) -> None:
    hour_views_df = open_table(spark, args, args.table, HOURS_SCHEMA).read()
    _print_rows(stored_tables.lookup_hours(hour_views_df, args.hours))


def _run_lag(spark: SparkSession, args: Namespace) -> None:
    commits_df = CommitFolder(spark, args.commits).read()
    _print_rows(broker.consumer_lag(read_records(spark, args.data), commits_df))


def _run_check_widths(spark: SparkSession, args: Namespace) -> None:
    limits = widths.NARROW_LIMITS
    if args.jdbc_url:
        table_names = {"topics": args.topics_table, "hours": args.hours_table}
        limits = {
            table: read_column_limits(spark, args.jdbc_url, name, args.jdbc_properties)
            for table, name in table_names.items()
        }
    records_df = read_records(spark, args.data)
    totals_df = read_table(spark, args.data, "topic_totals")
    _print_rows(widths.check_table_widths(records_df, totals_df, limits, args.misfits))


def _run_outdated(spark: SparkSession, args: Namespace) -> None:
    for path in outdated_paths(spark, args.table, args.keep):
        print(path)


def _print_rows(df: DataFrame) -> None:
    """Collect a small DataFrame and print its sorted rows as JSON Lines."""
    for row in df.orderBy(df.columns).collect():
        print(json.dumps(row.asDict(), ensure_ascii=False, default=str))


def _run_import(spark: SparkSession, args: Namespace) -> None:
    read_source = read_hour_table if args.name == "stored_hour_views" else read_table
    source_df = read_source(spark, args.data, args.name)
    table = open_table(spark, args, args.table, source_df.schema.toDDL())
    if not table.read().isEmpty():
        raise SystemExit(f"{args.table} is not empty")
    table.append(source_df)


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    views_table = archive.archive_table(spark, args.table)
    rejects_table = archive.rejects_table(spark, f"{args.table.rstrip('/')}_rejects")
    archive.archive_records(read_records(spark, args.data), views_table, rejects_table)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    table = daily_tables.daily_hours_table(spark, args.table)
    daily_tables.backfill_hours(read_rolled_logs(spark, args.logs), table)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    query = catalog.queries()[args.name]
    query_params = inspect.signature(query).parameters
    for name in ("cutoff", "hours"):
        if (name in query_params) != (getattr(args, name) is not None):
            raise SystemExit(
                f"{args.name} {'needs' if name in query_params else 'takes no'} --{name}"
            )
    kwargs = {
        n: getattr(args, n)
        for n in ("cutoff", "hours", "report_date")
        if n in query_params
    }
    result_df = query(spark, args.data, **kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
