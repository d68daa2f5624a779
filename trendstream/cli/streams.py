"""CLI commands for running streaming jobs and displaying their output."""

from __future__ import annotations

import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trendstream.cli.arguments import (
    AddCommand,
    add_table_arguments,
    open_table,
    positive,
    setting,
    text,
)
from trendstream.sources import streams
from trendstream.sources.tables import SCHEMAS
from trendstream.streaming import (
    alerts,
    commits,
    dashboard,
    delivery,
    heavy_topics,
    hours,
    topics,
    visits,
    windows,
)
from trendstream.streaming.runner import Job, StreamSettings


@dataclass(frozen=True)
class _StreamCommand:
    """CLI subcommand definition for a streaming job."""

    summary: str
    start: Callable[..., Job]
    # The output schema if the job supports a database sink, otherwise a file sink factory.
    output: str | Callable[[SparkSession, str], Any]
    # Flags from `_JOB_OPTIONS` that the command accepts.
    options: tuple[str, ...] = ()
    reads: str = "log_records"
    # Whether the job can commit offsets under a consumer group.
    has_group: bool = False

    @property
    def takes_database(self) -> bool:
        return isinstance(self.output, str)


_STREAM_COMMANDS = {
    "top-topics": _StreamCommand(
        "Keep the ranking of the most viewed topics, and the set of all topics.",
        topics.start_top_topics,
        topics.TOTALS_SCHEMA,
        ("--top", "--topic-set"),
        has_group=True,
    ),
    "topic-set": _StreamCommand(
        "Keep the set of all topics.", topics.start_topic_set, topics.TOPIC_SET_SCHEMA
    ),
    "hour-views": _StreamCommand(
        "Keep the views per cleaned hour of day.",
        hours.start_hour_views,
        hours.HOURS_SCHEMA,
        has_group=True,
    ),
    "hour-history": _StreamCommand(
        "Append the views per uncleaned hour after each batch.",
        hours.start_hour_history,
        hours.HISTORY_SCHEMA,
        has_group=True,
    ),
    "dashboard": _StreamCommand(
        "Keep the dashboard's tables and its three reports.",
        dashboard.start_dashboard,
        dashboard.Dashboard,
        ("--top",),
    ),
    "topic-totals": _StreamCommand(
        "Keep every topic's total.", topics.start_topic_totals, topics.totals_table
    ),
    "topic-count": _StreamCommand(
        "Keep the exact number of topics.",
        topics.start_topic_count,
        topics.topic_count_table,
    ),
    "land-lines": _StreamCommand(
        "Store the records as text lines.", delivery.start_landing, delivery.LandedLines
    ),
    "exactly-once-totals": _StreamCommand(
        "Keep topic totals that ignore redelivered records.",
        delivery.start_exactly_once_totals,
        delivery.summed_totals_table,
    ),
    "take-over": _StreamCommand(
        "Count topics from where a consumer group left off; positions go to <table>_positions.",
        delivery.start_totals_from,
        topics.totals_table,
        ("--consumer-group", "--commits", "--retained"),
    ),
    "heavy-topics": _StreamCommand(
        "Track the dominant topics with bounded state.",
        heavy_topics.start_heavy_topics,
        heavy_topics.heavy_topics_table,
    ),
    "sliding-top-topics": _StreamCommand(
        "Rank the last hour's topics every quarter hour.",
        windows.start_sliding_top_topics,
        windows.sliding_rankings_table,
        ("--top",),
    ),
    "feed-health": _StreamCommand(
        "Watch feeds for silence and malformed lines.",
        windows.start_feed_health,
        windows.feed_health_table,
    ),
    "new-topic-alerts": _StreamCommand(
        "Report topics that were never seen before.",
        alerts.start_new_topic_alerts,
        alerts.new_topics_table,
        ("--known-topics",),
    ),
    "burst-alerts": _StreamCommand(
        "Report topics whose views jump.",
        alerts.start_burst_alerts,
        alerts.bursts_table,
    ),
    "milestones": _StreamCommand(
        "Record when topics reach 10, 100, 1,000 views and so on.",
        alerts.start_milestones,
        alerts.milestones_table,
    ),
    "hourly-audience": _StreamCommand(
        "Keep views, users and topics per hour of click time.",
        windows.start_hourly_audience,
        windows.audience_table,
        reads="search_views",
    ),
    "user-sessions": _StreamCommand(
        "Keep each user's sessions.",
        visits.start_user_sessions,
        visits.sessions_table,
        reads="search_views",
    ),
    "follow-up-clicks": _StreamCommand(
        "Match first clicks with the clicks that follow them.",
        visits.start_follow_up_clicks,
        visits.follow_ups_table,
        reads="search_views",
    ),
}

_JOB_OPTIONS = {
    "--top": {
        "type": positive,
        "default": topics.DEFAULT_PLACES,
        "help": "places in the ranking",
    },
    "--topic-set": {
        "type": text,
        "help": "the table of all topics (default: <table>_topics)",
    },
    "--known-topics": {
        "type": text,
        "required": True,
        "help": "Parquet table of known_topics",
    },
    "--consumer-group": {
        "type": text,
        "required": True,
        "help": "the group to take over from",
    },
    "--commits": {
        "type": text,
        "required": True,
        "help": "Parquet table of offset_commits",
    },
    "--retained": {
        "type": text,
        "required": True,
        "help": "Parquet table of log_records so far",
    },
}


def add_commands(add_command: AddCommand) -> None:
    """Register a subcommand for each streaming job, plus `show`."""
    for name, command in _STREAM_COMMANDS.items():
        _add_arguments(add_command(name, command.summary, _run_stream), command)

    show = add_command(
        "show", "Print rows of the table that a streaming job keeps.", _show_output
    )
    show.add_argument(
        "job", choices=_STREAM_COMMANDS, metavar="JOB", help="the job's command"
    )
    show.add_argument(
        "--rows", type=positive, default=20, help="rows to print (default: 20)"
    )
    add_table_arguments(show, database=True)


def _add_arguments(parser: ArgumentParser, command: _StreamCommand) -> None:
    trigger = parser.add_mutually_exclusive_group(required=True)
    trigger.add_argument("--interval", type=positive, help="seconds between batches")
    trigger.add_argument(
        "--once", action="store_true", help="take what has arrived, then stop"
    )
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--input", type=text, help=f"Parquet file or folder of {command.reads}"
    )
    if command.reads == "log_records":
        source.add_argument(
            "--kafka", type=text, metavar="SERVERS", help="Kafka brokers"
        )
        parser.add_argument(
            "--feeds", required=True, type=streams.parse_feeds, help="such as web,app"
        )
    else:
        parser.set_defaults(kafka=None, feeds=None)
    parser.add_argument(
        "--source-option",
        action="append",
        default=[],
        type=setting,
        metavar="KEY=VALUE",
        help="an option of Spark's source, such as maxOffsetsPerTrigger; may be repeated",
    )
    parser.add_argument(
        "--checkpoint", required=True, type=text, help="folder for the job's state"
    )
    for option in command.options:
        parser.add_argument(option, **_JOB_OPTIONS[option])
    if command.has_group:
        parser.add_argument(
            "--commit-to", type=text, help="folder to publish read positions in"
        )
        parser.add_argument(
            "--group",
            type=commits.checked_group_name,
            help="the consumer group that commits (default: the command, with _ for -)",
        )
    add_table_arguments(parser, database=command.takes_database)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    command = _STREAM_COMMANDS[args.command]
    parameters = _build_job_parameters(spark, args)
    options = dict(args.source_option)
    if args.kafka:
        if "start" in parameters:
            options.setdefault(
                "startingOffsets", streams.kafka_offsets(parameters["start"])
            )
        stream_df = streams.stream_kafka(spark, args.kafka, args.feeds, options)
    else:
        stream_df = streams.stream_files(
            spark, args.input, SCHEMAS[command.reads], options
        )
        if args.feeds:
            stream_df = streams.subscribe(stream_df, args.feeds)
    settings = StreamSettings(args.checkpoint, args.interval)
    _await_termination(
        command.start(
            stream_df, settings, _create_output(spark, args, command), **parameters
        )
    )


def _await_termination(job: Job) -> None:
    """Wait for the job to finish, shutting it down gracefully on SIGINT or SIGTERM."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        job.wait(stop_requested)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _build_job_parameters(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments from its job-specific CLI options."""

    def read_parquet(path: str, table_name: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[table_name]).parquet(path)

    table_prefix = args.table.rstrip("/")
    parameters = {}
    if "top" in args:
        parameters["places"] = args.top
    if "topic_set" in args:
        name = args.topic_set or f"{table_prefix}_topics"
        parameters["topic_set"] = open_table(spark, args, name, topics.TOPIC_SET_SCHEMA)
    if "commit_to" in args and args.commit_to:
        name = args.group or args.command.replace("-", "_")
        parameters["group"] = commits.CommitFolder(spark, args.commit_to).group(name)
    if "known_topics" in args:
        parameters["known_topics"] = read_parquet(args.known_topics, "known_topics")
    if "consumer_group" in args:
        commits_df = read_parquet(args.commits, "offset_commits")
        retained_df = read_parquet(args.retained, "log_records")
        start_offsets_df = delivery.takeover_positions(
            commits_df, retained_df, args.consumer_group
        )
        parameters["start"] = streams.subscribe(start_offsets_df, args.feeds)
        parameters["positions"] = delivery.positions_table(
            spark, f"{table_prefix}_positions"
        )
    return parameters


def _show_output(spark: SparkSession, args: Namespace) -> None:
    _create_output(spark, args, _STREAM_COMMANDS[args.job]).read().show(
        args.rows, truncate=False
    )


def _create_output(
    spark: SparkSession, args: Namespace, command: _StreamCommand
) -> Any:
    if command.takes_database:
        return open_table(spark, args, args.table, command.output)
    return command.output(spark, args.table)
