"""Run a streaming job, read what it published, or run a batch job."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from trendstream.cli import batch, streams
from trendstream.cli.arguments import Command
from trendstream.session import build_session
from trendstream.sinks.database import validate_table_name


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit before starting Spark if the arguments are invalid."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.jdbc_url and "table" in args:
        try:
            validate_table_name(args.table)
        except ValueError as error:
            parser.error(str(error))
    args.run(build_session(f"trendstream {args.command}"), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = ArgumentParser(prog="trendstream", description=__doc__)
    parser.set_defaults(jdbc_url=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, summary: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    streams.add_commands(add_command)
    batch.add_commands(add_command)
    return parser
