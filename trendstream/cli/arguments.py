"""Argument types and options shared by CLI commands."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from trendstream.sinks.database import DatabaseTable
from trendstream.sinks.folder import FolderTable
from trendstream.sinks.table import Table

Command = Callable[[SparkSession, Namespace], None]

# Registers a subcommand from its name, summary and handler, and returns its parser.
AddCommand = Callable[[str, str, Command], ArgumentParser]


def add_table_arguments(parser: ArgumentParser, *, database: bool) -> None:
    """Add `--table`, plus the JDBC options if `database` is true."""
    parser.add_argument("--table", required=True, type=text, help="the table's folder")
    if database:
        add_database_arguments(
            parser, "makes --table the name of a table in this database"
        )


def add_database_arguments(parser: ArgumentParser, url_help: str) -> None:
    """Add the JDBC connection options."""
    parser.add_argument("--jdbc-url", help=url_help)
    parser.add_argument(
        "--jdbc-properties",
        type=_read_settings_file,
        metavar="FILE",
        help="a file of KEY=VALUE lines, such as user and password",
    )


def open_table(spark: SparkSession, args: Namespace, name: str, schema: str) -> Table:
    """Open `name` as a database table if `--jdbc-url` is set, otherwise as a file-based table."""
    if args.jdbc_url:
        return DatabaseTable(spark, args.jdbc_url, name, schema, args.jdbc_properties)
    return FolderTable(spark, name, schema)


def positive(value: str) -> int:
    """Parse a positive integer."""
    if not value.isdecimal() or int(value) < 1:
        raise ArgumentTypeError(f"{value!r} is not a positive whole number")
    return int(value)


def text(value: str) -> str:
    """Validate that a string is not blank and return it unchanged."""
    if not value.strip():
        raise ArgumentTypeError("must not be empty")
    return value


def setting(pair: str) -> tuple[str, str]:
    """Parse a `KEY=VALUE` pair. Errors omit the input because it may contain a password."""
    key, separator, value = pair.partition("=")
    if not separator or not key.strip():
        raise ArgumentTypeError("settings must have the form KEY=VALUE")
    return key.strip(), value.strip()


def _read_settings_file(path: str) -> dict[str, str]:
    try:
        lines = [
            line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
        ]
    except OSError as error:
        raise ArgumentTypeError(f"cannot read {path}: {error.strerror}") from error
    return dict(setting(line) for line in lines if line and not line.startswith("#"))
