"""The ready-made queries by name, and the SQL statements that define their results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "trendstream.streaming",
    "trendstream.plans.dashboard",
    "trendstream.plans.ingest",
    "trendstream.plans.audits",
    "trendstream.plans.trends",
    "trendstream.plans.search",
    "trendstream.plans.audience",
    "trendstream.plans.sketches",
    "trendstream.plans.graphs",
    "trendstream.plans.learning",
)


def queries() -> dict[str, Query]:
    """Every function of a session and a data folder that the `queries` modules define."""
    modules = (import_module(f"{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def definitions() -> dict[str, str]:
    """For the queries that have one, a DuckDB statement over the same tables with the same result.

    They are written to be read, not to scale, and serve as an independent check of the jobs.
    """
    return {
        file.name.removesuffix(".sql"): _prepend_log_lines_cte(
            file.read_text(encoding="utf-8")
        )
        for package in _PACKAGES
        for file in sorted(
            resources.files(package).iterdir(), key=lambda file: file.name
        )
        if file.name.endswith(".sql")
    }


def _prepend_log_lines_cte(statement: str) -> str:
    """Put the definition of the parsed `log_lines` in front of a statement that uses them."""
    if "log_lines" not in statement:
        return statement
    log_lines = resources.files("trendstream.functions").joinpath("log_lines.sql")
    return f"WITH log_lines AS (\n{log_lines.read_text(encoding='utf-8')})\nFROM (\n{statement})"
