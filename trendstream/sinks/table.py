"""Storage-independent interface and helpers for result tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Load(NamedTuple):
    """Idempotency key for a write, which lets a table distinguish a replay from new data.

    Streams use increasing batch numbers. A one-off load needs only a unique `source`.
    """

    source: str
    number: int = 0


class Table(Protocol):
    """A table whose writes are atomic and idempotent per `Load`."""

    def read(self) -> DataFrame:
        """Read the current rows. The result is empty before the first write."""

    def has(self, load: Load | None) -> bool:
        """Return whether `load` has already been committed."""

    def loads(self) -> dict[str, int]:
        """Return the highest committed load number for each source."""

    def limits(self) -> dict[str, int]:
        """Return the maximum text length or numeric value of each bounded column."""

    def replace(self, rows: DataFrame, load: Load | None = None) -> None:
        """Overwrite the table with `rows`."""

    def append(self, rows: DataFrame, load: Load | None = None) -> None:
        """Append `rows` to the table."""

    def add_missing(
        self, rows: DataFrame, key: Sequence[str], load: Load | None = None
    ) -> None:
        """Insert the rows whose key is not already in the table."""

    def upsert(
        self, rows: DataFrame, key: Sequence[str], load: Load | None = None
    ) -> None:
        """Update existing rows that match on `key` and insert the unmatched input rows."""


def check_widths(*tables: Table, **required_limits: int) -> None:
    """Raise if a bounded column is missing from `required_limits` or is narrower than required.

    A value that does not fit would fail its batch, and would do so again after every restart.
    """
    narrow_columns = [
        f"{name} in {table} (up to {limit})"
        for table in tables
        for name, limit in table.limits().items()
        if limit < required_limits.get(name, math.inf)
    ]
    if narrow_columns:
        raise ValueError(
            f"widen these columns to unbounded text or BIGINT: {', '.join(narrow_columns)}"
        )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` by name and cast them to its types, dropping all others."""
    return rows.select([F.col(column.name).cast(column.dataType) for column in schema])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(null_columns).limit(0)
