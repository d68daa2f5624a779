"""Materialize, checkpoint and cache results for reuse, in ways that tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from trendstream.files import HadoopPath
from trendstream.session import SHUFFLE_PARTITIONS, shared_folder, work_folder

MIN_PARTITION_ROWS = 20_000


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the shared work directory and read them back.

    This truncates the lineage. Unlike a checkpoint, it also gives the optimizer accurate size
    statistics and allows column pruning in downstream steps.
    """
    return write_and_read(rows, work_folder(rows.sparkSession, label))


class TempTables:
    """Context manager for an iterative job's temporary tables. Deletes any that remain on exit."""

    def __init__(self) -> None:
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> TempTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._paths)

    def materialize(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize `rows` as a temporary table that must not be read after the context exits."""
        path = work_folder(rows.sparkSession, label)
        table = write_and_read(rows, path)
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the files of `tables`, which must come from `materialize` and no longer be in use."""
        for table in tables:
            HadoopPath(table.sparkSession, self._paths.pop(table)).remove()

    def replace(self, old_table: DataFrame, rows: DataFrame, label: str) -> DataFrame:
        """Materialize `rows`, which may depend on `old_table`, then release `old_table`."""
        table = self.materialize(rows, label)
        self.release(old_table)
        return table


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to `path`, which must not exist, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, preserving partitioning and sort order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Cache `rows` until exit; yield them coalesced to `max_useful_partitions`, and the row count.

    The cache is populated eagerly so that Spark has accurate size statistics when planning joins.
    Partitions lost to an executor failure are recomputed.
    """
    rows.persist()
    try:
        row_count = rows.count()
        yield rows.coalesce(max_useful_partitions(row_count)), row_count
    finally:
        rows.unpersist()


def max_useful_partitions(row_count: int) -> int:
    """Return the maximum useful number of partitions for `row_count` rows.

    Spark does not coalesce small cached partitions. Without this cap, a small batch on a large
    cluster would run as thousands of tasks and produce thousands of small files.
    """
    return row_count // MIN_PARTITION_ROWS + 1


def repartition_and_sort(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort a materialized table by `keys`, using at most `max_useful_partitions`."""
    shuffle_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    num_partitions = min(max_useful_partitions(rows.count()), shuffle_partitions)
    return rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
