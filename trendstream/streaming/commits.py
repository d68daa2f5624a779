"""Offset commits per consumer group, published for consumer lag monitoring.

These commits are for monitoring only. A job always resumes from its checkpoint.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendstream.files import HadoopPath
from trendstream.operators.offsets import PARTITION_KEY
from trendstream.operators.parsing import filter_not_null
from trendstream.sinks.folder import FolderTable
from trendstream.sinks.table import Load, Table, empty_dataframe
from trendstream.sources.tables import SCHEMAS
from trendstream.streaming.runner import Job, Publisher, StreamSettings, start_batches
from trendstream.streaming.state import with_batch_time

_SCHEMA = SCHEMAS["offset_commits"]
_GROUP_NAME = re.compile(r"[A-Za-z0-9][\w.-]*", re.ASCII)


def checked_group_name(name: str) -> str:
    """Return `name` if it is valid as both a consumer group name and a folder name."""
    if not _GROUP_NAME.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain consumer group name")
    return name


@dataclass(frozen=True)
class ConsumerGroup:
    """A job's consumer group name and the `offset_commits` table it commits offsets to."""

    name: str
    commits: Table

    def commit(self, offsets_df: DataFrame, load: Load) -> None:
        """Append each broker partition's `next_offset`, once per `load`."""
        commit_metadata = {
            "consumer_group": F.lit(self.name),
            "committed_at": F.localtimestamp(),
        }
        self.commits.append(
            offsets_df.withColumns(commit_metadata).hint("rebalance"), load
        )


@dataclass(frozen=True)
class CommitFolder:
    """Offset commits for multiple jobs. Each group has a subfolder, so jobs can run concurrently."""

    spark: SparkSession
    path: str

    def group(self, name: str) -> ConsumerGroup:
        """Return the consumer group `name`, which commits to its subfolder."""
        path = f"{self.path.rstrip('/')}/{checked_group_name(name)}"
        return ConsumerGroup(name, FolderTable(self.spark, path, _SCHEMA))

    def read(self) -> DataFrame:
        """Read the offset commits of all consumer groups."""
        tables = (
            self.group(name).commits
            for name in HadoopPath(self.spark, self.path).names()
        )
        empty_df = empty_dataframe(self.spark, StructType.fromDDL(_SCHEMA))
        return reduce(DataFrame.union, (table.read() for table in tables), empty_df)


def start_running_aggregation(
    rows: DataFrame,
    key: str,
    aggregates: Sequence[Column],
    publish: Publisher,
    settings: StreamSettings,
    name: str,
    *,
    where: Column,
    group: ConsumerGroup | None,
    mode: str = "update",
    owns: Table | None = None,
) -> Job:
    """Call `start_batches` on the running `aggregates` per `key`, filtered by `where`.

    Aggregates may use `batch_time`, and `touched` indicates whether the key appeared in the batch.
    If `group` is given, it commits offsets after `publish` has written the batch. The offsets come
    from the same aggregation, so `rows` must contain every record, including those with a null key.
    """
    rows = with_batch_time(rows)
    aggregates = [
        *aggregates,
        (F.max("batch_time") >= F.current_timestamp()).alias("touched"),
    ]
    if group is None:
        totals = rows.groupBy(key).agg(*aggregates).filter(where)
        return start_batches(totals, publish, settings, name, mode=mode, owns=owns)

    def publish_and_commit(batch_df: DataFrame, load: Load) -> None:
        results_df = batch_df.filter(F.col("feed").isNull() & where)
        if not results_df.isEmpty():
            publish(results_df, load)
        offsets_df = filter_not_null(batch_df, "feed").filter("touched")
        if not offsets_df.isEmpty():
            group.commit(offsets_df, load)

    next_offset = (F.max("msg_offset") + 1).alias("next_offset")
    totals = rows.groupingSets([[key], PARTITION_KEY], key, *PARTITION_KEY).agg(
        *aggregates, next_offset
    )
    return start_batches(
        totals, publish_and_commit, settings, name, mode=mode, owns=owns
    )
