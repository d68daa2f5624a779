"""Versioned result tables stored as Parquet in a folder.

Overwriting a Parquet folder exposes a missing or partial table to readers, and appending to one
duplicates a replayed batch. Each write therefore goes to a new subfolder, a *segment*, and then
commits a small *version* file that lists the table's segments and the loads they contain:

    <table>/data/segment=0000000007-<random>/part-*.parquet
    <table>/versions/0000000007.json

A write that fails before this commit leaves the table unchanged. Only one writer at a time is
supported per table.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trendstream.files import HadoopPath
from trendstream.operators.changes import find_new_rows, apply_upsert
from trendstream.operators.ranking import top_per_group
from trendstream.sinks.table import Load, empty_dataframe, conform_to_schema

# A version stays readable until the writer has committed this many newer ones.
KEPT_VERSIONS = 100

# This many segments of one tier are compacted into one segment of the next, so a streaming sink
# keeps its file count low and rewrites each row only a logarithmic number of times.
SEGMENTS_PER_TIER = 16


@dataclass(frozen=True)
class _Version:
    number: int = 0
    # Segment folders under `data`, oldest first, mapped to their compaction tier.
    segments: dict[str, int] = field(default_factory=dict)
    # Highest committed load number for each source.
    loads: dict[str, int] = field(default_factory=dict)

    def has(self, load: Load | None) -> bool:
        return load is not None and self.loads.get(load.source, -1) >= load.number


class _VersionedFolder:
    """Base class for folder tables that writes, commits and reads segments.

    If `sorted_by` is given, files are sorted by that column, so readers that filter on it can skip
    most files and most pages within the remaining files.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sorted_by: str | None = None
    ) -> None:
        self.path = path
        self._sorted_by = sorted_by
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._data = HadoopPath(spark, f"{path}/data")
        self._versions = HadoopPath(spark, f"{path}/versions")
        self._own_versions: deque[_Version] = deque()
        self._own_segments: set[str] = set()

    def has(self, load: Load | None) -> bool:
        """Return whether `load` has already been committed."""
        return self._current().has(load)

    def loads(self) -> dict[str, int]:
        """Return the highest committed load number for each source."""
        return dict(self._current().loads)

    def is_unwritten(self) -> bool:
        """Return whether the table has no committed segments, without reading any rows."""
        return not self._current().segments

    def limits(self) -> dict[str, int]:
        """Return an empty dict, as folder tables have no column limits."""
        return {}

    def read(self) -> DataFrame:
        """Read the current version, which is empty before the first write."""
        return self._scan(list(self._current().segments)).drop("segment")

    def _current(self) -> _Version:
        if self._own_versions:
            latest = self._own_versions[-1]
            if not (self._versions / _version_name(latest.number + 1)).exists():
                return latest
        version_files = self._versions.names()
        if not version_files:
            return _Version()
        return _Version(**json.loads((self._versions / version_files[-1]).read_text()))

    def _scan(self, segments: Sequence[str]) -> DataFrame:
        schema = StructType([*self._schema, StructField("segment", StringType())])
        if not segments:
            return empty_dataframe(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", str(self._data))
        return reader.parquet(*(f"{self._data}/{segment}" for segment in segments))

    def _write(self, rows: DataFrame, base: _Version, *partition_by: str) -> str:
        """Write an uncommitted segment and return its name. Names sort in version order."""
        segment = f"segment={base.number + 1:010d}-{uuid.uuid4().hex}"
        rows = conform_to_schema(rows, self._schema)
        if self._sorted_by:
            rows = rows.sortWithinPartitions(self._sorted_by)
        rows.write.partitionBy(*partition_by).parquet(f"{self._data}/{segment}")
        self._own_segments.add(segment)
        return segment

    def _add(self, rows: DataFrame, load: Load | None) -> None:
        """Commit a new segment, compacting the latest segments into it if their tier is full."""
        base = self._current()
        if base.has(load):
            return
        retained, tier = dict(base.segments), 0
        while list(retained.values()).count(tier) >= SEGMENTS_PER_TIER - 1:
            retained = {
                name: level for name, level in retained.items() if level != tier
            }
            tier += 1
        if to_compact := [name for name in base.segments if name not in retained]:
            rows = self._combine(self._scan(to_compact), rows, whole_table=not retained)
            if self._sorted_by:
                rows = rows.repartitionByRange(
                    self._sorted_by, F.xxhash64(*self._schema.names)
                )
            else:
                rows = rows.hint("rebalance")
        self._publish(base, retained | {self._write(rows, base): tier}, load)

    def _combine(
        self, existing_df: DataFrame, new_df: DataFrame, whole_table: bool
    ) -> DataFrame:
        return existing_df.drop("segment").unionByName(
            new_df.select(self._schema.names)
        )

    def _publish(
        self, base: _Version, segments: dict[str, int], load: Load | None
    ) -> None:
        loads = base.loads | ({load.source: load.number} if load else {})
        version = _Version(base.number + 1, segments, loads)
        self._versions.publish_text(
            _version_name(version.number), json.dumps(asdict(version))
        )
        self._own_versions.append(version)
        if len(self._own_versions) > KEPT_VERSIONS:
            self._retire_oldest()

    def _retire_oldest(self) -> None:
        """Delete an expired version and its unreferenced segments, if this instance wrote them."""
        expired = self._own_versions.popleft()
        (self._versions / _version_name(expired.number)).remove()
        unreferenced = expired.segments.keys() - self._own_versions[0].segments.keys()
        for segment in unreferenced & self._own_segments:
            (self._data / segment).remove()
            self._own_segments.remove(segment)


class FolderTable(_VersionedFolder):
    """A general-purpose `Table` stored in a folder."""

    def replace(self, rows: DataFrame, load: Load | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        base = self._current()
        if not base.has(load):
            self._publish(base, {self._write(rows, base): 0}, load)

    def append(self, rows: DataFrame, load: Load | None = None) -> None:
        """Append `rows` to the table."""
        self._add(rows, load)

    def add_missing(
        self, rows: DataFrame, key: Sequence[str], load: Load | None = None
    ) -> None:
        """Insert the rows whose key is not already in the table."""
        self._add(find_new_rows(rows, self.read(), key), load)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], load: Load | None = None
    ) -> None:
        """Upsert `rows` by rewriting the whole table. Use `KeyedTable` for large tables."""
        self.replace(apply_upsert(self.read(), rows, key), load)


class KeyedTable(_VersionedFolder):
    """A large merge-on-read table with one row per key. Write cost scales with the changed rows.

    Segments store only the changed rows, and reads return the latest row for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        sorted_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, f"{schema}, removed boolean", sorted_by)
        self.key = list(key)

    def read(
        self, among: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally restricted to the keys in `among`.

        `among` must contain only key columns. If it is small, Spark broadcasts it and the rest of
        the table is never shuffled. `where` is pushed down to the scan, before deduplication, so
        once it is true for a key it must stay true for all later versions of that row.
        """
        segments = list(self._current().segments)
        rows = self._scan(segments)
        if where is not None:
            rows = rows.filter(where)
        if among is not None:
            rows = rows.join(among, among.columns, "left_semi").select(rows.columns)
        if len(segments) > 1:
            rows = self._newest(rows)
        return rows.filter(~F.col("removed")).drop("removed", "segment")

    def merge(self, changes: DataFrame, load: Load | None = None) -> None:
        """Write one change per key: an upsert, or a tombstone if `removed` is true."""
        if "removed" not in changes.columns:
            changes = changes.withColumn("removed", F.lit(False))
        self._add(changes, load)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return top_per_group(rows, self.key, [F.desc("segment")], 1, name="_age").drop(
            "_age"
        )

    def _combine(
        self, existing_df: DataFrame, new_df: DataFrame, whole_table: bool
    ) -> DataFrame:
        unchanged_df = self._newest(existing_df).join(new_df, self.key, "left_anti")
        rows = super()._combine(unchanged_df, new_df, whole_table)
        # A tombstone is needed only while an older segment may still contain its key.
        return rows.filter(~F.col("removed")) if whole_table else rows


class SummedTable(_VersionedFolder):
    """A large table of `times` counts per key, updated without reading the current totals.

    Segments store increments, which are summed on read and during compaction.
    """

    def read(self) -> DataFrame:
        """Return the total for each key."""
        return self._summed(super().read())

    def add(self, increments: DataFrame, load: Load | None = None) -> None:
        """Add the `times` in `increments` to the totals of their keys."""
        self._add(increments, load)

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(rows.drop("times").columns).agg(
            F.sum("times").alias("times")
        )

    def _combine(
        self, existing_df: DataFrame, new_df: DataFrame, whole_table: bool
    ) -> DataFrame:
        return self._summed(super()._combine(existing_df, new_df, whole_table))


class DatedTable(_VersionedFolder):
    """A table partitioned by a non-null date column, which allows partition pruning."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, date_column: str
    ) -> None:
        super().__init__(spark, path, schema)
        self.date_column = date_column

    def read(self) -> DataFrame:
        """Read the current version, which is empty before the first write."""
        return super().read().select(self._schema.names)

    def append(self, rows: DataFrame) -> None:
        """Append `rows` to their date partitions."""
        base = self._current()
        if new_partitions := self._write_dates(rows, base):
            self._publish(base, base.segments | new_partitions, None)

    def replace_dates(
        self, rows: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the date partitions present in `rows`, leaving all others untouched.

        `validate` receives the rows as written and can raise to abort the commit.
        """
        base = self._current()
        new_partitions = self._write_dates(rows, base)
        if validate:
            validate(self._scan(list(new_partitions)))
        dates = {_date_folder(name) for name in new_partitions}
        retained = {
            name: 0 for name in base.segments if _date_folder(name) not in dates
        }
        if new_partitions:
            self._publish(base, retained | new_partitions, None)

    def _write_dates(self, rows: DataFrame, base: _Version) -> dict[str, int]:
        # Rebalancing produces few files per date while splitting skewed dates across many tasks.
        segment = self._write(
            rows.hint("rebalance", self.date_column), base, self.date_column
        )
        return {f"{segment}/{date}": 0 for date in (self._data / segment).names()}


def outdated_paths(
    spark: SparkSession, path: str, kept_versions: int = KEPT_VERSIONS
) -> list[str]:
    """List the version files and segments not used by the table's latest `kept_versions` versions.

    A writer deletes only its own files, so these paths are left over from earlier runs. They are
    safe to delete at any time, even while a job is writing.
    """
    if kept_versions < 1:
        raise ValueError("the current version must be kept")
    versions_dir = HadoopPath(spark, f"{path}/versions")
    data_dir = HadoopPath(spark, f"{path}/data")
    version_files = versions_dir.names()
    retained = [
        _Version(**json.loads((versions_dir / n).read_text()))
        for n in version_files[-kept_versions:]
    ]
    referenced = {
        segment.partition("/")[0]
        for version in retained
        for segment in version.segments
    }
    # Segments that sort at or after this prefix may belong to a write still in progress.
    pending_prefix = f"segment={retained[-1].number + 1 if retained else 0:010d}"
    unreferenced = [
        name
        for name in data_dir.names()
        if "segment=" < name < pending_prefix and name not in referenced
    ]
    expired = [
        *(versions_dir / name for name in version_files[:-kept_versions]),
        *(data_dir / n for n in unreferenced),
    ]
    return list(map(str, expired))


def _version_name(number: int) -> str:
    return f"{number:010d}.json"


def _date_folder(segment: str) -> str:
    return segment.rpartition("/")[2]
