"""Start and supervise a job's streaming queries."""

from __future__ import annotations

import json
import math
import sys
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendstream.files import HadoopPath
from trendstream.operators.parsing import with_line
from trendstream.operators.reuse import cached
from trendstream.session import SHUFFLE_PARTITIONS, session_settings
from trendstream.sinks.folder import KeyedTable, SummedTable
from trendstream.sinks.table import Load, Table

# Running totals never expire, so by default state is kept on disk, not on the executors' heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_ADAPTIVE = "spark.sql.adaptive.enabled"
_MIN_PARTITION_BYTES = 2**20
_POLL_SECONDS = 1

# A query copies the session config at startup, so only one may start at a time.
_start_lock = threading.Lock()

Publisher = Callable[[DataFrame, Load], None]


@dataclass(frozen=True)
class StreamSettings:
    """Runtime configuration for a streaming job.

    `checkpoint` is a shared directory for the job's offsets and state. The job triggers a batch
    every `interval_seconds`; without an interval it processes all available data and stops.
    Jobs that preview their input print `preview_lines` lines per batch. The first run fixes the
    number of `state_partitions`, which defaults to `spark.sql.shuffle.partitions`.
    """

    checkpoint: str
    interval_seconds: int | None = None
    preview_lines: int = 10
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        if not self.checkpoint:
            raise ValueError("a streaming job needs a checkpoint folder")
        if self.interval_seconds is not None and self.interval_seconds < 1:
            raise ValueError("the batch interval must be at least 1 second")
        if self.preview_lines < 0:
            raise ValueError("the number of preview lines cannot be negative")
        if self.state_partitions is not None and self.state_partitions < 1:
            raise ValueError("state needs at least one partition")

    @classmethod
    def for_one_run(
        cls, spark: SparkSession, checkpoint: str, input_path: str
    ) -> StreamSettings:
        """Create settings for a single run over the bounded input at `input_path`.

        Spark does not coalesce small state partitions, so their number is set from the input size.

        Each task in a batch reports a metric for every state partition, so metric volume is
        quadratic in the partition count. Beyond one per core, partitions therefore scale with the
        square root of the input size, which keeps metric volume linear in the input size.
        """
        partitions_by_size = (
            HadoopPath(spark, input_path).size() // _MIN_PARTITION_BYTES + 1
        )
        max_partitions = max(
            spark.sparkContext.defaultParallelism, math.isqrt(partitions_by_size)
        )
        num_partitions = min(
            partitions_by_size, max_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS))
        )
        return cls(checkpoint, state_partitions=num_partitions)

    def for_few_keys(self) -> StreamSettings:
        """Return a copy with at most two state partitions, for low-cardinality keys such as hours.

        Every state partition writes files on every batch, even if it is empty.
        """
        return replace(self, state_partitions=min(self.state_partitions or 2, 2))

    def folder(self, name: str) -> str:
        """Return the checkpoint subdirectory for a query or state table."""
        return f"{self.checkpoint.rstrip('/')}/{name}"

    def stream_id(self, spark: SparkSession, name: str) -> str | None:
        """Return the ID that query `name` uses as its load source, or None if it never started.

        The ID survives restarts but changes with a new checkpoint, where batch IDs restart at 0.
        """
        metadata = HadoopPath(spark, self.folder(name)) / "metadata"
        return json.loads(metadata.read_text())["id"] if metadata.exists() else None

    def pin(self, spark: SparkSession, name: str, value: int | str) -> None:
        """Persist a parameter that the job's state depends on, and raise if it has changed."""
        params_dir = HadoopPath(spark, self.folder("parameters"))
        if not (params_dir / name).exists():
            params_dir.publish_text(name, str(value))
        elif (saved := (params_dir / name).read_text()) != str(value):
            raise ValueError(
                f"{self.checkpoint} was written with {name} {saved}, not {value}"
            )


@dataclass(frozen=True)
class Job:
    """The running queries of one job. Jobs can be combined with `+`."""

    queries: tuple[StreamingQuery, ...] = ()

    def __add__(self, other: Job) -> Job:
        return Job(self.queries + other.queries)

    def wait(self, stop_requested: threading.Event | None = None) -> None:
        """Block until all queries end or a stop is requested. If one fails, stop all and raise."""
        running = list(self.queries)
        try:
            while running and not (stop_requested and stop_requested.is_set()):
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is replayed on restart."""
        for query in self.queries:
            query.stop()


def start_query(
    spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings, name: str
) -> Job:
    """Start `writer` with the job's trigger and a dedicated checkpoint location."""
    if settings.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.interval_seconds} seconds")
    writer = writer.queryName(f"{name}-{uuid.uuid4().hex[:8]}")
    with _start_lock:
        query_conf = {
            key: spark.conf.get(key, default) for key, default in STATE_DEFAULTS.items()
        }
        if settings.state_partitions:
            query_conf[SHUFFLE_PARTITIONS] = str(settings.state_partitions)
        with session_settings(spark, query_conf):
            return Job(
                (writer.option("checkpointLocation", settings.folder(name)).start(),)
            )


def start_batches(
    stream_df: DataFrame,
    write_batch: Publisher,
    settings: StreamSettings,
    name: str,
    *,
    mode: str = "update",
    reduce: Callable[[DataFrame], DataFrame] | None = None,
    owns: Table | KeyedTable | SummedTable | None = None,
) -> Job:
    """Call `write_batch` with each non-empty micro-batch and the `Load` that identifies it.

    The batch is cached, after `reduce` if given, so `write_batch` may read it several times. After
    a failure, Spark replays the last batch with the same `Load`.

    The job fails if the `owns` table was written under another checkpoint: a new checkpoint
    reads the stream from the start and would double-count records.
    """
    spark = stream_df.sparkSession
    # A stateful stream runs with a fixed number of partitions and without adaptive execution. The
    # queries in `write_batch` are stateless, so restore the original session config for them.
    batch_conf = {key: spark.conf.get(key) for key in (_ADAPTIVE, SHUFFLE_PARTITIONS)}

    @cache
    def get_source_id() -> str:
        stream_id = settings.stream_id(spark, name)
        if owns and owns.loads().keys() - {stream_id}:
            raise RuntimeError(
                "the table belongs to another checkpoint; use that or a new table"
            )
        return stream_id

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            session_settings(batch_df.sparkSession, batch_conf),
            cached(reduce(batch_df) if reduce else batch_df) as (cached_df, row_count),
        ):
            if row_count:
                write_batch(cached_df, Load(get_source_id(), batch_id))

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return start_query(spark, writer, settings, name)


def start_preview(records: DataFrame, settings: StreamSettings) -> Job:
    """Print the first lines of each batch to standard error, with control characters escaped.

    Spark's console sink would first collect the whole batch; this reads only the lines it shows.
    It runs as a separate query on the same trigger, because aggregation discards the raw lines.
    """
    if not settings.preview_lines:
        return Job()

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = [f"  {row.line!r}" for row in batch_df.take(settings.preview_lines)]
        print("\n".join([f"Batch {batch_id}:", *lines]), file=sys.stderr)

    writer = with_line(records).select("line").writeStream.foreachBatch(print_batch)
    return start_query(records.sparkSession, writer, settings, "preview")
