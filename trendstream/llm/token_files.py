"""Binary storage for a corpus as a single stream of token ids, with random access to every token.

Each task writes one `data/*.dac` file as a sequence of segments. A segment holds whole documents:
their token ids as directly addressable codes, followed by one record per document. The `manifest`
Parquet table stores each segment's file offset and stream position. It is written last and lists
only files from successful task attempts, so orphaned files from lost executors are never read.

The folder must be on a file system that PyArrow can open: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.files import HadoopPath
from trendstream.llm import addressable_codes, arrays
from trendstream.llm.corpus import sanitized_text
from trendstream.llm.pretokens import SLICE_BYTES, Vocabulary, library_encoder
from trendstream.llm.workers import prepare_workers
from trendstream.operators.joins import lookup
from trendstream.operators.reuse import materialize
from trendstream.session import SHUFFLE_PARTITIONS

_DOCUMENT_RECORD = np.dtype(
    [("doc_id", "<i8"), ("unnumbered", "?"), ("n_tokens", "<u4")]
)
_SEGMENTS_SCHEMA = (
    "part long, file string, offset long, code_bytes long, n_documents long, n_tokens long, "
    "tokens_before long"
)

# Bin size, in tokens, for the range join that matches positions to segments.
_TOKENS_PER_RANGE = 1 << 20


def write_token_files(
    documents: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    *,
    end_id: int,
    segment_bytes: int = SLICE_BYTES,
) -> None:
    """Tokenize each full `text`, append `end_id`, and write the ids to the new folder `path`.

    Documents are sorted by ascending `doc_id`, nulls last, with ties broken by text hash. Every row
    is written, including duplicates. A null or empty text produces only `end_id`, and empty input
    produces an empty stream. Other columns are ignored. Each task holds one segment in memory at a
    time: about `segment_bytes` of text, or a single larger document.
    """
    spark = documents.sparkSession
    folder = HadoopPath(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    prepare_workers(spark)
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    write_partition = partial(
        _write_file, folder.uri(), vocabulary, end_id, segment_bytes
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    segments = materialize(
        sorted_texts.mapInArrow(write_partition, _SEGMENTS_SCHEMA), "segments"
    )

    # The unpartitioned window is safe because it has only one row per file.
    running_total = F.sum("file_tokens").over(Window.orderBy("part"))
    file_totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("file_tokens"))
    starts = file_totals.select(
        "part", (running_total - F.col("file_tokens")).alias("file_start")
    )
    segment_start = F.col("file_start") + F.col("tokens_before")
    manifest = segments.join(starts, "part").withColumn("start", segment_start)
    manifest.drop("part", "file_start", "tokens_before").write.parquet(
        str(folder / "manifest")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, stream offset `start`, `n_tokens` and `ids`, end id included.

    `ids` is binary: one little-endian unsigned 32-bit integer per token.
    """
    prepare_workers(spark)
    folder = HadoopPath(spark, path)
    segments = spark.read.parquet(str(folder / "manifest"))
    # Repartition explicitly: the manifest is small, so Spark would read all segments in one task.
    n_partitions = min(segments.count() + 1, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    return segments.repartitionByRange(n_partitions, "start").mapInArrow(
        partial(_read_documents, folder.uri()),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Read the `token_id` at each distinct stream `position` without decoding adjacent tokens.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    prepare_workers(spark)
    folder = HadoopPath(spark, path)
    first_pos = F.col("start")
    last_pos = F.col("start") + F.col("n_tokens") - 1
    bins = F.sequence(
        *(F.floor(pos / _TOKENS_PER_RANGE) for pos in (first_pos, last_pos))
    )
    segments = spark.read.parquet(str(folder / "manifest"))
    segments = segments.withColumn("stretch", F.explode(bins))
    requested = positions.select(F.col("position").cast("long")).distinct()
    requested = requested.withColumn(
        "stretch", F.floor(F.col("position") / _TOKENS_PER_RANGE)
    )
    return (
        lookup(requested, segments, ["stretch"], spread_by=["position"])
        .filter(F.col("position").between(first_pos, last_pos))
        .sortWithinPartitions("position")
        .mapInArrow(partial(_read_tokens, folder.uri()), "position long, token_id long")
    )


def _write_file(
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    segment_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a file unique to this task attempt and yield its segment metadata."""
    chunks = (
        batch[rows]
        for batch in batches
        for rows in arrays.slice_by_size(
            arrays.row_lengths(batch["text"]), segment_bytes
        )
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"data/part-{partition_id:06d}-{uuid.uuid4().hex}.dac"
    fs, root = _resolve_file_system(folder)
    fs.create_dir(f"{root}/data")
    segments, tokens_before = [], 0
    with fs.open_output_stream(f"{root}/{name}") as file:
        for chunk in chain([first_chunk], chunks):
            codes, records = _encode_segment(chunk, vocabulary, end_id)
            n_tokens = int(records["n_tokens"].sum())
            location = {"part": partition_id, "file": name, "offset": file.tell()}
            sizes = {
                "code_bytes": len(codes),
                "n_documents": len(records),
                "n_tokens": n_tokens,
            }
            segments.append(location | sizes | {"tokens_before": tokens_before})
            file.write(codes + records.tobytes())
            tokens_before += n_tokens
    yield pa.RecordBatch.from_pylist(segments)


def _encode_segment(
    documents: pa.RecordBatch, vocabulary: Vocabulary, end_id: int
) -> tuple[bytes, np.ndarray]:
    id_lists = library_encoder(vocabulary).encode(documents["text"])
    sizes = arrays.row_lengths(id_lists)
    ids = np.insert(
        id_lists.flatten().to_numpy().view(np.uint32), np.cumsum(sizes), end_id
    )
    records = np.empty(len(documents), _DOCUMENT_RECORD)
    records["doc_id"] = documents["doc_id"].fill_null(0)
    records["unnumbered"] = documents["doc_id"].is_null()
    records["n_tokens"] = sizes + 1
    return addressable_codes.encode(ids), records


def _read_documents(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    for segment in (row for batch in batches for row in batch.to_pylist()):
        n_bytes = (
            segment["code_bytes"] + segment["n_documents"] * _DOCUMENT_RECORD.itemsize
        )
        with fs.open_input_file(f"{root}/{segment['file']}") as file:
            content = file.read_at(n_bytes, segment["offset"])
        reader = addressable_codes.CodeReader(pa.BufferReader(content))
        records = np.frombuffer(content, _DOCUMENT_RECORD, offset=segment["code_bytes"])
        if len(records) != segment["n_documents"]:
            raise OSError(f"{segment['file']} in {folder} is cut off")
        sizes = records["n_tokens"].astype(np.int64)
        starts = arrays.sizes_to_offsets(sizes)[:-1]
        spans = zip(starts.tolist(), sizes.tolist())
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    records["doc_id"].copy(), mask=records["unnumbered"].copy()
                ),
                "start": segment["start"] + starts,
                "n_tokens": sizes,
                "ids": [
                    reader.read(*span).astype("<u4", copy=False).tobytes()
                    for span in spans
                ],
            }
        )


def _read_tokens(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    segment_key = itemgetter("file", "offset", "start")
    for batch in batches:
        for (name, offset, start), rows in groupby(batch.to_pylist(), segment_key):
            positions = [row["position"] for row in rows]
            with fs.open_input_file(f"{root}/{name}") as file:
                reader = addressable_codes.CodeReader(file, offset)
                ids = [reader[position - start] for position in positions]
            yield pa.record_batch({"position": positions, "token_id": ids})


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(folder, safe="/:@").replace("s3a://", "s3://", 1))
