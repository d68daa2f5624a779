"""Helpers for running NumPy and Arrow code in Spark tasks, on slices of bounded size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import trendstream
from trendstream.files import HadoopPath
from trendstream.llm import arrays
from trendstream.session import work_folder

SLICE_SIZE = 1 << 20

# Spark's default Arrow batches reach 64 MB and are copied several times in off-heap memory.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 23

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers, and lower the Arrow batch size unless already set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    if spark.sparkContext not in _contexts_with_package:
        _ship_package(spark)
        _contexts_with_package.add(spark.sparkContext)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those that start later."""
    package = Path(trendstream.__file__).parent
    # If the package is not a directory, it was submitted as an archive and executors have it.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        folder = HadoopPath(spark, work_folder(spark, "library"))
        archive_name = f"trendstream-{uuid.uuid4().hex}.zip"
        folder.publish_bytes(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile((folder / archive_name).uri())


def arrow_udf_column(
    spark: SparkSession,
    func: Callable[..., Sequence],
    inputs: Sequence[Column],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply `func` to `inputs` as an Arrow UDF and return a struct column with the given `schema`.

    `func` takes one Arrow array per input and returns one sequence per field. The first input must
    be a non-null text or array column. Each call receives about `slice_size` of its bytes or
    elements, or a single larger row, so memory use does not depend on Spark's batch size.
    """
    prepare_workers(spark)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @F.arrow_udf(result_type)
    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in arrays.slice_by_size(
                arrays.row_lengths(batch.field(0)), slice_size
            ):
                results = func(*batch[rows].flatten())
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        pa.default_memory_pool().release_unused()

    return compute_slices(
        F.struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
    )


def with_arrow_udf_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    inputs: Sequence[Column],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the fields from `arrow_udf_column` to `df`, replacing any columns with the same names."""
    result = arrow_udf_column(df.sparkSession, func, inputs, schema, slice_size)
    # Expand the fields with a generator so that a later filter on them does not rerun the UDF.
    return df.drop(*StructType.fromDDL(schema).names).select(
        "*", F.inline(F.array(result))
    )
