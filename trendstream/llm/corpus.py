"""Shared helpers for reading corpus tables, building document keys and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sanitized_text() -> Column:
    """Return `text` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def word_count() -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def document_key() -> Column:
    """Build a non-null `key` that sorts documents by id, nulls last.

    A hash of the text distinguishes rows with duplicate or null ids. Rows with the same id and
    text have the same key.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    ).alias("key")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns nested in `row` to avoid name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def uniform(*cols: Column | str) -> Column:
    """Hash `cols` to a uniform value in the open interval (0, 1), stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2.0**52


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the smallest `lot`, a sampling key generated by `uniform`.

    Rows are prefiltered on the key, so about `limit` rows are shuffled in total rather than
    `limit` per task.
    """
    fraction = (1.1 * limit + 100) / max(df.count(), 1)
    return df.filter(F.col("lot") < fraction).orderBy("lot").limit(limit)
