"""From raw documents to shuffled, tokenized training data, in five stages.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes a Spark session, the previous stage's output, and the data directory. Its result
is materialized in the shared work directory, so losing an executor does not recompute earlier
stages. All stages but the last return the columns of `documents` and drop any others. Empty input
produces empty output at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm import bpe
from trendstream.llm.corpus import DOCUMENT_COLUMNS, WORD_PATTERN, read_table
from trendstream.llm.language import filter_by_language_score, train_language_model
from trendstream.llm.line_dedup import remove_repeated_runs
from trendstream.llm.pretokens import Vocabulary
from trendstream.llm.queries import (
    WORD_VOCABULARY,
    round_trip_digests,
    standard_mixture,
)
from trendstream.llm.simhash import drop_near_duplicates
from trendstream.operators.reuse import materialize
from trendstream.session import build_session


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match no known language or mix of languages.

    The model is trained on documents with a `lang` label and applied to all documents.
    """
    return filter_by_language_score(docs, train_language_model(docs)).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines, and drop documents left with no words as a result."""
    deduped_df = remove_repeated_runs(docs.select(*DOCUMENT_COLUMNS))
    is_modified = F.size("removed_runs") > 0
    return (
        deduped_df.filter(~is_modified | F.col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight and shuffle them into shards."""
    return (
        standard_mixture(docs.select(*DOCUMENT_COLUMNS))
        .documents()
        .select(*DOCUMENT_COLUMNS)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token IDs, with digests of the IDs and of the decoded text."""
    encoded_df = bpe.round_trip(docs, Vocabulary.read(WORD_VOCABULARY))
    return encoded_df.select("doc_id", *round_trip_digests(), "source", "token_ids")


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in the data directory `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
