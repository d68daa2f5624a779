"""Predefined queries, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm import bpe
from trendstream.llm.corpus import read_table
from trendstream.llm.language import identify_language, train_language_model
from trendstream.llm.line_dedup import remove_repeated_runs
from trendstream.llm.mixing import Mixture, round_robin_weights
from trendstream.llm.neighbours import VectorIndex
from trendstream.llm.pretokens import Vocabulary
from trendstream.llm.quality import score_quality, train_quality_model
from trendstream.llm.repetition import apply_repetition_rules
from trendstream.llm.simhash import group_near_duplicates
from trendstream.llm.token_counts import count_tokens
from trendstream.llm.token_files import read_token_files, write_token_files
from trendstream.session import work_folder

COUNTING_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen runs of lines, and the removed ranges."""
    deduplicated = remove_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    num_removed = F.aggregate(
        "removed_runs",
        F.lit(0),
        lambda acc, run: acc + run["last_line"] - run["first_line"] + 1,
    )
    return deduplicated.withColumn("n_removed_lines", num_removed.cast("long"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is `held_out` of training for evaluation."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = train_language_model(documents.filter(~F.col("held_out")))
    predictions = identify_language(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "recognized")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition rules."""
    evaluated = apply_repetition_rules(read_table(spark, data_dir, "documents"))
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return evaluated.select(
        "doc_id", *base_columns, "kept", "covered_chars", "longest_repeat"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality. A fifth is `held_out` of training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def nearest_neighbours(
    spark: SparkSession, data_dir: str, every: int = 20, k: int = 20
) -> DataFrame:
    """Find the approximate top `k` by inner product for vectors with ids divisible by `every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex(vectors).search(vectors.filter(F.col("vec_id") % every == 0), k)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words `standard_mixture` uses per document, with its source's target."""
    return standard_mixture(read_table(spark, data_dir, "documents")).usage()


def standard_mixture(documents: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the word count, with round-robin weights 3, 1, 2 and max 2 epochs."""
    return Mixture(
        documents, round_robin_weights(3, 1, 2), total_share=1.5, max_epochs=2
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those `over_limit` for a context window."""
    vocabulary = Vocabulary.read(COUNTING_VOCABULARY, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary.read(WORD_VOCABULARY, tokenizer_dir)
    encoded = bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary)
    return encoded.select("doc_id", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return columns for `n_tokens` and the SHA-256 of the decimal `token_ids` and of `decoded`."""
    decimal_ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_file_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to token files, read them back, and return each one's offset and CRC-32."""
    vocabulary = Vocabulary.read(BYTE_VOCABULARY, tokenizer_dir)
    path = work_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), vocabulary, path, end_id=0
    )
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row is in `fold`, by the CRC-32 of its id string. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
