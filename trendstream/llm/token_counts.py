"""Exact token counting with a two-tier lookup and no shuffle.

The first tier is a broadcast hash table of token counts for frequent pre-tokens, probed for a whole
slice of texts at once. Misses fall back to the worker's cache and then to the tokenizer. The
table's contents affect only performance, never the counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.llm import arrays
from trendstream.llm.corpus import bounded_sample, uniform, sanitized_text
from trendstream.llm.pretokens import CachedEncoder, Vocabulary, library_encoder
from trendstream.llm.workers import with_arrow_udf_columns

# A key is two 64-bit words: up to this many bytes of the pre-token, followed by its length.
_KEY_BYTES = 15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    table_bits: int = 18,
    sample_documents: int = 4000,
    excerpt_chars: int = 2000,
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for the full `text` of each row.

    Counts match the vocabulary's tokenizer library, excluding BOS and EOS tokens. Null and empty
    texts count as zero. Each row is counted independently, including duplicates, and empty input
    produces empty output. Existing `n_bytes` and `n_tokens` columns are replaced; all other columns
    pass through.

    The broadcast table has 2^`table_bits` slots of 17 bytes, regardless of corpus size. It is built
    from excerpts of `excerpt_chars` characters taken from at most `sample_documents` documents.
    """
    encoder = library_encoder(vocabulary)
    frequent = _frequent_pretokens(documents, encoder, sample_documents, excerpt_chars)
    broadcast_table = documents.sparkSession.sparkContext.broadcast(
        TokenCountTable(frequent, encoder.count(frequent), table_bits)
    )

    def count_bytes_and_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        worker_encoder = library_encoder(vocabulary)
        pretokens, offsets = worker_encoder.cut(texts)
        counts = broadcast_table.value.get(pretokens)
        misses = np.flatnonzero(counts < 0)
        counts[misses] = worker_encoder.count(pretokens.take(misses))
        return arrays.row_lengths(texts), arrays.row_sums(counts, offsets)

    return with_arrow_udf_columns(
        documents,
        count_bytes_and_tokens,
        [sanitized_text()],
        "n_bytes long, n_tokens long",
    )


class TokenCountTable:
    """Direct-mapped hash table of token counts for short pre-tokens, backed by flat arrays.

    Each slot stores the full pre-token, so there are no false positives. On a collision the first
    entry is kept, so pass `pretokens` in descending order of frequency.
    """

    def __init__(self, pretokens: pa.Array, counts: np.ndarray, bits: int) -> None:
        self._shift = np.uint64(64 - bits)
        self._heads = np.zeros(1 << bits, np.uint64)
        self._tails = np.zeros(1 << bits, np.uint64)
        self._counts = np.zeros(1 << bits, np.uint8)
        fits_slot = (arrays.row_lengths(pretokens) <= _KEY_BYTES) & (counts < 256)
        heads, tails = _pack_keys(pretokens.filter(fits_slot))
        slots, first_indices = np.unique(self._slots(heads, tails), return_index=True)
        self._heads[slots], self._tails[slots] = (
            heads[first_indices],
            tails[first_indices],
        )
        self._counts[slots] = counts[fits_slot][first_indices]

    def get(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        heads, tails = _pack_keys(pretokens)
        slots = self._slots(heads, tails)
        found = (self._heads[slots] == heads) & (self._tails[slots] == tails)
        return np.where(found, self._counts[slots], np.int64(-1))

    def _slots(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        return (
            ((heads * _HASH_MULTIPLIER + tails) * _HASH_MULTIPLIER) >> self._shift
        ).astype(np.intp)


def _pack_keys(pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token into two 64-bit words. Oversized ones get a length that never matches."""
    data, offsets = arrays.flatten_bytes(pretokens)
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    word_view = np.ndarray(len(data) + 8, "<u8", padded, strides=1)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    heads = word_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    tails = word_view[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    return heads, tails | (sizes.astype(np.uint64) << 56)


def _frequent_pretokens(
    documents: DataFrame,
    encoder: CachedEncoder,
    sample_documents: int,
    excerpt_chars: int,
) -> pa.Array:
    """Return the pre-tokens that occur more than once in sampled excerpts, most frequent first."""
    candidates = documents.select("text", uniform("doc_id", "text").alias("lot"))
    max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    start = (uniform("lot") * max_offset).cast("int") + 1
    excerpt = F.substring(sanitized_text(), start, F.lit(excerpt_chars))
    excerpts = (
        bounded_sample(candidates, sample_documents).select(excerpt).toArrow().column(0)
    )
    pretokens, _ = encoder.cut(excerpts.combine_chunks())
    frequencies = pretokens.value_counts().sort("descending", by="counts")
    return frequencies.field("values").filter(
        frequencies.field("counts").to_numpy() > 1
    )
