"""Quality rules that flag repetitive documents, using word-level suffix arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.llm import arrays
from trendstream.llm.corpus import sanitized_text
from trendstream.llm.suffix_arrays import longest_repeat_lengths
from trendstream.llm.workers import with_arrow_udf_columns

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_chars long, longest_repeat long"
)

# Small enough for a slice's suffix array to fit in the CPU cache.
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet to be kept. Lengths are in words.

    The base rules require at least `min_words`, with at most `max_repeat_percent` of the words in
    repeated n-grams of length `window`. In addition, repeated spans of `passage` words or more may
    cover at most `max_covered` of the word characters, and the longest repeat may cover at most
    `max_longest` of the words.
    """

    min_words: int = 50
    window: int = 3
    max_repeat_percent: int = 50
    passage: int = 10
    max_covered: float = 0.4
    max_longest: float = 0.2


def apply_repetition_rules(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics for each row's full `text`, and the flags `base_failed` and `kept`.

    - `n_words` and `word_chars`: number of words, and of code points in them
    - `n_symbols`: number of characters that are in `SYMBOLS`
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line
    - `n_repeat_words`: number of words in repeats of `rules.window` words or more
    - `covered_chars`: number of code points in repeats of `rules.passage` words or more
    - `longest_repeat`: length in words of the longest repeated span

    All occurrences of a repeat count, including the first and overlapping ones. Null or empty text
    gets 0 for every metric, and so fails. Rows are evaluated independently, without a shuffle;
    empty input gives empty output. Other columns pass through, unless they have one of these names.
    """
    compute_metrics = partial(_compute_metrics, rules)
    with_metrics = with_arrow_udf_columns(
        documents, compute_metrics, [sanitized_text()], _METRICS_SCHEMA, _SLICE_BYTES
    )
    num_words = F.col("n_words")
    base_failed = (num_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * num_words
    )
    within_limits = (
        F.col("covered_chars") <= rules.max_covered * F.col("word_chars")
    ) & (F.col("longest_repeat") <= rules.max_longest * num_words)
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _compute_metrics(rules: RepetitionRules, texts: pa.Array) -> list:
    symbols, word_lengths, offsets = _encode_words(texts)
    repeat_lengths = longest_repeat_lengths(symbols)
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [
        np.diff(offsets) - 1,
        arrays.row_sums(word_lengths, offsets),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded],
        [_count_duplicate_lines(text) for text in encoded],
        arrays.row_sums(_repeat_coverage_mask(repeat_lengths, rules.window), offsets),
        arrays.row_sums(
            word_lengths * _repeat_coverage_mask(repeat_lengths, rules.passage), offsets
        ),
        np.maximum.reduceat(repeat_lengths, offsets[:-1]),
    ]


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an integer symbol and a length for each word in `texts`, and each text's offsets.

    Each text uses a disjoint symbol range and ends with a unique sentinel, so all texts can share
    one suffix array and no repeat crosses a text boundary.
    """
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    word_counts = np.bincount(
        tokens.value_parent_indices().filter(is_word), minlength=len(texts)
    )
    sentinel_id = len(words.dictionary)
    word_ids = np.insert(words.indices.to_numpy(), np.cumsum(word_counts), sentinel_id)
    word_lengths = np.append(pc.utf8_length(words.dictionary), 0)[word_ids]
    symbols = (
        np.arange(len(texts)).repeat(word_counts + 1) * (sentinel_id + 1) + word_ids
    )
    return symbols, word_lengths, arrays.sizes_to_offsets(word_counts + 1)


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by any repeat of at least `min_length` words."""
    positions = np.arange(len(repeat_lengths))
    span_ends = (positions + repeat_lengths) * (repeat_lengths >= min_length)
    return np.maximum.accumulate(span_ends) > positions


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
