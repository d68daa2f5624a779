"""Deduplicate runs of consecutive lines across the corpus using winnowing.

A window is a minimal run that is long enough to be removed. The minimum line hash in each window
is a fingerprint, so two occurrences of a run always share one (Schleimer, Wilkerson and Aiken,
"Winnowing: Local Algorithms for Document Fingerprinting", 2003). Each position of a fingerprint is
joined to its first occurrence, and the match is extended in both directions.

Each position stores the line hashes within one window on either side. Fingerprints are at most that
far apart, so extended matches merge into runs of any length without fetching the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from trendstream.llm.corpus import document_key, to_keyed_rows, sanitized_text
from trendstream.llm.sieve import split_by_bloom_filter
from trendstream.llm.workers import arrow_udf_column
from trendstream.operators.joins import lookup
from trendstream.operators.reuse import materialize

# `before` and `after` hold the hashes of the context lines, nearest first.
_POSITIONS_SCHEMA = (
    "positions array<struct<line int, fingerprint long, before array<long>, after array<long>, "
    "words int, words_before array<int>, words_after array<int>>>"
)
_RUNS_TYPE = "array<struct<first_line int, last_line int>>"


def remove_repeated_runs(
    documents: DataFrame, *, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove from each `text` the runs of lines that also start earlier in the corpus.

    A run qualifies if it has at least `min_lines` lines or `min_words` words. Occurrences are
    ordered by document id (nulls last, ties broken by text hash) and then by line, so the first
    occurrence of every line is kept. Lines are stripped of surrounding whitespace and compared by
    64-bit hash. Blank lines are ignored in matching, and deleted only inside a removed run.

    Adds `removed_runs` with each run's zero-based first and last line in the original text. No rows
    are dropped. Null and empty texts are unchanged, and empty input gives empty output. Rows with
    the same id and text count as one document and get the same edits. Other columns pass through.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("min_lines and min_words must be positive")
    runs = materialize(
        _find_repeated_runs(documents, min_lines, min_words), "repeated-runs"
    )
    unedited = documents.withColumn("removed_runs", F.array().cast(_RUNS_TYPE))
    candidates, unaffected = split_by_bloom_filter(to_keyed_rows(unedited), runs)
    return (
        _apply_deletions(candidates, runs)
        .union(unaffected.select("row"))
        .select("row.*")
    )


def winnow(
    hashes: Sequence[int], word_counts: Sequence[int], min_lines: int, min_words: int
) -> list[int]:
    """Return the indices of lines with a window's minimum hash, taking the rightmost on ties."""
    selected = set()
    for start in range(len(hashes)):
        total_words, min_idx = 0, start
        for end in range(start, min(start + min_lines, len(hashes))):
            total_words += word_counts[end]
            if hashes[end] <= hashes[min_idx]:
                min_idx = end
            if total_words >= min_words or end - start + 1 == min_lines:
                if total_words - word_counts[start] < min_words:
                    selected.add(min_idx)
                break
    return sorted(selected)


def _apply_deletions(keyed_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Join `runs` on `key` and delete them from each `row`. Unmatched rows are unchanged."""
    text = F.make_valid_utf8(F.coalesce("row.text", F.lit(""))).cast("binary")
    schema = f"text string, removed_runs {_RUNS_TYPE}"
    result = arrow_udf_column(
        keyed_rows.sparkSession, _delete_runs_batch, [text, F.col("runs")], schema
    )
    edited_row = F.col("row").withField("text", F.col("text"))
    edited_row = edited_row.withField("removed_runs", F.col("removed_runs"))
    return (
        keyed_rows.join(runs, "key", "left")
        # Wrap the UDF in a generator so a downstream filter does not evaluate it again.
        .select("row", "runs", F.inline(F.array(result))).select(
            F.when(F.col("runs").isNull(), F.col("row"))
            .otherwise(edited_row)
            .alias("row")
        )
    )


def _find_repeated_runs(
    documents: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Find the `runs` to delete per document `key`, as index ranges over non-blank lines."""
    fingerprint_fn = partial(_find_positions, min_lines, min_words)
    result = arrow_udf_column(
        documents.sparkSession,
        fingerprint_fn,
        [sanitized_text().cast("binary")],
        _POSITIONS_SCHEMA,
    )
    positions = documents.select(document_key(), F.inline(result["positions"]))
    positions = materialize(positions, "line-fingerprints")
    matches = materialize(
        _match_first_occurrence(positions, ["fingerprint", "words"]), "line-matches"
    )

    # A common line appears in many contexts. If the context differs from the first occurrence's, a
    # longer match may exist, so retry against the first occurrence with the same neighbours.
    is_partial = (F.col("back") < F.size("before")) | (F.col("ahead") < F.size("after"))
    context_hashes = [
        F.xxhash64(
            F.slice("before", 1, num_before),
            F.lit(num_before),
            F.slice("after", 1, num_after),
        )
        for num_before in range(min_lines)
        for num_after in range(min_lines - num_before)
        if num_before or num_after
    ]
    retries = matches.filter(is_partial).drop("back", "ahead")
    retries = retries.withColumn(
        "around", F.explode(F.array(*context_hashes).cast("array<long>"))
    )
    context_matches = _match_first_occurrence(retries, ["fingerprint", "around"]).drop(
        "around"
    )

    matched_words = (
        F.col("words")
        + _prefix_sum("words_before", "back")
        + _prefix_sum("words_after", "ahead")
    )
    run = F.array(F.col("line") - F.col("back"), F.col("line") + F.col("ahead"))
    return (
        matches.unionByName(context_matches)
        .filter(
            (F.col("back") + 1 + F.col("ahead") >= min_lines)
            | (matched_words >= min_words)
        )
        .groupBy("key")
        .agg(F.collect_set(run).alias("runs"))
    )


def _match_first_occurrence(positions: DataFrame, join_keys: list[str]) -> DataFrame:
    """Match each later position to the first occurrence with the same `join_keys`.

    Adds `back` and `ahead`, the number of matching lines before and after the position.
    """
    first = F.min(F.struct("key", "line", "before", "after")).alias("first")
    groups = positions.groupBy(join_keys).agg(first, F.count("*").alias("n"))
    first_occurrences = materialize(
        groups.filter(F.col("n") > 1).drop("n"), "first-positions"
    )
    return (
        lookup(positions, first_occurrences, join_keys, spread_by=["key", "line"])
        .filter(
            (F.col("key") != F.col("first.key"))
            | (F.col("line") != F.col("first.line"))
        )
        .withColumns(
            {
                "back": _common_prefix_length("before"),
                "ahead": _common_prefix_length("after"),
            }
        )
        .drop("first")
    )


def _common_prefix_length(context_col: str) -> Column:
    """Count the leading hashes in `context_col` that match those of the first occurrence."""
    is_equal = F.zip_with(
        context_col, f"first.{context_col}", lambda x, y: x.eqNullSafe(y)
    )
    return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1


def _prefix_sum(array_col: str, length_col: str) -> Column:
    return F.aggregate(
        F.slice(array_col, 1, F.col(length_col)), F.lit(0), lambda acc, x: acc + x
    )


def _find_positions(min_lines: int, min_words: int, texts: pa.Array) -> list[list]:
    return [
        [list(_positions(text, min_lines, min_words)) for text in texts.to_pylist()]
    ]


def _positions(text: bytes, min_lines: int, min_words: int) -> Iterator[tuple]:
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    hashes = [xxh3_64_intdigest(line) - 2**63 for line in lines]
    # Cap the split, since counts above `min_words` do not affect the result.
    word_counts = [len(line.split(maxsplit=min_words)) for line in lines]
    for idx in winnow(hashes, word_counts, min_lines, min_words):
        before = slice(max(idx - min_lines + 1, 0), idx)
        after = slice(idx + 1, idx + min_lines)
        yield (
            idx,
            *(hashes[idx], hashes[before][::-1], hashes[after]),
            *(word_counts[idx], word_counts[before][::-1], word_counts[after]),
        )


def _delete_runs_batch(texts: pa.Array, runs: pa.Array) -> Iterable[tuple]:
    return zip(*map(_delete_runs, texts.to_pylist(), runs.to_pylist()))


def _delete_runs(
    text: bytes, runs: list[list[int]] | None
) -> tuple[bytes, list[tuple[int, int]]]:
    """Return `text` without `runs`, and the merged ranges indexed over all original lines."""
    merged: list[list[int]] = []
    for first, last in sorted(runs or []):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    lines = text.split(b"\n")
    nonblank_idx = [i for i, line in enumerate(lines) if line.strip()]
    removed_runs = [(nonblank_idx[first], nonblank_idx[last]) for first, last in merged]
    removed_idx = {i for first, last in removed_runs for i in range(first, last + 1)}
    return (
        b"\n".join(line for i, line in enumerate(lines) if i not in removed_idx),
        removed_runs,
    )
