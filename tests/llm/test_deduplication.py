"""Test SimHash grouping and line deduplication against brute-force reference implementations."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.compare import assert_rows_equal
from tests.llm import samples
from trendstream.llm import queries, simhash
from trendstream.llm.corpus import WORD_PATTERN
from trendstream.llm.line_dedup import remove_repeated_runs, winnow
from trendstream.llm.sieve import split_by_bloom_filter
from trendstream.session import session_settings


def plain_fingerprint(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def reference_hamming_pairs(fingerprints, max_distance):
    unsigned = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.argwhere(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    ).tolist()


def reference_line_dedup(texts, min_lines, min_words):
    """Deduplicate lines by checking every run, of any length, against all earlier runs."""
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        nonblank_indices = [
            i for i, line in enumerate(lines) if re.search(WORD_PATTERN, line)
        ]
        removed_indices = set()
        for start in range(len(nonblank_indices)):
            for stop in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(
                    lines[i].strip(" \t\r") for i in nonblank_indices[start:stop]
                )
                n_words = (
                    sum(len(re.findall(WORD_PATTERN, line)) for line in run)
                    if run in seen
                    else 0
                )
                if run in seen and (len(run) >= min_lines or n_words >= min_words):
                    removed_indices.update(
                        range(nonblank_indices[start], nonblank_indices[stop - 1] + 1)
                    )
                seen.add(run)
        for index, next_index in zip(nonblank_indices, nonblank_indices[1:]):
            if index in removed_indices and next_index in removed_indices:
                removed_indices.update(range(index, next_index))
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


@given(st.lists(st.sampled_from([*" \t\n\x0b\r\x1caAÄb", "\u00a0"])).map("".join))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == plain_fingerprint(text)


def test_fingerprint_does_not_truncate_long_text():
    text = "a " * 70_000 + "b " * 70_001
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("distance, block_size", [(3, 4096), (3, 16), (6, 64), (0, 16)])
def test_fingerprint_links_match_brute_force_components(spark, distance, block_size):
    rng = random.Random(distance)

    def flip_random_bits(value, bits, count):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    centres = [rng.getrandbits(64) for _ in range(150)]
    perturbed = [
        flip_random_bits(centre, range(64), rng.randint(1, distance + 2))
        for centre in centres
    ]
    cluster = [
        flip_random_bits(centres[0], range(0, 64, 2), rng.randint(2, 5))
        for _ in range(300)
    ]
    fingerprints = sorted({value - 2**63 for value in centres + perturbed + cluster})
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}
    ):
        edges = simhash.link_fingerprints(df, distance, block_size).collect()
    expected = [
        (fingerprints[a], fingerprints[b])
        for a, b in reference_hamming_pairs(fingerprints, distance)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


def test_near_duplicate_groups_are_transitive_and_match_reference(
    spark, data_root, tmp_path, no_broadcast
):
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    words = samples.words(1500, "chain")
    texts += [" ".join(words[start : start + 1400]) for start in range(0, 100, 2)]
    ids = random.Random(0).sample(range(9999), len(texts))
    fingerprints = list(map(plain_fingerprint, texts))
    group_ids = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in reference_hamming_pairs(fingerprints, 3)]
    )
    assert (
        group_ids[ids[-50]] == group_ids[ids[-1]]
        and (fingerprints[-50] ^ fingerprints[-1]).bit_count() > 3
    )
    samples.documents(spark, zip(ids, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(
        queries.near_duplicate_groups(spark, str(tmp_path)),
        [
            (doc_id, f"{value:016x}", group_ids[doc_id])
            for doc_id, value in zip(ids, fingerprints)
        ],
    )


def test_near_dedup_keeps_one_row_per_group_on_edge_cases(spark):
    rows = [*samples.edge_case_rows(), (None, "ONE"), (200, "two words")]
    conflicting_df = samples.documents(spark, rows).withColumns(
        {"key": F.lit(1), "row": F.lit(2)}
    )
    deduped_df = simhash.drop_near_duplicates(conflicting_df)
    first_by_fingerprint = {}
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        first_by_fingerprint.setdefault(plain_fingerprint(row[1]), row)
    assert deduped_df.columns == conflicting_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), first_by_fingerprint.values()
    )
    assert_rows_equal(
        simhash.group_near_duplicates(conflicting_df).drop("fingerprint"),
        [
            (doc_id, first_by_fingerprint[plain_fingerprint(text)][0])
            for doc_id, text in rows
        ],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).toDF("key")
    candidates_df, unmatched_df = split_by_bloom_filter(df, df.filter("key % 10 = 0"))
    assert unmatched_df.filter("key % 10 = 0").isEmpty()
    assert 5000 <= candidates_df.count() == 50_000 - unmatched_df.count() < 6200


@given(st.lists(st.integers(0, 9), min_size=4, max_size=30))
def test_winnowing_selects_rightmost_minimum_of_every_window(hashes):
    selected = winnow(hashes, [1] * len(hashes), min_lines=4, min_words=99)
    for start in range(len(hashes) - 3):
        window = range(start, start + 4)
        assert min(window, key=lambda i: (hashes[i], -i)) in selected


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_line_dedup_removes_only_later_occurrences(spark, no_broadcast, min_lines):
    """Use few distinct lines so that each appears in many different contexts."""
    rng = random.Random(min_lines)
    lines = [samples.prose(count, count) for count in (1, 2, 3, 4, 24, 26, 50)]
    lines += ["", " \r", f"  {lines[0]}\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(120)]
    deduped_df = remove_repeated_runs(
        samples.documents(spark, texts), min_lines=min_lines
    )
    expected = reference_line_dedup(texts, min_lines, 50)
    assert_rows_equal(deduped_df.select("doc_id", "text"), enumerate(expected))


def test_line_dedup_matches_reference_on_sample_data(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").sort_by("doc_id")
    texts = table["text"].to_pylist()
    expected = reference_line_dedup(texts, 3, 50)
    assert 0 < sum(old != new for old, new in zip(texts, expected)) < len(texts) / 3
    result = queries.deduplicated_lines(spark, str(data_root / "sf0.001"))
    assert_rows_equal(
        result.select("doc_id", "text"), zip(table["doc_id"].to_pylist(), expected)
    )


def test_line_dedup_handles_edge_cases(spark):
    passage = samples.prose(50, "passage")
    injected_rows = [
        (None, f"last\n{passage}"),
        (300, f"{passage}\nend"),
        (301, "x\n" * 500 + "y"),
    ]
    conflicting_df = samples.documents(
        spark, samples.edge_case_rows() + injected_rows
    ).withColumns(
        {name: F.lit("old") for name in ("key", "row", "runs", "edit", "removed_runs")}
    )
    deduped_df = remove_repeated_runs(conflicting_df)
    assert deduped_df.columns == conflicting_df.columns
    assert_rows_equal(
        deduped_df.select(
            "doc_id", "text", "removed_runs.first_line", "removed_runs.last_line"
        ),
        [
            *(
                (doc_id, text, [], [])
                for doc_id, text in [*samples.edge_case_rows(), injected_rows[1]]
            ),
            (None, "last", [1], [1]),
            (301, "x\ny", [1], [499]),
        ],
    )
