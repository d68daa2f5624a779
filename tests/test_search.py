"""Test text jobs and related topics against reference implementations, using synthetic typos."""

import random
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from tests import samples
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import create_df, read_rows, view
from trendstream import catalog
from trendstream.plans.audience import related
from trendstream.plans.search import queries, typos
from trendstream.sources.tables import read_views


@pytest.mark.parametrize("sample", [True, False])
def test_merge_topic_spellings(spark, data_root, odd_folder, sample):
    data_dir = data_root / "sf0.01" if sample else odd_folder
    spellings = defaultdict(Counter)
    for topic in (
        row["topic"] for row in read_rows(data_dir, "search_views") if row["topic"]
    ):
        lowercased = unicodedata.normalize("NFKC", topic).lower()
        spellings[re.sub(r"[\[\]+\x00-\x20]+", " ", lowercased).strip(" ")][topic] += 1
    assert_rows_equal(
        queries.merge_topic_spellings(spark, str(data_dir)),
        [
            (
                normalized,
                counts.total(),
                len(counts),
                min(counts, key=lambda t: (-counts[t], t)),
            )
            for normalized, counts in spellings.items()
            if normalized
        ],
    )


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]


def test_typo_corrections_at_every_position_of_short_and_long_topics(spark):
    rng = random.Random(0)
    counts = {
        "".join(rng.choices("aA 😀天", k=rng.randrange(5))): rng.choice(
            [1, 1, 2, 10, 20, 20]
        )
        for _ in range(200)
    }
    for length in (31, 32, 64, 1089):
        popular = "".join(rng.choices("ab天😀", k=length))
        counts[popular] = 10
        for pos in {*range(0, length, 16), 30, 31, 33, 34, length - 1, length}:
            for num_deleted, replacement in ((0, "x"), (1, "x"), (1, ""), (2, "")):
                counts.setdefault(
                    popular[:pos] + replacement + popular[pos + num_deleted :], 1
                )

    expected = []
    for topic, count in counts.items():
        candidates = [
            t for t in counts if counts[t] >= 10 * count and is_one_edit_apart(t, topic)
        ]
        if candidates:
            correction = min(candidates, key=lambda t: (-counts[t], t))
            expected.append((topic, count, correction, counts[correction]))
    rows = [
        view(view_id, topic=topic)
        for view_id, topic in enumerate(Counter(counts).elements())
    ]
    assert_rows_equal(
        typos.topic_typo_corrections(create_df(spark, "search_views", rows)), expected
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_related_topics_match_sql_with_small_blocks(spark, tmp_path, monkeypatch, seed):
    monkeypatch.setattr(related, "TOPICS_PER_BLOCK", 2)
    data_dir = str(
        samples.write_data_folder(tmp_path, samples.generate_edge_case_tables(seed))
    )
    result_df = related.related_topics(read_views(spark, data_dir))
    assert_matches_sql(result_df, catalog.definitions()["related_topics"], data_dir)


def test_long_topic_ties_are_broken_by_full_text(spark, tmp_path):
    prefix = "shared " * 9 + "x"
    topics = [
        prefix,
        *(f"{prefix} {char} tail" for char in "cab"),
        "z tail",
        f"a {prefix} only",
    ]
    rows = [
        view(view_id, topic=topic)
        for view_id, topic in enumerate([*topics, *topics[:-1]])
    ]
    data_dir = str(samples.write_data_folder(tmp_path, {"search_views": rows}))
    reference_sql = catalog.definitions()["search_term_counts"]
    assert_matches_sql(
        queries.search_term_counts(spark, data_dir), reference_sql, data_dir
    )
