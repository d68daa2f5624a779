"""Test that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests import samples
from tests.samples import read_rows, view
from trendstream.plans.sketches import queries


@pytest.fixture(scope="module", params=["odd", "large"])
def folder(request, odd_folder, tmp_path_factory):
    """Return the path to edge-case data, or to high-cardinality data where no sketch is exact."""
    if request.param == "odd":
        return str(odd_folder)
    tables = {
        "search_views": [
            view(
                n,
                n * 7,
                f"u{n % 45_007}",
                f"t{n if n % 2 else n % 4}",
                delay=n * n % 9001 / 2,
            )
            for n in range(160_000)
        ],
        "known_topics": [(f"t{n}",) for n in range(3000)],
    }
    return str(samples.write_data_folder(tmp_path_factory.mktemp("large"), tables))


@pytest.fixture(scope="module")
def views(folder):
    return read_rows(folder, "search_views")


def filter_not_null(views, *columns):
    return [row for row in views if all(row[column] is not None for column in columns)]


def topic_counts(views):
    return Counter(row["topic"] for row in filter_not_null(views, "topic"))


def audiences(views):
    users_by_topic = defaultdict(set)
    for row in filter_not_null(views, "topic", "user_id"):
        users_by_topic[row["topic"]].add(row["user_id"])
    return users_by_topic


def test_distinct_topics(spark, folder, views):
    topics = defaultdict(set)
    for v in filter_not_null(views, "viewed_at", "topic"):
        topics[v["viewed_at"].date()].add(v["topic"])
    rows = queries.approx_distinct_topics(spark, folder).collect()
    assert sorted(row.view_date for row in rows) == sorted(topics)
    for day, *estimates in rows:
        for estimate, window_days in zip(estimates, (1, 7, math.inf)):
            exact = set().union(
                *(topics[d] for d in topics if 0 <= (day - d).days < window_days)
            )
            assert estimate == pytest.approx(len(exact), rel=0.03)


def test_topic_reach(spark, folder, views):
    users = audiences(views)
    rows = queries.approx_topic_reach(spark, folder).collect()
    assert {row.topic: row.views for row in rows} == topic_counts(views)
    for row in rows:
        assert row.users <= row.views
        assert abs(row.users - len(users[row.topic])) <= 0.03 * len(users[row.topic])


def test_audience_overlap(spark, folder, views):
    users = audiences(views)
    counts = topic_counts(filter_not_null(views, "user_id"))
    top_topics = sorted(sorted(counts, key=lambda topic: (-counts[topic], topic))[:20])
    rows = queries.approx_audience_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(top_topics, 2))
    for a, b, union_size, intersection_size in rows:
        tolerance = 0.03 * len(users[a] | users[b])
        assert abs(union_size - len(users[a] | users[b])) <= tolerance
        assert abs(intersection_size - len(users[a] & users[b])) <= tolerance


def test_topic_counts(spark, folder, views):
    exact = topic_counts(views)
    known_topics = [row["topic"] for row in read_rows(folder, "known_topics")]
    rows = queries.approx_topic_counts(spark, folder).collect()
    assert sorted(row.topic for row in rows) == sorted(known_topics)
    assert all(exact[topic] <= count <= exact.total() for topic, count in rows)
    in_bounds = [
        count - exact[topic] <= math.ceil(exact.total() / 10_000)
        for topic, count in rows
    ]
    assert sum(in_bounds) >= 0.99 * len(rows)


def test_arrival_delay(spark, folder, views):
    delays = defaultdict(list)
    for v in filter_not_null(views, "viewed_at"):
        delays[v["viewed_at"].date()].append(
            (v["arrived_at"] - v["viewed_at"]).total_seconds()
        )
    rows = queries.approx_arrival_delay(spark, folder).collect()
    assert sorted(row.view_date for row in rows) == sorted(delays)
    for day, count, over_one_hour_count, *estimates in rows:
        exact = sorted(delays[day])
        assert (count, over_one_hour_count) == (
            len(exact),
            sum(delay > 3600 for delay in exact),
        )
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count), count)
            assert exact[min_rank - 1] <= estimate <= exact[max_rank - 1]
