"""Test the graph jobs against pure Python reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import samples
from tests.compare import assert_rows_equal
from tests.samples import at, read_rows, view
from trendstream.operators import graphs
from trendstream.plans.graphs import queries


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the edge-case tables plus a chain of topics connected only by shared URLs."""
    tables = samples.generate_edge_case_tables()
    clicks = [
        (n + step, n, user) for n in range(3) for step in (0, 1) for user in ("x", "y")
    ]
    tables["search_views"] += [
        view(50_000 + index, 0, user, f"chain{topic}", f"chain.test/{page}")
        for index, (topic, page, user) in enumerate(clicks)
    ]
    tables["search_views"].append(view(60_000, topic="island", url="island.test"))
    tables["topic_labels"].append((5000, "chain0", "sport", at(0)))
    return str(samples.write_data_folder(tmp_path_factory.mktemp("graphs"), tables))


def read_non_null_views(folder, *columns):
    return [
        v
        for v in read_rows(folder, "search_views")
        if all(v[c] is not None for c in columns)
    ]


def test_story_clusters(spark, folder):
    view_counts = Counter(v["topic"] for v in read_non_null_views(folder, "topic"))
    users_by_edge = defaultdict(set)
    for v in read_non_null_views(folder, "topic", "url", "user_id"):
        users_by_edge[v["url"], v["topic"]].add(v["user_id"])
    edges = [edge for edge, users in users_by_edge.items() if len(users) >= 2]
    clusters = {topic: {topic} for topic in view_counts}
    for url, _ in edges:
        merged = set().union(
            *(clusters[topic] for edge_url, topic in edges if edge_url == url)
        )
        clusters |= dict.fromkeys(merged, merged)

    assert_rows_equal(
        queries.story_clusters(spark, folder),
        [
            (t, min(cluster), len(cluster), sum(view_counts[s] for s in cluster))
            for t, cluster in clusters.items()
        ],
    )


def test_topic_importance_with_sharded_nodes(spark, folder, no_broadcast, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_SHARD", 7)
    rows = read_non_null_views(folder, "user_id", "viewed_at", "topic")
    rows.sort(key=lambda v: (v["user_id"], v["viewed_at"], v["view_id"]))
    transitions = defaultdict(list)
    for prev, curr in zip(rows, rows[1:]):
        within_max_gap = curr["viewed_at"] - prev["viewed_at"] <= timedelta(
            seconds=1800
        )
        if (
            prev["user_id"] == curr["user_id"]
            and prev["topic"] != curr["topic"]
            and within_max_gap
        ):
            transitions[prev["topic"]].append(curr["topic"])
    topics = list({v["topic"] for v in rows})
    scores = dict.fromkeys(topics, 1 / len(topics))
    for _ in range(20):
        next_scores = dict.fromkeys(topics, 0.15 / len(topics))
        for topic, score in scores.items():
            targets = transitions[topic] or topics
            for target in targets:
                next_scores[target] += 0.85 * score / len(targets)
        scores = next_scores

    assert not all(transitions.values())
    assert_rows_equal(queries.topic_importance(spark, folder), scores.items())


def test_category_propagation(spark, folder):
    def propagate_labels(edges, dst_col, src_col, categories):
        votes = defaultdict(Counter)
        for edge in edges:
            if edge[src_col] in categories:
                votes[edge[dst_col]][categories[edge[src_col]]] += 1
        return {
            node: min(counts, key=lambda c: (-counts[c], c))
            for node, counts in votes.items()
        }

    rows = read_non_null_views(folder, "topic", "url")
    labels = read_rows(folder, "topic_labels")
    labels.sort(key=lambda label: (label["labelled_at"], label["label_id"]))
    latest_labels = {label["topic"]: label["category"] for label in labels}
    frontier = {
        topic: category for topic, category in latest_labels.items() if category
    }
    categories, steps, step = {}, {}, 0
    while frontier:
        categories |= frontier
        steps |= dict.fromkeys(frontier, step)
        propagated = propagate_labels(
            rows, "topic", "url", propagate_labels(rows, "url", "topic", categories)
        )
        frontier = {
            topic: propagated[topic] for topic in propagated.keys() - categories.keys()
        }
        step += 1

    assert steps["chain3"] == 3 and "island" not in steps
    assert_rows_equal(
        queries.spread_categories(spark, folder),
        [
            (topic, categories.get(topic), steps.get(topic))
            for topic in {r["topic"] for r in rows}
        ],
    )
