"""Tests for the physical plan properties that jobs need in order to scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, physical_plan
from tests.samples import at, create_df, view
from trendstream import catalog
from trendstream.operators import graphs, skew
from trendstream.operators.joins import SkewAwareFacts, fits_broadcast
from trendstream.operators.timelines import activity_spans, count_events_ahead
from trendstream.plans.audience import related
from trendstream.plans.audience.transitions import topic_transition_events
from trendstream.plans.learning.recommendations import recommend_topics
from trendstream.plans.trends.traffic import category_daily_views
from trendstream.session import shared_folder

QUERIES = catalog.queries()


@pytest.fixture
def plan(spark, data_root):
    return lambda name: physical_plan(QUERIES[name](spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    "name",
    [
        "top_topics",
        "hour_counts",
        "hour_counts_raw",
        "batch_topic_counts",
        "reconcile_job_totals",
    ],
)
def test_counts_parse_once_and_partially_aggregate_before_single_shuffle(plan, name):
    plan_text = plan(name)
    assert plan_text.count("Exchange ") == 1
    assert "partial_" in plan_text.partition("Exchange ")[2]
    assert plan_text.count("split(") == 1
    assert "Python" not in plan_text and "msg_key" not in plan_text


def test_top_topics_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan("top_topics")


@pytest.mark.parametrize(
    "name",
    ["preview_lines", "top_topics_per_hour", "trending_topics", "topic_completions"],
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    limits = [line for line in plan(name).splitlines() if "WindowGroupLimit" in line]
    assert any(line.endswith("Partial") for line in limits)


def test_hour_lookup_uses_predicate_pushdown(plan):
    assert "PushedFilters: [In(hour_key" in plan("lookup_hour")


def test_spellings_are_normalized_once_per_distinct_topic(plan):
    plan_text = plan("merge_topic_spellings")
    assert plan_text.count("ArrowEvalPython") == 1
    assert "HashAggregate" in plan_text.partition("ArrowEvalPython")[2]


@pytest.mark.parametrize("name", ["delivery_audit", "user_profiles", "unusual_hours"])
def test_input_is_scanned_once(plan, name):
    assert plan(name).count("FileScan") == 1


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(10**3))
    assert not fits_broadcast(spark.range(10**9))


def test_topic_transitions_use_one_shuffle_and_no_checkpoint(spark):
    rows = [view(n, n, f"user {n % 200}", f"topic {n % 7}") for n in range(1000)]
    plan_text = physical_plan(
        topic_transition_events(create_df(spark, "search_views", rows))
    )
    assert plan_text.count("Exchange ") == 1 and "ExistingRDD" not in plan_text


def test_count_events_ahead_uses_one_shuffle_one_sort_and_one_window(spark):
    rows = [view(n, n, f"user {n}") for n in range(200)]
    starts = create_df(spark, "search_views", rows).select("user_id", "viewed_at")
    events = starts.withColumn("events", F.lit(1))
    plan_text = physical_plan(
        count_events_ahead(starts, events, ["user_id"], "viewed_at", 600)
    )
    assert [plan_text.count(node) for node in ("Exchange ", "Sort [", "Window [")] == [
        1,
        1,
        1,
    ]


def test_views_are_shuffled_once_for_label_join(spark, no_broadcast):
    views = create_df(
        spark, "search_views", [view(n, n, topic=f"topic {n}") for n in range(200)]
    )
    labels = create_df(spark, "topic_labels", [(1, "topic 1", "sport", at(0))])
    plan_text = physical_plan(category_daily_views(views, labels))
    # One shuffle for each side of the join.
    assert plan_text.partition("Join ")[2].count("Exchange ") == 2


@pytest.mark.parametrize("copies", [2, 500], ids=["no_hot_key", "hot_key"])
def test_edge_case_views_are_categorized_with_and_without_salting(
    spark, no_broadcast, copies
):
    # Synthetic rows: duplicate views, nulls, labels with tied timestamps and a retracted label.
    rows = [view(100 + n, topic=f"topic {n}") for n in range(400)]
    rows += [view(1, 60), view(2, 60, "v", None)] * copies
    rows += [
        view(3, 59),
        view(4, 61, None),
        view(5, 120),
        view(6, None),
        view(7, 0, "", ""),
    ] * 2
    labels = [
        (1, "[a]", "weather", at(60)),
        (2, "[a]", "sport", at(60)),
        (3, "[a]", None, at(120)),
        (4, "", "finance", at(-86400)),
    ]
    result = category_daily_views(
        create_df(spark, "search_views", rows), create_df(spark, "topic_labels", labels)
    )
    assert (skew.SALT_COLUMN in physical_plan(result)) == (copies == 500)
    expected = [("sport", copies + 2, 1), ("finance", 2, 1), (None, copies + 404, 2)]
    assert_rows_equal(result, [(at(0).date(), *row) for row in expected])


def test_related_topics_computes_pairs_once(
    spark, data_root, no_broadcast, written_plans, monkeypatch
):
    original = skew._find_hot_keys
    monkeypatch.setattr(
        skew,
        "_find_hot_keys",
        lambda keys: written_plans.append(physical_plan(keys)) or original(keys),
    )
    result = QUERIES["related_topics"](spark, str(data_root / "sf0.001"))
    written_plans.append(physical_plan(result))
    assert sum("earlier_block" in plan_text for plan_text in written_plans) == 1


def test_topic_pairs_from_multiple_bots_are_balanced_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(related, "TOPICS_PER_BLOCK", 40)
    rows = [view(0, 0, bot, f"{topic}") for bot in "ab" for topic in range(400)]
    views = create_df(spark, "search_views", rows)
    spans = activity_spans(views, ["user_id", "topic"], "viewed_at", 600)
    pairs = related._topic_pairs(
        spans.withColumn("id", F.col("topic")), related._find_dense_slots(spans), 600
    )
    partition_sizes = dict(
        pairs.groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert (
        sum(partition_sizes) == 400 * 399
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_repeated_lookups_detect_hot_keys_once(spark, no_broadcast, monkeypatch):
    calls, original = [], skew._find_hot_keys
    monkeypatch.setattr(
        skew, "_find_hot_keys", lambda keys: calls.append(keys) or original(keys)
    )
    facts = spark.range(300).withColumn("key", F.col("id") % 3)
    with SkewAwareFacts(facts, ["key"], spread_by=["id"]) as skew_aware:
        counts = [
            skew_aware.lookup(spark.range(size).toDF("key")).count()
            for size in (1, 2, 5)
        ]
    assert counts == [100, 200, 300] and len(calls) == 1


def test_recommendations_shuffle_only_hot_user_embeddings(
    spark, no_broadcast, written_plans
):
    rows = [view(n, 0, f"user {n % 200}", f"topic {n % 31}") for n in range(1000)]
    recommended = recommend_topics(
        create_df(spark, "search_views", rows), at(2 * 86400).date()
    )
    assert recommended.count() == 200 * 10
    user_shuffle_pattern = (
        r"Exchange hashpartitioning\(user_id.*\n.*axis_0(?:.*\n)+?.*Scan (.*)"
    )
    scans = re.findall(user_shuffle_pattern, "".join(written_plans))
    # Each matched shuffle reads from a scan filtered to the links of hot users.
    assert scans and all("], [_split#" in scan for scan in scans)


def test_connected_components_cleans_up_intermediate_checkpoints(spark):
    folder = Path(shared_folder(spark).removeprefix("file:"))
    existing_paths = set(folder.iterdir())
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert graphs.connected_components(chain).count() == 41
    assert len(set(folder.iterdir()) - existing_paths) == 1
