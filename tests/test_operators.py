"""Tests for the generic operators against plain Python reference implementations."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.samples import at
from trendstream.operators import graphs, joins, ranking, timelines
from trendstream.session import session_settings

few_examples = settings(max_examples=5, deadline=None, database=None)

# Offsets in seconds, on and near 1-, 10- and 30-minute boundaries.
SECONDS = st.builds(
    lambda a, b: a * 300 + b, st.integers(0, 20), st.sampled_from([0, 0.5, 60, -1])
)
EVENTS = st.lists(st.tuples(st.sampled_from("abc"), SECONDS), min_size=20, max_size=60)


@few_examples
@given(EVENTS)
def test_with_previous(spark, events):
    rows = sorted(
        (key, at(seconds), row_id) for row_id, (key, seconds) in enumerate(events * 20)
    )
    expected = [
        (row[2], previous[2] if previous and previous[0] == row[0] else None)
        for previous, row in zip([None, *rows], rows)
    ]
    df = spark.createDataFrame(rows[::-1], "key string, time timestamp_ntz, id long")
    actual = timelines.with_previous(df, ["key"], "time", "id")
    assert_rows_equal(actual.select("id", "previous.id"), expected)


@few_examples
@given(EVENTS)
def test_count_events_ahead(spark, events):
    starts = events[::2]
    event_counts = Counter(events[::3] + events[::6])
    expected = []
    for key, start in starts:
        in_window = [
            t for k, t in event_counts.elements() if k == key and 0 <= t - start <= 600
        ]
        expected.append(
            (key, at(start), len(in_window), at(min(in_window)) if in_window else None)
        )
    schema = "key string, time timestamp_ntz"
    actual = timelines.count_events_ahead(
        spark.createDataFrame([(key, at(seconds)) for key, seconds in starts], schema),
        spark.createDataFrame(
            [
                (key, at(seconds), count)
                for (key, seconds), count in event_counts.items()
            ],
            f"{schema}, events long",
        ),
        ["key"],
        "time",
        600,
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("key", ["a", None])
def test_count_events_ahead_has_microsecond_precision(spark, key):
    expected = [
        (key, at(99.999999), 0, None),
        (key, at(100), 2, at(700)),
        (key, at(100), 2, at(700)),
        (key, at(700), 5, at(700)),
        (key, at(700.000001), 3, at(1300)),
        (key, at(1300.000001), 0, None),
    ]
    schema = "key string, time timestamp_ntz"
    starts = spark.createDataFrame([row[:2] for row in expected], schema)
    events = spark.createDataFrame(
        [(key, at(700), 2), (key, at(1300), 3), ("b", at(200), 1)],
        f"{schema}, events long",
    )
    assert_rows_equal(
        timelines.count_events_ahead(starts, events, ["key"], "time", 600), expected
    )


def test_gap_equal_to_timeout_does_not_split_session(spark):
    rows = [("u", at(seconds)) for seconds in (0, 1800, 1800, 3600.000001)]
    df = spark.createDataFrame(rows, "key string, time timestamp_ntz")
    assert_rows_equal(
        timelines.sessions(df, ["key"], "time", 1800),
        [("u", at(0), at(1800), 3), ("u", rows[-1][1], rows[-1][1], 1)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, no_broadcast, how):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 50)
    facts = spark.range(300).select(key.alias("key"), "id")
    dimension = spark.range(60).selectExpr("CAST(id % 40 AS INT) AS key", "id AS value")
    salted = joins.lookup(facts, dimension, ["key"], spread_by=["id"], how=how)
    assert_rows_equal(salted, facts.join(dimension, "key", how).collect())


def test_salted_lookup_distributes_hot_key_across_partitions(spark, no_broadcast):
    facts = spark.range(4000).withColumn("key", F.col("id") * 0)
    dimension = spark.range(10).toDF("key")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = joins.lookup(facts, dimension, ["key"], spread_by=["id"])
        partition_sizes = dict(joined.groupBy(F.spark_partition_id()).count().collect())
    assert sum(partition_sizes.values()) == 4000
    assert max(partition_sizes.values()) < 2000


def test_duplicate_rows_are_preaggregated_before_salted_lookup(spark, no_broadcast):
    facts = spark.range(3000).select((F.col("id") % 2).alias("key"))
    dimension = spark.range(1).toDF("key")
    assert_rows_equal(joins.lookup_with_counts(facts, dimension, ["key"]), [(0, 1500)])


def test_few_repeats_preaggregates_only_hot_keys(spark, no_broadcast):
    keys = [0] * 1000 + [None] * 1000 + [1, 1, 2]
    facts = spark.createDataFrame([(key,) for key in keys], "key long")
    dimension = spark.range(2).selectExpr("id AS key", "id + 10 AS value")
    joined = joins.lookup_with_counts(
        facts, dimension, ["key"], "left", few_repeats=True
    )
    assert_rows_equal(
        joined.select("key", "value", "copies"),
        [(0, 10, 1000), (None, None, 1000), (1, 11, 1), (1, 11, 1), (2, None, 1)],
    )


def test_export_is_globally_sorted_in_filename_order(spark, tmp_path):
    df = spark.range(3000).select((F.hash("id") % 20).alias("times"), "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranking.export_sorted(df, ["times", "id"], str(tmp_path / "export"))
    files = sorted((tmp_path / "export").glob("*.parquet"))
    exported = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert exported == [
        (*row, rank) for rank, row in enumerate(sorted(df.collect()), start=1)
    ]


def test_top_topics_rejects_zero_limit(spark):
    with pytest.raises(ValueError, match="at least one place"):
        ranking.top_topics(spark.range(1), 0)


def test_connected_components_on_long_chain_star_and_pair(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, 1001 + n) for n in range(100)),
        (-1, -2),
        (-2, -1),
    ]
    components = graphs.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    stats = components.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_rows_equal(
        stats.drop("component"), [(0, 199, 200), (1000, 1100, 101), (-2, -1, 2)]
    )
