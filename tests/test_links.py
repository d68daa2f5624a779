"""Tests that BlockedLinks computes exact sums with balanced partitions and little shuffling."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from trendstream.operators import links
from trendstream.operators.links import BLOCKS_COLUMN, BlockedLinks


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch, no_broadcast):
    monkeypatch.setattr(links, "LINKS_PER_BLOCK", 500)


def history(spark, num_bot_topics):
    """Build synthetic links for 500 users who each view topic 0 and two others, plus one bot."""
    topics = F.array(F.lit(0), F.col("id") % 7 + 1, F.col("id") + 8)
    user_links = spark.range(500).select(
        F.col("id").alias("user"), F.explode(topics).alias("topic")
    )
    return user_links.union(spark.range(num_bot_topics).select(F.lit(-1), "id"))


def reference_sums(df, node_col):
    return df.groupBy(node_col).agg(
        F.count("*").alias("links"), F.sum("value").alias("value")
    )


@pytest.mark.parametrize("robot_topics", [0, 1500])
def test_round_trip_aggregation_matches_plain_joins(spark, robot_topics):
    links_df = history(spark, robot_topics)
    initial_values = {"value": F.col("topic") + 1}
    user_sums = reference_sums(links_df.withColumns(initial_values), "user")
    topic_sums = reference_sums(links_df.join(user_sums, "user"), "topic")
    expected = reference_sums(links_df.join(topic_sums, "topic"), "user").collect()
    with BlockedLinks(links_df, "user", "topic") as blocked:
        with_user_sums = blocked.with_owner_sums(
            blocked.rows.withColumns(initial_values), ["value"]
        )
        with_topic_sums = blocked.lookup(
            blocked.sums(with_user_sums, "topic", ["value"]), "topic"
        )
        actual = blocked.sums(with_topic_sums, "user", ["value"])
        assert_rows_equal(actual.drop(BLOCKS_COLUMN), list(map(tuple, expected)))
        assert blocked.lookup(actual, "user").count() == links_df.count()
    assert not blocked.rows.storageLevel.useMemory


def test_hot_user_and_hot_topic_are_distributed_across_all_blocks(spark):
    with BlockedLinks(history(spark, 1500), "user", "topic") as blocked:
        partition_sizes = dict(
            blocked.rows.groupBy(F.spark_partition_id()).count().collect()
        )
    assert len(partition_sizes) == 6 and max(partition_sizes.values()) < 700
