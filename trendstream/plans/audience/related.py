"""Find related topics based on co-occurring views by the same users.

Two topics *co-occur* when a user views both within a time limit. Views are aggregated to one span
per user, topic and slot of that length, and each span is joined only to spans in the same or the
next slot.

A robot can still have thousands of topics in one slot. These dense slots are split into blocks of
topics, and each block pair gets its own join key, which distributes topic pairs across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.functions import clock
from trendstream.operators.joins import lookup
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.ranking import top_per_group
from trendstream.operators.reuse import materialize
from trendstream.operators.skew import Salting
from trendstream.operators.timelines import activity_spans
from trendstream.session import SHUFFLE_PARTITIONS

MIN_SHARED_USERS = 2
TOPICS_PER_BLOCK = 256

_USER_SLOT_KEY = ["user_id", "slot"]
_BLOCK_PAIR_KEY = [*_USER_SLOT_KEY, "earlier_block", "later_block"]


def related_topics(
    views: DataFrame, seconds: int = 10 * clock.MINUTE, places: int = 5
) -> DataFrame:
    """Rank each topic's related topics by the share of their combined users with a co-occurrence."""
    valid_views = filter_not_null(views, "user_id", "viewed_at", "topic")
    spans = materialize(
        activity_spans(valid_views, ["user_id", "topic"], "viewed_at", seconds), "spans"
    )
    user_counts = spans.groupBy("topic").agg(F.count_distinct("user_id").alias("users"))
    eligible_topics = user_counts.filter(F.col("users") >= MIN_SHARED_USERS)
    topics = materialize(
        eligible_topics.withColumn("id", F.monotonically_increasing_id()), "audiences"
    )
    spans_with_ids = lookup(spans, topics, ["topic"], spread_by=_USER_SLOT_KEY)
    pairs = (
        _topic_pairs(spans_with_ids, _find_dense_slots(spans), seconds)
        .groupBy("one", "other")
        .agg(F.count_distinct("user_id").alias("shared_users"))
        .filter(F.col("shared_users") >= MIN_SHARED_USERS)
    )
    return _rank(materialize(pairs, "pairs"), topics, places)


def _replicate_to_next_slot(spans: DataFrame) -> DataFrame:
    return spans.withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1)))


def _find_dense_slots(spans: DataFrame) -> DataFrame:
    """Return the (user, slot) pairs with enough spans to require multiple `blocks`."""
    num_blocks = F.ceil(F.count("*") / TOPICS_PER_BLOCK).alias("blocks")
    block_counts = (
        _replicate_to_next_slot(spans).groupBy(_USER_SLOT_KEY).agg(num_blocks)
    )
    return materialize(block_counts.filter(F.col("blocks") > 1), "dense-slots")


def _topic_pairs(spans: DataFrame, dense_slots: DataFrame, seconds: int) -> DataFrame:
    """Return a row per pair of a user's co-occurring spans, with topic IDs `one` and `other`."""
    span = F.struct("slot", "id", "started_at", "ended_at").alias("span")
    spans = spans.select(*_USER_SLOT_KEY, span)
    earlier = _in_blocks(
        _replicate_to_next_slot(spans), dense_slots, "earlier", "later"
    )
    later = _in_blocks(spans, dense_slots, "later", "earlier")
    ids = [F.col("earlier.id"), F.col("later.id")]
    is_canonical_pair = (ids[0] < ids[1]) | (
        (ids[0] > ids[1]) & (F.col("earlier.slot") < F.col("slot"))
    )
    within_time_limit = F.col("later.started_at") <= F.col(
        "earlier.ended_at"
    ) + clock.interval_literal(seconds)
    return (
        earlier.join(later.hint("merge"), _BLOCK_PAIR_KEY)
        .filter(is_canonical_pair & within_time_limit)
        .select("user_id", F.least(*ids).alias("one"), F.greatest(*ids).alias("other"))
    )


def _in_blocks(
    spans: DataFrame, dense_slots: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Assign each span to one block on `side` and replicate it for every block on `other_side`."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    # The join's output is far larger than its input, so Spark must not coalesce these partitions.
    num_partitions = int(spans.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return (
        lookup(spans, dense_slots, _USER_SLOT_KEY, spread_by=["span.id"], how="left")
        .withColumn(f"{side}_block", F.pmod(F.xxhash64("span.id"), num_blocks))
        .withColumn(
            f"{other_side}_block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
        )
        .select(*_BLOCK_PAIR_KEY, F.col("span").alias(side))
        .repartition(num_partitions, *_BLOCK_PAIR_KEY)
    )


def _rank(pairs: DataFrame, topics: DataFrame, places: int) -> DataFrame:
    both_directions = F.stack(F.lit(2), "one", "other", "other", "one").alias(
        "id", "related_id"
    )
    directed_pairs = pairs.select(both_directions, "shared_users")
    related = topics.select(
        *(F.col(name).alias(f"related_{name}") for name in topics.columns)
    )
    enriched = lookup(directed_pairs, topics, ["id"], spread_by=["related_id"])
    salting = Salting(directed_pairs, ["related_id"])
    enriched = lookup(
        enriched, related, ["related_id"], spread_by=["id"], salting=salting
    )
    union_size = F.col("users") + F.col("related_users") - F.col("shared_users")
    scored = enriched.withColumn("score", F.col("shared_users") / union_size)
    ranked = top_per_group(
        scored, ["topic"], [F.desc("score"), "related_topic"], places
    )
    return ranked.select("topic", "place", "related_topic", "shared_users", "score")
