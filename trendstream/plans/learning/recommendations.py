"""Recommend topics recently viewed by users with similar tastes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.operators.joins import lookup
from trendstream.operators.links import BlockedLinks
from trendstream.operators.parsing import filter_not_null
from trendstream.operators.ranking import with_global_row_number, top_per_group
from trendstream.operators.reuse import materialize
from trendstream.plans.learning.tastes import cluster_users_by_taste

HALF_LIFE_DAYS = 7

# Weight of any user's view in a topic's score, relative to a view from the user's own cluster.
GLOBAL_POPULARITY_WEIGHT = 0.02

RANKS_PER_BLOCK = 1024


def recommend_topics(
    views: DataFrame, cutoff: date, places: int = 10, num_clusters: int = 16
) -> DataFrame:
    """Return each user's top `places` topics, excluding those they viewed before `cutoff`.

    Topics are ranked once per taste cluster, and each user gets the highest-ranked unseen topics
    in their cluster, at any depth. This avoids scoring every user against every topic.
    """
    age_days = F.datediff(F.lit(cutoff), F.to_date("viewed_at"))
    history = materialize(
        filter_not_null(views, "user_id", "viewed_at", "topic")
        .filter(age_days > 0)
        .groupBy("user_id", "topic")
        .agg(F.pow(0.5, F.min(age_days) / HALF_LIFE_DAYS).alias("score")),
        "history",
    )
    with BlockedLinks(history, "user_id", "topic") as links:
        users = cluster_users_by_taste(links, num_clusters)
        history_with_tastes = links.lookup(users, "user_id").select(
            *history.columns, "taste", "seen"
        )
        clustered_history = materialize(history_with_tastes, "grouped-history")
    depth = places + (users.agg(F.max("seen")).first()[0] or 0)
    rankings = materialize(
        _rank_topics_per_cluster(history, clustered_history, num_clusters, depth),
        "taste-rankings",
    )

    seen_ranks = _join_rankings(
        clustered_history, rankings, "topic", last_rank=F.col("seen") + places - 1
    )
    unseen_ranks = materialize(
        _first_unseen_ranks(users, seen_ranks, places), "unseen-ranks"
    )
    recommendations = _join_rankings(
        unseen_ranks, rankings, "rank", last_rank=F.col("rank")
    )
    return recommendations.select("user_id", "place", "topic")


def _rank_topics_per_cluster(
    history: DataFrame, clustered_history: DataFrame, num_clusters: int, depth: int
) -> DataFrame:
    """Return the top `depth` topics per `taste` cluster, with their zero-based `rank`."""
    # Round the sums so that ties do not depend on floating-point summation order.
    score = F.round(F.sum("score"), 9).alias("score")
    order_by = [F.desc("score"), "topic"]
    global_ranking = with_global_row_number(
        history.groupBy("topic").agg(score), order_by
    ).select(
        "topic", "place", (F.col("score") * GLOBAL_POPULARITY_WEIGHT).alias("overall")
    )
    popular_topics = global_ranking.filter(F.col("place") <= depth).select(
        F.explode(F.lit(list(range(num_clusters)))).alias("taste"),
        "topic",
        F.lit(0.0).alias("score"),
    )
    scores = materialize(
        clustered_history.select(popular_topics.columns)
        .union(popular_topics)
        .groupBy("taste", "topic")
        .agg(score)
        .join(global_ranking, "topic")
        .select("taste", "topic", (F.col("score") + F.col("overall")).alias("score")),
        "taste-scores",
    )
    numbered = with_global_row_number(scores, ["taste", *order_by])
    cluster_offsets = numbered.groupBy("taste").agg(F.min("place").alias("start"))
    rank = (F.col("place") - F.col("start")).alias("rank")
    ranked = numbered.join(F.broadcast(cluster_offsets), "taste").select(
        "taste", "topic", rank
    )
    return ranked.filter(F.col("rank") < depth)


def _join_rankings(
    rows: DataFrame, rankings: DataFrame, key: str, last_rank: Column
) -> DataFrame:
    """Join `rows` to `rankings` on `taste` and `key`, covering at least ranks up to `last_rank`.

    Most rows need only the first block of each ranking, which is broadcast to avoid a shuffle.
    """
    join_keys = ["taste", key]
    in_first_block = last_rank < RANKS_PER_BLOCK
    first_blocks = rankings.filter(F.col("rank") < RANKS_PER_BLOCK)
    overflow_matches = lookup(
        rows.filter(~in_first_block), rankings, join_keys, spread_by=["user_id"]
    )
    return (
        rows.filter(in_first_block)
        .join(F.broadcast(first_blocks), join_keys)
        .unionByName(overflow_matches)
    )


def _first_unseen_ranks(
    users: DataFrame, seen_ranks: DataFrame, places: int
) -> DataFrame:
    """Return each user's first `places` zero-based ranks that are not in `seen_ranks`.

    Only the first `places` + `seen` ranks need checking. They are split into blocks to limit skew,
    so a user with a very large viewing history is spread across many tasks.
    """
    last_rank = F.col("seen") + places - 1
    seen_by_block = (
        seen_ranks.filter(F.col("rank") <= last_rank)
        .groupBy("user_id", F.floor(F.col("rank") / RANKS_PER_BLOCK).alias("block"))
        .agg(F.collect_list("rank").alias("taken"))
    )
    blocks = F.sequence(F.lit(0), F.floor(last_rank / RANKS_PER_BLOCK))
    block_start = F.col("block") * RANKS_PER_BLOCK
    ranks = F.sequence(
        block_start, F.least(block_start + RANKS_PER_BLOCK - 1, last_rank)
    )
    unseen_ranks = F.coalesce(F.array_except(ranks, "taken"), ranks)
    candidates = (
        users.withColumn("block", F.explode(blocks))
        .join(seen_by_block, ["user_id", "block"], "left")
        .select(
            "user_id",
            "taste",
            F.explode(F.slice(unseen_ranks, 1, places)).alias("rank"),
        )
    )
    return top_per_group(candidates, ["user_id"], ["rank"], places)
