"""Cluster users by taste, based on their viewing history.

Topics start with random embeddings. Each iteration sets a user's embedding to the mean of their
topics, then a topic's to the mean of its users. The noise averages out, leaving users with similar
histories close together (Lin and Cohen, "Power Iteration Clustering", 2010). Each step is one join
and one aggregation over the viewing history, with no pairwise comparison of users or topics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.operators.clustering import with_clusters
from trendstream.operators.links import BLOCKS_COLUMN, BlockedLinks
from trendstream.operators.reuse import TempTables, materialize

_EMBEDDING_COLUMNS = [f"axis_{i}" for i in range(16)]

# Pseudo-count of neighbours at the origin. It shrinks the means so that a user with only a few
# topics that nobody else viewed does not form a singleton cluster.
_PRIOR_NEIGHBOURS = 5


def cluster_users_by_taste(
    history: BlockedLinks, num_clusters: int, iterations: int = 3
) -> DataFrame:
    """Return each user's cluster ID (`taste`, below `num_clusters`) and topic count (`seen`).

    `history` links each owner `user_id` to every `topic` that they viewed. The result includes
    `BLOCKS_COLUMN` so that it can be passed to `history.lookup`.
    """
    initial_embeddings = {
        dim: F.xxhash64("topic", F.lit(dim)) / 2.0**63 for dim in _EMBEDDING_COLUMNS
    }
    with TempTables() as temp_tables:
        with_topic_embeddings, stale_tables = (
            history.rows.withColumns(initial_embeddings),
            [],
        )
        for _ in range(iterations):
            with_user_embeddings = _mean_embeddings(
                history.with_owner_sums(with_topic_embeddings, _EMBEDDING_COLUMNS)
            )
            topics = temp_tables.materialize(
                _mean_embeddings(
                    history.sums(with_user_embeddings, "topic", _EMBEDDING_COLUMNS)
                ),
                "topics",
            )
            temp_tables.release(*stale_tables)
            with_topic_embeddings, stale_tables = history.lookup(
                _centre_embeddings(topics), "topic"
            ), [topics]
        users = temp_tables.materialize(
            _mean_embeddings(
                history.sums(with_topic_embeddings, "user_id", _EMBEDDING_COLUMNS)
            ),
            "users",
        )
        clustered = with_clusters(
            users, "user_id", _normalized_embedding(), num_clusters, max_iterations=12
        )
        user_clusters = clustered.withColumnsRenamed(
            {"cluster": "taste", "links": "seen"}
        )
        return materialize(
            user_clusters.select("user_id", "taste", "seen", BLOCKS_COLUMN), "tastes"
        )


def _mean_embeddings(sums: DataFrame) -> DataFrame:
    smoothed_degree = F.col("links") + _PRIOR_NEIGHBOURS
    return sums.withColumns(
        {dim: F.col(dim) / smoothed_degree for dim in _EMBEDDING_COLUMNS}
    )


def _centre_embeddings(nodes: DataFrame) -> DataFrame:
    """Subtract the degree-weighted mean embedding, which reflects popularity rather than taste."""
    means = (
        F.sum(F.col(dim) * F.col("links")) / F.sum("links")
        for dim in _EMBEDDING_COLUMNS
    )
    centroid = nodes.agg(*means).first()
    return nodes.withColumns(
        {dim: F.col(dim) - mean for dim, mean in zip(_EMBEDDING_COLUMNS, centroid)}
    )


def _normalized_embedding() -> Column:
    norm = F.sqrt(sum(F.col(dim) * F.col(dim) for dim in _EMBEDDING_COLUMNS))
    return F.array(
        *(F.coalesce(F.try_divide(dim, norm), F.lit(0.0)) for dim in _EMBEDDING_COLUMNS)
    )
