"""Block-partitioned joins and aggregations of wide rows over the links of a bipartite graph."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.operators.reuse import max_useful_partitions
from trendstream.operators.skew import Salting

# Column listing the blocks in which a node has links.
BLOCKS_COLUMN = "_blocks"

# Fewer blocks reduce shuffle volume, so use one block per core until blocks reach this size.
LINKS_PER_BLOCK = 2_000_000


class BlockedLinks:
    """Context manager that partitions a materialized link table into blocks and caches it.

    The table has one row per (`owner_col`, `other_col`) pair, and neither key may be null. An
    owner's links are co-located in one block, so its sums are computed and joined without a
    shuffle, and the other node's row is shuffled once per block rather than once per link. Only
    hot owners are split, across all blocks.
    """

    def __init__(self, links: DataFrame, owner_col: str, other_col: str) -> None:
        self._owner = owner_col
        num_links = links.count()
        num_cores = links.sparkSession.sparkContext.defaultParallelism
        min_blocks = math.ceil(num_links / LINKS_PER_BLOCK)
        # With a single block, Spark would shuffle both sides of a join to increase parallelism.
        self._blocks = max(
            2, min_blocks, min(max_useful_partitions(num_links), num_cores)
        )
        regular_links, hot_links = Salting(links, [owner_col]).separate(links)
        blocked_links = self._placed(regular_links, owner_col)
        if hot_links is not None:
            blocked_links = blocked_links.unionByName(
                self._placed(hot_links, other_col)
            )
        self.rows = blocked_links.repartitionById(self._blocks, "_block")

    def __enter__(self) -> BlockedLinks:
        # Spark only uses a cache's partitioning once the cache is populated.
        self.rows.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        self.rows.unpersist()

    def lookup(self, nodes: DataFrame, node_col: str) -> DataFrame:
        """Join the links to `nodes`, which must be unique on `node_col` and have `BLOCKS_COLUMN`."""
        replicated = nodes.withColumn("_block", F.explode(BLOCKS_COLUMN)).drop(
            BLOCKS_COLUMN
        )
        return self._joined(
            replicated.repartitionById(self._blocks, "_block"), node_col
        )

    def sums(
        self, links: DataFrame, node_col: str, value_cols: Sequence[str]
    ) -> DataFrame:
        """Return the link count, the sums of `value_cols` and `BLOCKS_COLUMN` for each node.

        `links` must be `self.rows` with additional columns, such as the result of `lookup`.
        """
        if node_col != self._owner:
            return _merge_block_sums(
                _sum_by_block(links, [node_col], value_cols), node_col, value_cols
            )
        block_sums = _sum_by_block(links, [node_col, "_split"], value_cols)
        unsplit_sums = block_sums.filter(~F.col("_split")).select(
            node_col, "links", *value_cols, F.array("_block")
        )
        return _merge_block_sums(
            block_sums.filter("_split"), node_col, value_cols
        ).union(unsplit_sums)

    def with_owner_sums(self, links: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        """Join each link to its owner's `sums`, shuffling only the partial sums of hot owners."""
        block_sums = _sum_by_block(links, [self._owner, "_split"], value_cols)
        sum_cols = ["links", *value_cols]
        # Safe to broadcast because `Salting` bounds the number of hot owners.
        hot_totals = _merge_block_sums(
            block_sums.filter("_split"), self._owner, value_cols
        ).select(self._owner, F.struct(*sum_cols).alias("_total"))
        owner_totals = block_sums.join(
            F.broadcast(hot_totals), self._owner, "left"
        ).select(
            self._owner,
            "_block",
            *(F.coalesce(F.col("_total")[name], name).alias(name) for name in sum_cols),
        )
        return self._joined(owner_totals, self._owner)

    def _placed(self, links: DataFrame, by: str) -> DataFrame:
        block_id = F.pmod(F.xxhash64(by), F.lit(self._blocks)).cast("int")
        return links.withColumns(
            {"_block": block_id, "_split": F.lit(by != self._owner)}
        )

    def _joined(self, nodes: DataFrame, node_col: str) -> DataFrame:
        return self.rows.join(nodes.hint("merge"), [node_col, "_block"])


def _sum_by_block(
    links: DataFrame, by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in value_cols)
    return links.groupBy(*by, "_block").agg(F.count("*").alias("links"), *sum_exprs)


def _merge_block_sums(
    block_sums: DataFrame, node_col: str, value_cols: Sequence[str]
) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ["links", *value_cols])
    return block_sums.groupBy(node_col).agg(
        *sum_exprs, F.collect_list("_block").alias(BLOCKS_COLUMN)
    )
