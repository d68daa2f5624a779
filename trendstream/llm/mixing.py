"""Mix sources by target weight into shuffled shards, using only DataFrame operations.

Each source's documents are hashed into small blocks. Blocks are sampled in a new random order each
epoch until the source's target is met, which determines its block quota. `allocate_quotas` splits
the quotas across shards; each shard takes a contiguous range of that order and shuffles its
documents. Planning uses only sizes, so no text is shuffled until the mixture is read.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstream.llm.corpus import word_count
from trendstream.llm.quota_tree import allocate_quotas
from trendstream.operators.joins import lookup
from trendstream.operators.reuse import materialize
from trendstream.session import SHUFFLE_PARTITIONS

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_MAX_SAMPLE_KEY = 2**63 - 1


def round_robin_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    source_idx = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit(list(map(float, weights)))[source_idx % len(weights)]


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight in `weights`, falling back to `default`."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit(list(map(float, weights.values())))
    )
    return F.coalesce(weight_map[F.col("source")], F.lit(default))


class Mixture:
    """A mixture of `documents` with `total_share` times their word count, split by source `weight`.

    `weight` is an expression over `source` and `source_size`. Each source is capped at `max_epochs`
    epochs, and any shortfall is redistributed to the others by weight. Documents are never split,
    so a source misses its target by at most half a document. The result depends on the rows and
    the `seed`, not on row order or partitioning.

    Null is treated as a regular source. Null and empty texts have size 0 and are sampled with their
    block; sources with no words or no weight are skipped. Rows with the same source, id and text
    are sampled equally often. Empty input gives an empty mixture.
    """

    def __init__(
        self,
        documents: DataFrame,
        weight: Column,
        *,
        total_share: float,
        max_epochs: int,
        block_documents: int = 32,
        shard_words: int = 1 << 20,
        seed: int = 0,
    ) -> None:
        # Wrap the source in a struct to make the join key null-safe.
        source_key = F.struct("source").alias("origin")
        sample_key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("ticket")
        self._rows = documents.select(
            source_key, sample_key, F.struct("*").alias("row")
        )
        sizes = documents.select(
            source_key, sample_key, "doc_id", word_count().alias("size")
        )
        self._sizes = materialize(sizes, "sizes")
        sources = self._sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / block_documents).alias("source_blocks"),
        )
        self._sources = materialize(
            _with_word_targets(sources, weight, total_share, max_epochs), "targets"
        )
        (target_words,) = self._sources.agg(F.sum("target")).first()
        self.shards = max(math.ceil((target_words or 0) / shard_words), 1)
        assignments = _assign_blocks_to_shards(
            self._in_blocks(self._sizes), self.shards, seed
        )
        self._placements = materialize(assignments, "placements")

    def documents(self) -> DataFrame:
        """Return one row for each time a document is sampled, with its `shard` and `epoch`.

        Partitions hold whole shards in ascending order, with rows shuffled within each shard.
        Existing `shard` and `epoch` columns are replaced; other columns pass through.
        """
        sampled = self._with_draws(self._rows, "inner").select(
            "row", "ticket", F.inline("draws")
        )
        num_partitions = min(
            self.shards, int(sampled.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        )
        partition_id = (F.col("shard") * num_partitions / self.shards).cast("int")
        row = (
            F.col("row")
            .withField("shard", F.col("shard"))
            .withField("epoch", F.col("epoch"))
        )
        return (
            sampled.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("shard", F.xxhash64("ticket", "epoch"))
            .select(row.alias("row"))
            .select("row.*")
        )

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `shards` per row."""
        sampled_words = (F.col("size") * F.size("draws")).alias("taken")
        return self._with_draws(self._sizes, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            F.col("draws.shard").alias("shards"),
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        with_source = lookup(df, self._sources, ["origin"], spread_by=["ticket"])
        return with_source.withColumn("block", F.pmod("ticket", "source_blocks"))

    def _with_draws(self, df: DataFrame, how: str) -> DataFrame:
        assigned = self._in_blocks(df).join(self._placements, ["origin", "block"], how)
        draws = F.filter("draws", lambda draw: F.col("ticket") <= draw["last_ticket"])
        return assigned.withColumn("draws", F.coalesce(draws, F.array()))


def _with_word_targets(
    sources: DataFrame, weight: Column, total_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` word count. The unpartitioned windows hold one row per source.

    Uses water-filling: sources saturate in order of capacity per unit weight. Each source's `level`
    assumes all earlier sources are saturated and divides the remaining words by the remaining
    weight. The maximum of these levels is the actual allocation per unit weight.
    """
    capacity = F.when(F.col("weight") > 0, max_epochs * F.col("source_size")).otherwise(
        0
    )
    global_window = Window.partitionBy()
    saturation_order = Window.orderBy(F.try_divide(capacity, F.col("weight")), "origin")
    allocated = F.coalesce(
        F.sum(capacity).over(saturation_order.rowsBetween(*_PRECEDING_ROWS)), F.lit(0)
    )
    remaining_weight = F.sum("weight").over(
        Window.orderBy(F.try_divide(capacity, F.col("weight")).desc(), F.desc("origin"))
    )
    remaining_words = total_share * F.sum("source_size").over(global_window) - allocated
    return (
        sources.withColumn("source", F.col("origin.source"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target",
            F.least(F.col("weight") * F.max("level").over(global_window), capacity),
        )
        .select(*sources.columns, "target")
    )


def _assign_blocks_to_shards(
    documents: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Return each block's `draws`: the epoch, target shard and maximum sampling key of each."""
    sampled = materialize(_sample_blocks(documents, seed), "drawn-blocks")
    quotas = sampled.groupBy("origin").agg(F.count("*").alias("blocks"))
    rank = F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1)).alias(
        "turn"
    )
    allocations = allocate_quotas(quotas, num_shards, seed).select(
        "origin", rank, "shard"
    )
    fits_budget = F.col("words") <= F.col("room")
    max_key = (
        F.when(fits_budget, _MAX_SAMPLE_KEY)
        .otherwise(F.col("cut"))
        .alias("last_ticket")
    )
    return (
        # Force a sort-merge join: Spark estimates the quota tree's size from its root and would
        # otherwise broadcast the leaves.
        sampled.join(allocations.hint("merge"), ["origin", "turn"])
        .join(
            _compute_cutoffs(documents, sampled.filter(~fits_budget)),
            ["origin", "turn"],
            "left",
        )
        .groupBy("origin", "block")
        .agg(
            F.sort_array(F.collect_list(F.struct("epoch", "shard", max_key))).alias(
                "draws"
            )
        )
    )


def _sample_blocks(documents: DataFrame, seed: int) -> DataFrame:
    """Select the blocks that start before their source's target is reached.

    `turn` is a block's rank in sampling order, and `room` is the word budget left at its start.
    Running totals are computed within random strata and then across strata, so no window partition
    holds much more than the square root of a source's block count.
    """
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    )
    block_hash = F.xxhash64(F.lit(seed), "origin", "block", "epoch")
    blocks = (
        documents.filter(F.col("target") > 0)
        .groupBy("origin", "block", "source_size", "source_blocks", "target")
        .agg(F.sum("size").alias("words"))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("stratum", F.pmod(block_hash, F.ceil(F.sqrt("source_blocks"))))
    )
    stratum_keys = ["origin", "epoch", "stratum"]
    across_strata = Window.partitionBy("origin").orderBy("epoch", "stratum")
    strata = blocks.groupBy(stratum_keys).agg(
        F.sum("words").alias("words"), F.count("*").alias("n")
    )
    strata = strata.select(
        *stratum_keys,
        (F.sum("words").over(across_strata) - F.col("words")).alias("words_before"),
        (F.sum("n").over(across_strata) - F.col("n")).alias("blocks_before"),
    )
    within_stratum = Window.partitionBy(stratum_keys).orderBy(block_hash, "block")
    words_before = (
        F.col("words_before") + F.sum("words").over(within_stratum) - F.col("words")
    )
    return (
        blocks.join(strata, stratum_keys)
        .withColumn(
            "turn", F.col("blocks_before") + F.row_number().over(within_stratum) - 1
        )
        .withColumn("room", F.col("target") - words_before)
        .filter(F.col("room") > 0)
        .select("origin", "block", "epoch", "turn", "words", "room")
    )


def _compute_cutoffs(documents: DataFrame, last_blocks: DataFrame) -> DataFrame:
    """Find the sampling key `cut` that truncates each source's last block closest to its target."""
    sizes_by_key = (
        documents.select("origin", "block", "ticket", "size")
        .join(last_blocks, ["origin", "block"])
        .groupBy("origin", "turn", "room", "ticket")
        .agg(F.sum("size").alias("size"))
    )
    running_total = F.sum("size").over(
        Window.partitionBy("origin", "turn").orderBy("ticket")
    )
    return (
        sizes_by_key.withColumn("middle", running_total - F.col("size") / 2)
        .filter(F.col("middle") <= F.col("room"))
        .groupBy("origin", "turn")
        .agg(F.max("ticket").alias("cut"))
    )
