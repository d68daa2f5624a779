"""Allocate each source's blocks to shards as a global shuffle would, without shuffling them.

The root of a binary tree holds every source's quota of blocks. Each node splits its quotas between
the two halves of its shards with one multivariate hypergeometric draw. Quotas thus stay exact,
shard sizes differ by at most one block, and the cost scales with shard count, not data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.llm.corpus import uniform
from trendstream.session import SHUFFLE_PARTITIONS

# Number of tree levels to expand before repartitioning the subtrees across tasks.
_LEVELS_PER_STAGE = 4


def allocate_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split `quotas` (`origin`, `blocks`) among `shards`, numbered from 0.

    Each output row assigns `blocks` blocks of an `origin` to a `shard`, starting at block index
    `first`. The ranges of an origin are disjoint and ordered by shard.
    """
    quota = F.struct("origin", F.lit(0).cast("long").alias("first"), "blocks")
    nodes = quotas.agg(
        F.lit(0).cast("long").alias("shard"),
        F.lit(shards).cast("long").alias("width"),
        F.sort_array(F.collect_list(quota)).alias("quotas"),
    )
    for depth in range((shards - 1).bit_length()):
        if depth and depth % _LEVELS_PER_STAGE == 0:
            num_partitions = int(quotas.sparkSession.conf.get(SHUFFLE_PARTITIONS))
            nodes = nodes.repartition(num_partitions, "shard")
        nodes = _split_nodes(nodes, seed)
    return nodes.select("shard", F.inline("quotas"))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the `successes` in `population` appear in `draws` without replacement.

    Uses the Gumbel-max trick: add Gumbel noise to each count's log-probability and take the argmax.
    Tail counts with a combined probability below 1e-21, by Hoeffding's bound, are skipped.
    """
    mean = successes * (draws / population)
    max_deviation = 5 * F.sqrt(F.least(successes, draws))
    min_count = F.greatest(
        F.floor(mean - max_deviation), successes + draws - population, F.lit(0)
    )
    max_count = F.least(F.ceil(mean + max_deviation), successes, draws)

    def add_gumbel_noise(log_weight: Column, count: Column) -> Column:
        noise = -F.log(-F.log(uniform(seed, count)))
        return F.struct((log_weight + noise).alias("value"), count.alias("count"))

    def update_argmax(state: Column, count: Column) -> Column:
        remaining_failures = population - successes - draws + count
        pmf_ratio = (
            (successes - count + 1) / count * (draws - count + 1) / remaining_failures
        )
        log_weight = state["log_weight"] + F.log(pmf_ratio)
        best = F.greatest(state["best"], add_gumbel_noise(log_weight, count))
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    initial_state = F.struct(
        F.lit(0.0).alias("log_weight"),
        add_gumbel_noise(F.lit(0.0), min_count).alias("best"),
    )
    remaining_counts = F.array_remove(F.sequence(min_count, max_count), min_count)
    return F.aggregate(remaining_counts, initial_state, update_argmax)["best"]["count"]


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node, which spans `width` shards starting at `shard`, into its two children."""
    left_width = F.shiftright("width", 1)
    total_blocks = F.aggregate(
        "quotas.blocks", F.lit(0).cast("long"), lambda acc, x: acc + x
    )

    def sample_left_share(state: Column, quota: Column) -> Column:
        """Sample one source's share of the left child, given the shares of preceding sources."""
        draw_seed = F.xxhash64(F.lit(seed), "shard", "width", F.size(state["shares"]))
        sampled = F.array(
            sample_hypergeometric(
                state["rest"], quota["blocks"], state["wanted"], draw_seed
            )
        )
        return F.transform(
            sampled,
            lambda share: F.struct(
                (state["rest"] - quota["blocks"]).alias("rest"),
                (state["wanted"] - share).alias("wanted"),
                F.array_append(state["shares"], share).alias("shares"),
            ),
        )[0]

    initial_state = F.struct(
        total_blocks.alias("rest"),
        F.call_function("div", total_blocks * left_width, F.col("width")).alias(
            "wanted"
        ),
        F.array().cast("array<long>").alias("shares"),
    )
    left_quotas = F.zip_with(
        "quotas", "shares", lambda quota, share: quota.withField("blocks", share)
    )
    right_quotas = F.zip_with("quotas", "shares", _remaining_quota)
    children = F.array(
        _make_node(F.col("shard"), left_width, left_quotas),
        _make_node(
            F.col("shard") + left_width, F.col("width") - left_width, right_quotas
        ),
    )
    with_shares = nodes.withColumn(
        "shares", F.aggregate("quotas", initial_state, sample_left_share)["shares"]
    )
    return with_shares.select(F.inline(children)).filter(F.size("quotas") > 0)


def _remaining_quota(quota: Column, share: Column) -> Column:
    shifted = quota.withField("first", quota["first"] + share)
    return shifted.withField("blocks", quota["blocks"] - share)


def _make_node(shard: Column, width: Column, quotas: Column) -> Column:
    nonempty_quotas = F.filter(quotas, lambda quota: quota["blocks"] > 0)
    return F.struct(
        shard.alias("shard"), width.alias("width"), nonempty_quotas.alias("quotas")
    )
