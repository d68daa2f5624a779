"""Tests for source mixing: target sizes, quota tree allocation and sharding."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, physical_plan
from tests.llm import samples
from trendstream.llm import queries
from trendstream.llm.corpus import WORD_PATTERN
from trendstream.llm.mixing import Mixture, weights_by_name, round_robin_weights
from trendstream.llm.quota_tree import allocate_quotas, sample_hypergeometric


def reference_targets(sizes):
    """Allocate targets by weight, capping sources at their limit and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_limit = [
            name for name, weight in weights.items() if weight * scale > 2 * sizes[name]
        ]
        if not over_limit:
            return targets | {name: weight * scale for name, weight in weights.items()}
        for name in over_limit:
            targets[name] = 2.0 * sizes[name]
            del weights[name]


def assert_meets_targets(usage, rows):
    """Assert that each source's usage meets its target, given `(doc_id, text, source)` rows."""
    usage, usage_by_source = {row.doc_id: row for row in usage.collect()}, defaultdict(
        list
    )
    for doc_id, text, source in rows:
        assert usage[doc_id].size == len(re.findall(WORD_PATTERN, text or ""))
        assert usage[doc_id].taken in (0, usage[doc_id].size, 2 * usage[doc_id].size)
        usage_by_source[source].append(usage[doc_id])
    sizes = {
        source: sum(row.size for row in group)
        for source, group in usage_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        group = usage_by_source[source]
        assert {row.source_size for row in group} == {sizes[source]}
        assert {round(row.target, 6) for row in group} == {round(target, 6)}
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (F.lit(n).cast("long") for n in (30, 22, 12))
    sample_col = sample_hypergeometric(population, successes, draws, F.col("id")).alias(
        "drawn"
    )
    counts = dict(spark.range(40_000).groupBy(sample_col).count().collect())
    assert set(counts) <= set(range(4, 13))
    for count in range(4, 13):
        expected = (
            40_000 * math.comb(22, count) * math.comb(8, 12 - count) / math.comb(30, 12)
        )
        assert abs(counts.get(count, 0) - expected) < 4 * math.sqrt(expected) + 1


def test_allocation_preserves_quotas_and_balances_shards(spark):
    quotas = {"huge": 10**9, "middle": 123_457, "one": 1}
    quotas_df = spark.createDataFrame(
        list(quotas.items()), "origin string, blocks long"
    )
    allocations = sorted(allocate_quotas(quotas_df, shards=777, seed=0).collect())
    source_totals, shard_sizes = Counter(), Counter()
    for shard, source, first_block, n_blocks in allocations:
        assert first_block == source_totals[source]
        source_totals[source] += n_blocks
        shard_sizes[shard] += n_blocks
    assert source_totals == quotas and sorted(shard_sizes) == list(range(777))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    # As in a uniform shuffle, a small source's per-shard count has a variance close to its mean.
    counts = [row.blocks for row in allocations if row.origin == "middle"]
    mean = 123_457 / 777
    assert sum((count - mean) ** 2 for count in counts) / 777 == pytest.approx(
        mean, rel=0.2
    )


def test_source_mix_meets_targets_on_sample_data(spark, data_root):
    table = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    usage_df = queries.source_mix(spark, str(data_root / "sf0.01"))
    assert "Python" not in physical_plan(usage_df)
    assert_meets_targets(usage_df, zip(table["doc_id"], table["text"], table["source"]))


def test_shards_match_usage_report_regardless_of_partitioning(spark, no_broadcast):
    rng = random.Random(0)
    sources = rng.choices(["hot", "Z", "é", "a", None], [9, 1, 3, 4, 2], k=900)
    rows = [
        (n, samples.prose(rng.randint(0, 40), n), None, s)
        for n, s in enumerate(sources)
    ]
    rows += [(1000, None, None, "silent"), (1001, None, None, "hot")]
    docs = samples.documents(spark, rows)
    mix, repartitioned_mix = (
        Mixture(
            df,
            round_robin_weights(3, 1, 2),
            total_share=1.5,
            max_epochs=2,
            block_documents=3,
            shard_words=2500,
        )
        for df in (docs, docs.repartition(7))
    )
    assert_meets_targets(
        mix.usage(), [(doc_id, text, source) for doc_id, text, _, source in rows]
    )
    mixed_rows = mix.documents().collect()
    assert mixed_rows == repartitioned_mix.documents().collect()
    reported_df = mix.usage().select("doc_id", F.explode("shards"))
    assert_rows_equal(reported_df, [(row.doc_id, row.shard) for row in mixed_rows])
    assert [row.shard for row in mixed_rows] == sorted(row.shard for row in mixed_rows)
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    for shard in range(mix.shards):
        shard_sources = [row.source for row in mixed_rows if row.shard == shard]
        assert (
            sum(a != b for a, b in zip(shard_sources, shard_sources[1:]))
            > len(shard_sources) / 3
        )


def test_mixture_with_named_weights_handles_edge_cases(spark):
    rows = [(doc_id, text, None, "odd") for doc_id, text in samples.edge_case_rows()]
    conflicting_df = samples.documents(
        spark, [*rows, (500, "not wanted", None, "other")]
    ).withColumns(
        {
            name: F.lit("old")
            for name in ("size", "origin", "ticket", "block", "target", "shard")
        }
    )
    mix = Mixture(
        conflicting_df, weights_by_name({"odd": 1}), total_share=9, max_epochs=3
    )
    mixed_df = mix.documents().select("doc_id", "text", "size")
    assert_rows_equal(mixed_df, [(*row[:2], "old") for row in rows] * 3)
    assert mix.usage().count() == len(rows) + 1
