"""Iterative graph algorithms that checkpoint intermediate results to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.operators.joins import lookup
from trendstream.operators.reuse import (
    TempTables,
    cached,
    repartition_and_sort,
    materialize,
)
from trendstream.operators.skew import Salting

# Nodes with a higher out-degree than this have their edges sharded across tasks.
EDGES_PER_SHARD = 100_000

# Reusing a random node order lets merged nodes keep growing; reseeding recovers from a poor order.
_PASSES_PER_ORDER = 4

_CHECKPOINT_INTERVAL = 7
_HUB_ID = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component` representative.

    Each pass merges every node into a nearby node that comes early in a random order (Łącki,
    Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). The
    graph shrinks by a constant factor per pass, so even a long chain needs only O(log n) passes.
    """
    with TempTables() as temp_tables:
        merges = []
        edges = temp_tables.materialize(_simplify_edges(edges), "edges")
        while not edges.isEmpty():
            merges.append(
                _find_merge_targets(
                    edges, len(merges) // _PASSES_PER_ORDER, temp_tables
                )
            )
            edges = temp_tables.replace(
                edges, _simplify_edges(_contract_edges(edges, merges[-1])), "edges"
            )

        components = merges.pop() if merges else edges.toDF("node", "component")
        while merges:
            labels = components.toDF("component", "final")
            joined = lookup(
                merges.pop(), labels, ["component"], spread_by=["node"], how="left"
            )
            final_label = F.coalesce("final", "component").alias("component")
            components = joined.select("node", final_label)
            if merges:
                components = temp_tables.materialize(components, "components")
        return materialize(components, "components")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(endpoints).distinct()


def _find_merge_targets(
    edges: DataFrame, seed: int, temp_tables: TempTables
) -> DataFrame:
    """Map each node to the `component` it merges into, found in two hops.

    Each hop moves to the node with the lowest seeded hash among the node and its neighbours.
    """
    ranks = (
        F.struct(F.xxhash64(col, F.lit(seed)), F.col(col).alias("node"))
        for col in ("a", "b")
    )
    min_endpoint = F.least(*ranks).alias("first")
    candidates = edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
    hops = candidates.groupBy("node").agg(F.min("first")["node"].alias("next"))
    hops = temp_tables.materialize(hops, "steps")
    two_hops = lookup(
        hops, hops.toDF("next", "component"), ["next"], spread_by=["node"]
    )
    return temp_tables.replace(hops, two_hops.select("node", "component"), "merges")


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their merge targets."""
    contracted = edges
    for col, other_col in (("a", "b"), ("b", "a")):
        targets = merge_targets.withColumnRenamed("node", col)
        contracted = lookup(
            contracted,
            targets,
            [col],
            spread_by=[other_col],
            salting=Salting(edges, [col]),
        )
        contracted = contracted.select(F.col("component").alias(col), other_col)
    return contracted


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges (`source`, `target`, `weight`).

    Scores are initialized uniformly, and dangling nodes distribute their score to all nodes.
    Teleport and dangling mass is routed through a virtual hub node linked to every other node.
    Each iteration is then one join and one aggregation, with no global sum to wait for in between.
    """
    with TempTables() as temp_tables:
        edges = temp_tables.materialize(edges, "edges")
        node_index = materialize(_index_nodes(nodes, edges, damping), "nodes")
        links = temp_tables.replace(
            edges, _build_transition_links(node_index, edges, damping), "links"
        )
        scores = _iterate_scores(links, iterations, temp_tables)
    return node_index.join(scores, "id").select("node", "score")


def _iterate_scores(
    links: DataFrame, iterations: int, temp_tables: TempTables
) -> DataFrame:
    # Cache the links partitioned and sorted by join key to avoid reshuffling them every iteration.
    links = repartition_and_sort(links, "source", "shard")
    checkpoints: list[DataFrame] = []
    with cached(links):
        scores = _sum_by_target(
            links.filter(F.col("source") == _HUB_ID).withColumn("score", F.lit(1))
        )
        for iteration in range(1, iterations + 1):
            shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
            replicated_scores = scores.select(
                F.col("id").alias("source"), shard, "score"
            )
            scores = _sum_by_target(links.join(replicated_scores, ["source", "shard"]))
            if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
                scores = temp_tables.materialize(scores, "scores")
                temp_tables.release(*checkpoints)
                checkpoints = [scores]
        return materialize(scores, "scores")


def _index_nodes(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return each node's `id`, `total` outgoing weight, number of `shards` and `leak`.

    `leak` is the fraction of the node's score that goes to the hub.
    """
    outgoing = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / EDGES_PER_SHARD).alias("shards"),
    )
    return nodes.join(outgoing, "node", "left").select(
        "node",
        F.monotonically_increasing_id().alias("id"),
        "total",
        F.coalesce("shards", F.lit(1)).alias("shards"),
        F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping).alias("leak"),
    )


def _build_transition_links(
    node_index: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the transition probability (`share`) of each link, including those of the hub."""
    n_nodes = max(node_index.count(), 1)
    hub_shards = F.ceil(F.lit(n_nodes / EDGES_PER_SHARD))
    sources = node_index.select(F.col("node").alias("source"), "id", "total", "shards")
    targets = node_index.select(F.col("node").alias("target"), "id", "shards", "leak")
    transitions = lookup(edges, sources, ["source"], spread_by=["target"]).select(
        F.col("id").alias("source"),
        F.pmod(F.xxhash64("target"), "shards").alias("shard"),
        (damping * F.col("weight") / F.col("total")).alias("share"),
        "target",
    )
    from_hub = targets.withColumns(
        {
            "source": F.lit(_HUB_ID),
            "shard": F.pmod(F.xxhash64("id"), hub_shards),
            "share": F.lit(1 / n_nodes),
        }
    )
    to_nodes = lookup(
        transitions, targets, ["target"], spread_by=["source"]
    ).unionByName(from_hub)
    # Send the hub, in advance, the mass that the target nodes will redistribute next iteration.
    to_hub = to_nodes.groupBy("source", "shard").agg(
        F.sum(F.col("share") * F.col("leak")).alias("share"),
        F.lit(_HUB_ID).alias("id"),
        hub_shards.alias("shards"),
    )
    return to_nodes.select(to_hub.columns).unionByName(to_hub)


def _sum_by_target(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("id", "shards").agg(
        F.sum(F.col("score") * F.col("share")).alias("score")
    )
