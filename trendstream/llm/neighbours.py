"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index.

A query probes the inverted lists with the closest centroids, and `DimensionScan` searches each one.
The first few probes set a score threshold, so later probes prune most candidates and return few.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from trendstream.llm import arrays
from trendstream.llm.corpus import bounded_sample, uniform
from trendstream.llm.dimension_scan import (
    DimensionScan,
    Hits,
    to_padded_matrix,
    normalize_vectors,
)
from trendstream.llm.workers import arrow_udf_column
from trendstream.operators.reuse import materialize
from trendstream.session import SHUFFLE_PARTITIONS

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_KMEANS_ITERATIONS = 8
_ROWS_PER_PRODUCT = 1024


class VectorIndex:
    """An IVF index that assigns each valid row of `vectors` (`vec_id`, `embedding`) to one list.

    Vectors that are null or zero, contain a null or non-finite value, or have no id are dropped,
    both when indexing and as queries. Duplicate ids keep the smallest vector. Shorter vectors are
    zero-padded. Other columns are ignored, and empty inputs give empty results.

    The number of lists is about the square root of the vector count, capped at `max_lists`.
    Centroids are fitted on `sample_per_list` random vectors per list. A task compares at most about
    `block_rows` vectors with as many queries at a time, regardless of list size or query skew.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        max_lists: int = 4096,
        sample_per_list: int = 40,
        block_rows: int = 4096,
        seed: int = 0,
    ) -> None:
        self._block_rows = block_rows
        valid_vectors = materialize(_filter_valid_vectors(vectors), "vectors")
        self._size, dimensions = valid_vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        self._dimensions = dimensions or 1
        num_lists = min(math.isqrt(self._size), max_lists)
        with_sample_key = valid_vectors.withColumn(
            "lot", uniform("vec_id", F.lit(seed))
        )
        sample = bounded_sample(with_sample_key, num_lists * sample_per_list).toArrow()[
            "embedding"
        ]
        self._centroids = _fit_centroids(
            to_padded_matrix(sample, self._dimensions), num_lists
        )
        gaussian = np.random.default_rng(seed).normal(
            size=(self._dimensions, self._dimensions)
        )
        self._scan = DimensionScan(np.linalg.qr(gaussian).Q)
        nearest_list = self._lists_of(valid_vectors, 0, 1)[0]
        self._rows = materialize(
            valid_vectors.withColumn("list", nearest_list), "vector-lists"
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        target_recall: float = 0.97,
        calibration_queries: int = 200,
    ) -> DataFrame:
        """Return the approximate top `k` for each query: `query_id`, `rank`, `vec_id` and `score`.

        A query never matches its own id. Scores are inner products of the original vectors in
        double precision; rank 1 has the largest, and ties go to the smaller id. The number of lists
        to probe is calibrated on `calibration_queries` random queries: it is the smallest that
        reaches `target_recall` against their brute-force ground truth.
        """
        # Query dimensions beyond those of the index would only be multiplied by zero.
        queries = queries.withColumn(
            "embedding", F.slice("embedding", 1, self._dimensions)
        )
        queries = materialize(
            _filter_valid_vectors(queries).toDF("query_id", "embedding"), "queries"
        )
        num_probes = self._visits_needed(queries, k, target_recall, calibration_queries)
        initial_probes = math.isqrt(num_probes)

        unbounded = queries.withColumn("bar", F.lit(-math.inf))
        initial_hits = materialize(
            _top_k_hits(self._visit(unbounded, 0, initial_probes, k), k), "early-hits"
        )
        thresholds = initial_hits.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("bar")
        )
        bounded = queries.join(thresholds, "query_id", "left").fillna(
            {"bar": -math.inf}
        )
        # A query with fewer than k hits so far probes all remaining lists.
        stop = F.when(F.col("bar") > -math.inf, num_probes).otherwise(
            len(self._centroids)
        )
        remaining_hits = self._visit(bounded, initial_probes, stop, k)
        return _top_k_hits(initial_hits.drop("rank").unionByName(remaining_hits), k)

    def _visit(
        self, queries: DataFrame, first: int, stop: Column | int, k: int
    ) -> DataFrame:
        """Probe each query's lists ranked [`first`, `stop`) for top hits scoring at least `bar`."""
        probes = queries.withColumn("lists", self._lists_of(queries, first, stop))
        probes = (
            materialize(probes, "visits")
            .withColumn("list", F.explode("lists"))
            .drop("lists")
        )
        shard_counts, block_counts = (
            side.groupBy("list").agg(
                F.ceil(F.count("*") / self._block_rows).alias(name)
            )
            for side, name in ((self._rows, "shards"), (probes, "blocks"))
        )
        # Safe to broadcast: one row per list, so at most `max_lists` rows.
        grid = F.broadcast(
            materialize(shard_counts.join(block_counts, "list"), "list-sizes")
        )
        candidate_groups = _group_by_cell(
            self._rows.join(grid, "list"), "vec_id", "shard", "block"
        )
        query_groups = _group_by_cell(
            probes.join(grid, "list"), "query_id", "block", "shard"
        )
        scan = self._scan

        def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return _search_cell(scan, k, queries, candidates)

        return query_groups.cogroup(candidate_groups).applyInArrow(
            search_cell, _HITS_SCHEMA
        )

    def _visits_needed(
        self, queries: DataFrame, k: int, recall: float, sample_size: int
    ) -> int:
        with_sample_key = queries.withColumn("lot", uniform("query_id"))
        sample = (
            bounded_sample(with_sample_key, sample_size).toArrow().sort_by("query_id")
        )
        ids = sample["query_id"].to_numpy()
        matrix = to_padded_matrix(sample["embedding"], self._dimensions)
        hits = self._rows.mapInArrow(
            partial(_brute_force_search, matrix, ids, k + 1), _HITS_SCHEMA
        )
        # Safe to broadcast: at most `sample_size` * `k` rows.
        ground_truth = F.broadcast(_top_k_hits(hits, k))
        true_lists = (
            self._rows.join(ground_truth, "vec_id").select("query_id", "list").toArrow()
        )
        if not len(true_lists):
            return 1
        list_ranks = _rank_centroids(self._centroids, matrix).argsort(axis=1)
        true_list_ranks = list_ranks[
            np.searchsorted(ids, true_lists["query_id"]), true_lists["list"].to_numpy()
        ]
        return int(np.quantile(true_list_ranks, recall, method="higher")) + 1

    def _lists_of(self, df: DataFrame, first: int, stop: Column | int) -> Column:
        """Return each row's inverted lists ranked [`first`, `stop`) by centroid similarity."""
        select_lists = partial(_select_inverted_lists, self._centroids, first)
        inputs = [F.col("embedding"), F.lit(stop)]
        slice_size = _ROWS_PER_PRODUCT * self._dimensions
        return arrow_udf_column(
            df.sparkSession, select_lists, inputs, "lists array<int>", slice_size
        )["lists"]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return (
        vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _group_by_cell(
    df: DataFrame, id_column: str, salt_column: str, replica_column: str
) -> GroupedData:
    """Group rows by grid cell, salting on `salt_column` and replicating across `replica_column`."""
    cell_keys = ["list", "shard", "block"]
    salted = df.withColumn(
        salt_column, F.pmod(F.xxhash64(id_column), f"{salt_column}s")
    )
    salted = salted.withColumn(
        replica_column, F.explode(F.sequence(F.lit(0), F.col(f"{replica_column}s") - 1))
    )
    # Cells are compute-heavy for their size, so Spark must not coalesce the partitions.
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return (
        salted.drop("shards", "blocks")
        .repartition(num_partitions, *cell_keys)
        .groupBy(cell_keys)
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.filter(F.col("query_id") != F.col("vec_id"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _search_cell(
    scan: DimensionScan, k: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return a cell's top `k` + 1 hits for each query, since one may be the query itself."""
    candidates, hits = candidates.sort_by("vec_id"), Hits()
    if len(queries) and len(candidates):
        dimensions = len(scan.rotation)
        query_vectors, vectors = (
            to_padded_matrix(t["embedding"], dimensions) for t in (queries, candidates)
        )
        keep_indices = _first_k_duplicate_indices(vectors, k + 1)
        candidates = candidates.take(keep_indices)
        hits = scan.search(
            query_vectors, queries["bar"].to_numpy(), vectors[keep_indices], k + 1
        )
    return pa.table(
        {
            "query_id": queries["query_id"].take(hits.queries),
            "vec_id": candidates["vec_id"].take(hits.candidates),
            "score": hits.scores,
        }
    )


def _first_k_duplicate_indices(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's first `k` occurrences; later ones lose the tie-break."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    return np.sort(order[arrays.concat_ranges(0, np.bincount(group_ids)) < k])


def _brute_force_search(
    queries: np.ndarray,
    query_ids: np.ndarray,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's exact top `k` hits within one partition."""
    hits = Hits()
    thresholds = np.full(len(queries), -math.inf)
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_PRODUCT):
            chunk = batch.slice(start, _ROWS_PER_PRODUCT)
            scores = queries @ to_padded_matrix(chunk["embedding"], queries.shape[1]).T
            query_idx, vector_idx = (scores >= thresholds[:, None]).nonzero()
            new_hits = Hits(
                query_idx,
                chunk["vec_id"].to_numpy()[vector_idx],
                scores[query_idx, vector_idx],
            )
            hits = hits.best_with(new_hits, k, thresholds)
    yield pa.record_batch(
        {
            "query_id": query_ids[hits.queries],
            "vec_id": hits.candidates,
            "score": hits.scores,
        }
    )


def _select_inverted_lists(
    centroids: np.ndarray, first: int, vectors: pa.Array, lasts: pa.Array
) -> list:
    ranked_lists = _rank_centroids(
        centroids, to_padded_matrix(vectors, centroids.shape[1])
    ).astype(np.int32)
    return [
        [
            list_ids[first:stop]
            for list_ids, stop in zip(ranked_lists, lasts.to_pylist())
        ]
    ]


def _rank_centroids(centroids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return all centroid indices for each vector, sorted by descending cosine similarity."""
    return np.argsort(
        -(normalize_vectors(vectors)[0] @ centroids.T), axis=1, kind="stable"
    )


def _fit_centroids(sample: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit up to `max_centroids` by spherical k-means, seeded with the first distinct directions."""
    unit_vectors, _ = normalize_vectors(sample)
    unit_vectors = unit_vectors[
        np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])
    ]
    centroids = unit_vectors[:max_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        # A tiny weight on the previous centroid keeps it in place if its cluster becomes empty.
        sums = 1e-6 * centroids
        for start in range(0, len(unit_vectors), _ROWS_PER_PRODUCT):
            chunk = unit_vectors[start : start + _ROWS_PER_PRODUCT]
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids, _ = normalize_vectors(sums)
    return centroids
