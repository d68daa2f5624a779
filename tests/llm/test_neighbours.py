"""Test nearest neighbour search against a brute-force reference implementation."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from trendstream.llm import queries
from trendstream.llm.dimension_scan import DimensionScan
from trendstream.llm.neighbours import VectorIndex


def create_vector_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def reference_neighbours(vectors, query_ids, k):
    """Return the exact top-k neighbours in an ID-to-vector dict, in the row format of `search`."""
    rows = []
    for query_id in query_ids:
        scores = [
            (-math.fsum(vectors[query_id] * v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def assert_search_quality(actual, vectors, query_ids, k):
    actual, expected = sorted(actual.collect()), reference_neighbours(
        vectors, query_ids, k
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for row in actual:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.93 * len(expected)


def test_scan_prunes_distant_candidates_before_last_block():
    """The later blocks are zeroed, so only early pruning can remove a candidate."""
    scan = DimensionScan(np.eye(32), block=16)
    query = np.zeros((2, 1, 16), np.float32)
    candidates = np.zeros((2, 2, 16), np.float32)
    candidates[0, :, 0] = np.sqrt([0.6, 0.98])
    _, unpruned_indices = scan.survivors(query, candidates, np.ones((1, 2), np.float32))
    assert unpruned_indices.tolist() == [0]


def test_scan_finds_top_k_candidates():
    rng = np.random.default_rng(0)
    query_vectors = rng.normal(size=(50, 70))
    vectors = rng.normal(size=(3000, 70))
    vectors *= rng.uniform(0.2, 3, size=(3000, 1)) * np.linspace(3, 0.1, 70)
    scan = DimensionScan(np.linalg.qr(rng.normal(size=(70, 70))).Q)
    hits = scan.search(query_vectors, np.full(50, -np.inf), vectors, 10)
    exact_top_k = np.argsort(-query_vectors @ vectors.T, axis=1)[:, :10]
    assert (hits.candidates == exact_top_k.ravel()).mean() > 0.98


def test_search_schema_and_recall_on_sample_data(spark, data_root):
    table = pq.read_table(data_root / "sf0.01" / "embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], np.array(table["embedding"])))
    neighbours_df = queries.nearest_neighbours(spark, str(data_root / "sf0.01"))
    assert neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert_search_quality(
        neighbours_df, vectors, sorted(n for n in vectors if n % 20 == 0), 20
    )


def test_search_handles_varying_norms_and_duplicate_vectors(spark, no_broadcast):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 24)) * rng.lognormal(0, 0.5, size=(900, 1))
    matrix[::3] = 2 * matrix[0]
    vectors_df = create_vector_df(spark, list(enumerate(matrix.tolist())))
    neighbours_df = VectorIndex(vectors_df, block_rows=40).search(
        vectors_df.filter("vec_id % 10 = 0"), 8
    )
    assert_search_quality(neighbours_df, dict(enumerate(matrix)), range(0, 900, 10), 8)


def test_search_ignores_invalid_vectors_and_finds_all_valid_ones(spark):
    valid = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [-1e-150, 0.0],
        4: [0.5, 1e150],
        5: [2.0, 0.0],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [
        *valid.items(),
        (1, [1.0, 0.0]),
        (5, [2.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid, 10),
    ]
    vectors_df = create_vector_df(spark, rows).withColumns(
        {"list": F.lit("old"), "score": F.lit("old")}
    )
    vectors = {vec_id: np.array(vector) for vec_id, vector in valid.items()}
    index = VectorIndex(vectors_df)
    assert_rows_equal(
        index.search(vectors_df, 20), reference_neighbours(vectors, vectors, 20)
    )
    assert index.search(vectors_df.filter("vec_id >= 10"), 20).isEmpty()
