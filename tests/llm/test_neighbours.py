from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnflow.llm import queries
from tarnflow.llm.neighbours import (
    CollisionIndex,
    QueryWindows,
    find_nearest_neighbours,
)
from tests.llm.support import read_captured_table
from tests.support import data_dir, create_df, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def validate_and_compute_recall(result_df, vectors: np.ndarray, k: int) -> float:
    """Validate every score and each query's ranking, then return recall@k against a brute-force search."""
    neighbours_by_query = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12, abs=1e-12
        )
        neighbours_by_query[row.query_id].append((-row.score, row.vec_id))
    assert sorted(neighbours_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, rows in neighbours_by_query.items():
        assert rows == sorted(rows) and len(rows) == k
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(-(vectors @ vectors[query_id]), kind="stable")
            if vec_id != query_id
        ][:k]
        hits += len(set(exact_top_k) & {vec_id for _, vec_id in rows})
    return hits / (k * len(neighbours_by_query))


def test_recall_on_captured_embeddings(spark):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(
                read_captured_table("embeddings", "sf0.1"), key=lambda r: r["vec_id"]
            )
        ]
    )
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, data_dir("sf0.1")), vectors, 20
        )
        >= 0.95
    )


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((1500, 16)) * rng.uniform(0.2, 3, (1500, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    embeddings_df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(
        embeddings_df.where(F.col("vec_id") % 20 == 0),
        embeddings_df,
        k=5,
        shard_rows=400,
        block_rows=30,
    )
    assert validate_and_compute_recall(result_df, vectors.astype(np.float64), 5) >= 0.95


def test_index_selects_small_fraction_of_vectors_as_candidates():
    vectors = np.random.default_rng(2).standard_normal((8000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(vectors, threshold=158, seed=0)
    windows = QueryWindows(index, vectors[:1] @ index.lines.T)
    assert windows.widen(np.arange(1), np.array([index.usual_radius(10)])).mean() < 0.05


def test_widening_windows_counts_collisions_across_projections():
    vectors = np.random.default_rng(3).standard_normal((100, 8))
    index = CollisionIndex(vectors := np.sign(vectors), threshold=158, seed=0)
    projected = vectors / index.scale @ index.lines.T
    windows = QueryWindows(index, projected[:2])
    for query, radius in ((0, 0.1), (1, 0.2), (0, 0.4), (0, 1.0), (1, 1.3)):
        candidate_mask = windows.widen(np.array([query]), np.array([radius]))
        counter_bits = np.unpackbits(
            windows.digits[:, query].view(np.uint8), 1, len(vectors), "little"
        )
        collision_counts = 2 ** np.arange(9) @ counter_bits - (256 - index.threshold)
        # With one vector per page, each window also includes the vector immediately before it.
        overcount = collision_counts - (
            np.abs(projected - projected[query]) <= 1.5 * radius
        ).sum(axis=1)
        assert overcount.min() >= 0 and overcount.sum() <= len(index.lines)
        assert candidate_mask.tolist() == [
            (collision_counts >= index.threshold).tolist()
        ]


def test_ranking_is_exact_for_vectors_indistinguishable_in_float32():
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal(64) + 1e-7 * rng.standard_normal((500, 64))
    results = CollisionIndex(vectors, threshold=158, seed=0).search(
        vectors[:3], 5, 0.5, np.ones((3, 500), bool)
    )
    assert [result.places.tolist() for result in results] == np.argsort(
        -(vectors[:3] @ vectors.T)
    )[:, :5].tolist()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (1, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (3, [-1.0, 0.0]),
        (3, [9.0, 0.0]),
    ]
    embeddings_df = create_df(
        spark,
        SCHEMA,
        [
            *valid_rows,
            (4, [1.0, 1.0, 1.0]),
            (None, [9.0, 9.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    embeddings_df = embeddings_df.withColumns(
        dict.fromkeys(["shard", "block", "length", "score", "rank"], F.lit("extra"))
    )
    queries_df = embeddings_df.where(F.col("vec_id").isin(0, 4, 10, 12))
    assert collect_sorted_rows(find_nearest_neighbours(queries_df, embeddings_df)) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
    assert (
        collect_sorted_rows(find_nearest_neighbours(queries_df, embeddings_df.limit(0)))
        == collect_sorted_rows(
            find_nearest_neighbours(embeddings_df.limit(0), embeddings_df)
        )
        == []
    )
