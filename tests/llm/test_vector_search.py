"""Tests for exact and approximate vector search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import run_sql, read_sample_rows
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    collect_sorted_rows,
)
from tillworks.llm import queries, statements
from tillworks.llm.approximate_search import (
    build_index,
    estimate_and_rerank,
    search_top_k_cosine,
    binary_quantize,
    build_rotation_matrix,
)
from tillworks.llm.exact_search import (
    branch_and_bound,
    search_top_k_inner_product,
    build_vertical_layout,
)
from tillworks.llm.vector_blocks import BLOCKS_PER_WAVE, TopKCandidates

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTOR_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [9.0, 9.0]),
]


class CountingTopK(TopKCandidates):
    offered = 0

    def offer(self, queries, ids, scores):
        self.offered += len(ids)
        super().offer(queries, ids, scores)


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    matches = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1).tolist()
        top_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        matches += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return matches


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_exact_search_handles_ties_and_duplicate_vectors_across_blocks(spark):
    vectors = np.random.default_rng(1).integers(-3, 4, (900, 13)).astype(float)
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))

    result_df = search_top_k_inner_product(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, k=7, block_values=4000
    )

    assert_rows_equal(result_df, brute_force_top_k(vectors, range(0, 900, 2), 7))


def test_batching_queries_into_waves_preserves_results(spark):
    vectors = np.random.default_rng(5).integers(-9, 10, (330, 8)).astype(float)
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))

    exact_df = search_top_k_inner_product(vectors_df, vectors_df, k=4, block_values=400)
    approximate_df = search_top_k_cosine(
        vectors_df, build_index(vectors_df, block_values=400), k=4
    )

    assert_rows_equal(exact_df, brute_force_top_k(vectors, range(330), 4))
    assert (
        compute_recall(
            collect_sorted_rows(approximate_df),
            brute_force_top_k(l2_normalize(vectors), range(330), 4),
        )
        >= 0.98
    )
    assert len({file.rsplit("/", 1)[0] for file in exact_df.inputFiles()}) == math.ceil(
        330 * 8 / 400 / BLOCKS_PER_WAVE
    )


def test_branch_and_bound_prunes_most_pairs():
    vectors = np.random.default_rng(2).integers(-20, 21, (8000, 64)).astype(float)
    top_k = CountingTopK(np.arange(10), k=5)

    branch_and_bound(
        vectors[:10],
        {"ids": np.arange(8000), **build_vertical_layout(vectors, 8)},
        top_k,
    )

    assert top_k.ids.ravel().tolist() == [
        row[2] for row in brute_force_top_k(vectors, range(10), 5)
    ]
    assert top_k.offered < 0.02 * 10 * 8000


def test_exact_search_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [4.0, 4.0]),
        (3, []),
        (4, [0.0, 0.0]),
        *INVALID_VECTOR_ROWS,
    ]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "'x' AS score", "'x' AS block", "'x' AS query_id"
    )

    result_df = search_top_k_inner_product(
        vectors_df.filter("vec_id = 1 OR vec_id >= 90"), vectors_df, k=20
    )

    assert_rows_equal(result_df, [(1, 1, 2, 3.0), (1, 2, 3, 0.0), (1, 3, 4, 0.0)])


def test_quantized_search_meets_recall_target_with_exact_scores(spark):
    vectors = (
        np.random.default_rng(3).normal(0.2, 1, (3000, 48))
        * np.linspace(0.1, 50, 3000)[:, None]
    )
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))

    actual = collect_sorted_rows(
        search_top_k_cosine(
            vectors_df.filter("vec_id % 20 = 0"),
            build_index(vectors_df, block_values=50_000),
            k=5,
        )
    )

    assert (
        compute_recall(
            actual, brute_force_top_k(l2_normalize(vectors), range(0, 3000, 20), 5)
        )
        >= 0.98
    )
    assert all(
        score == pytest.approx(np.dot(*l2_normalize(vectors[[query_id, vec_id]])))
        for query_id, _, vec_id, score in actual
    )


def test_error_bounds_prune_most_vectors_before_reranking():
    vectors = np.random.default_rng(4).standard_normal((8000, 64))
    rotation = build_rotation_matrix(64, 256, seed=0)
    top_k = CountingTopK(np.arange(40), k=5)

    estimate_and_rerank(
        vectors[:40],
        {"ids": np.arange(8000), **binary_quantize(vectors, rotation)},
        top_k,
        rotation,
        2.5,
    )

    actual = [(query_id, None, vec_id) for query_id, vec_id, _ in zip(*top_k.columns())]
    assert (
        compute_recall(actual, brute_force_top_k(l2_normalize(vectors), range(40), 5))
        >= 0.98
    )
    assert top_k.offered < 0.06 * 40 * 8000


def test_approximate_search_handles_edge_case_rows(spark):
    duplicates = [(vec_id, [3.0, 4.0]) for vec_id in (7, 5, 5, 6)]
    rows = [
        *duplicates,
        (1, [3e300, 4e300]),
        (2, [-2.0]),
        (3, []),
        (4, [0.0, 0.0]),
        *INVALID_VECTOR_ROWS,
    ]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "'x' AS score", "'x' AS rank"
    )

    result_df = search_top_k_cosine(
        vectors_df.filter("vec_id IN (1, 3, 4) OR vec_id >= 90"),
        build_index(vectors_df),
        k=5,
    )

    assert_rows_equal(
        result_df, [(1, 1, 5, 1.0), (1, 2, 6, 1.0), (1, 3, 7, 1.0), (1, 4, 2, -0.6)]
    )


def test_identical_vectors_are_ranked_by_id(spark):
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)]
    )

    result_df = search_top_k_cosine(
        vectors_df.filter("vec_id = 1"), build_index(vectors_df, block_values=400), k=3
    )

    assert_rows_equal(result_df, [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 1.0)])


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    single_row_df = create_df(spark, VECTORS_SCHEMA, [(1, [1.0])])

    for queries_df, vectors_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search_top_k_inner_product(queries_df, vectors_df, k=3).count() == 0
        assert (
            search_top_k_cosine(queries_df, build_index(vectors_df), k=3).count() == 0
        )


def test_top_matches_equal_reference_sql(spark, sample_shop):
    expected = run_sql(sample_shop, "embeddings", statements.EXACT_TOP_MATCHES)

    assert_tables_equal(queries.exact_top_matches(spark, sample_shop), expected)


def test_top_matches_exclude_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [0.5, -0.01]),
        (1, [1.0, 1.0]),
        (20, [math.nan, 1.0]),
        *INVALID_VECTOR_ROWS,
    ]
    create_df(spark, "vec_id long, embedding array<float>", rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )

    assert_rows_equal(
        queries.exact_top_matches(spark, str(tmp_path)), [(0, 1, 1, 32 * 64 - 64)]
    )


def test_approximate_neighbours_meet_recall_target_on_sample_data(spark, sample_shop):
    rows = sorted(
        read_sample_rows(sample_shop, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_top_k(
        l2_normalize(np.array([row["embedding"] for row in rows])),
        range(0, len(rows), 50),
        5,
    )

    assert (
        compute_recall(
            collect_sorted_rows(queries.approximate_neighbours(spark, sample_shop)),
            expected,
        )
        >= 0.95
    )
