"""Exact top-k search by branch and bound over columns (de Vries et al., SIGMOD 2002).

Each block of candidates is stored in columnar layout, with dimensions sorted by descending sum of
squares. Scores are accumulated a few dimensions at a time. The contribution of the remaining dimensions
is bounded by the product of the query's and the candidate's norms over them, so pairs that cannot reach
the query's k-th best score are pruned, and the rest are compacted before the next dimensions are read.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tillworks.llm.vector_blocks import (
    BLOCK_VALUES,
    Arrays,
    TopKCandidates,
    Vectors,
    search_blocks,
    iter_growing_slices,
)

# A dense matrix product over all pairs is cheaper than gathering more than this fraction of them.
_COMPACTION_THRESHOLD = 1 / 16
# Relax bounds by this fraction of the maximum possible score, so rounding never prunes a true top-k result.
_ROUNDING_TOLERANCE = 1e-12


def search_top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    dimension_blocks: int = 8,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query, or all of them if there are fewer.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The result has `query_id`,
    a 1-based `rank`, `vec_id` and `score`. Scores are doubles, so they are exact for integers below 2^53.

    Ties go to the smaller id, and a query never matches its own id. Rows whose id, vector or any component
    is null or non-finite are skipped. Short vectors are zero-padded. Duplicate ids are deduplicated,
    keeping the smallest vector. If either input is empty, the result is empty.

    Args:
        dimension_blocks: number of steps in which a score is accumulated.
        block_values: number of vector components a task holds from each input.
    """
    query_vectors = Vectors(queries)
    candidate_vectors = Vectors(candidates)
    width = (
        -(-max(query_vectors.width, candidate_vectors.width) // dimension_blocks)
        * dimension_blocks
    )
    blocks = candidate_vectors.in_blocks(
        width,
        block_values,
        lambda vectors: build_vertical_layout(vectors, dimension_blocks),
    )
    return search_blocks(
        query_vectors, blocks, branch_and_bound, k, width, block_values
    )


def build_vertical_layout(vectors: np.ndarray, dimension_blocks: int) -> Arrays:
    """Return the dimension `order`, `columns` indexed by (block, dimension, vector), and suffix norms as `remaining`."""
    order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
    columns = _to_dimension_blocks(vectors, order, dimension_blocks)
    return {
        "order": order,
        "columns": columns,
        "remaining": _compute_suffix_norms(columns),
    }


def branch_and_bound(
    queries: np.ndarray, block: Arrays, leaders: TopKCandidates
) -> None:
    """Score a block of candidates and submit those that are not pruned to `leaders`."""
    num_steps = len(block["columns"])
    query_columns = _to_dimension_blocks(queries, block["order"], num_steps)
    query_norms = _compute_suffix_norms(query_columns)
    for batch_slice in iter_growing_slices(len(block["ids"])):
        columns = block["columns"][:, :, batch_slice]
        candidate_norms = block["remaining"][:, batch_slice]
        thresholds = (
            leaders.to_beat
            - _ROUNDING_TOLERANCE * query_norms[0] * candidate_norms[0].max()
        )

        scores = np.zeros((len(queries), columns.shape[2]))
        for steps_done in range(1, num_steps + 1):
            scores += query_columns[steps_done - 1].T @ columns[steps_done - 1]
            is_active = (
                scores + np.outer(query_norms[steps_done], candidate_norms[steps_done])
                > thresholds[:, None]
            )
            if np.count_nonzero(is_active) < _COMPACTION_THRESHOLD * is_active.size:
                break

        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(is_active), is_active.shape[1]
        )
        scores = scores[query_idx, candidate_idx]
        for step in range(steps_done, num_steps):
            scores += (
                query_columns[step].take(query_idx, axis=1)
                * columns[step].take(candidate_idx, axis=1)
            ).sum(axis=0)
            is_active = (
                scores
                + query_norms[step + 1, query_idx]
                * candidate_norms[step + 1, candidate_idx]
                > thresholds[query_idx]
            )
            query_idx = query_idx[is_active]
            candidate_idx = candidate_idx[is_active]
            scores = scores[is_active]
        leaders.offer(query_idx, block["ids"][batch_slice][candidate_idx], scores)


def _to_dimension_blocks(
    vectors: np.ndarray, order: np.ndarray, dimension_blocks: int
) -> np.ndarray:
    return np.ascontiguousarray(vectors.T[order]).reshape(
        dimension_blocks, -1, len(vectors)
    )


def _compute_suffix_norms(columns: np.ndarray) -> np.ndarray:
    """Return an array whose row `n` is each vector's L2 norm excluding its first `n` dimension blocks."""
    squares = np.pad(np.square(columns).sum(axis=1), ((0, 1), (0, 0)))
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])
