"""Approximate nearest neighbour search with RaBitQ binary quantization (Gao and Long, SIGMOD 2024).

Each unit vector is decomposed into its block's centroid plus a residual. The residual is randomly rotated
and stored as one sign bit per dimension, with two scalars: one makes the inner product with those signs an
unbiased estimate, and the other bounds that estimate's error. A search computes the estimates with popcounts
and reranks with the full vector only if the estimate's upper bound could still reach the top `k`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from tillworks.llm.vector_blocks import (
    BLOCK_VALUES,
    Arrays,
    Blocks,
    TopKCandidates,
    Vectors,
    search_blocks,
    iter_growing_slices,
)

_QUERY_BITS = 4
_RERANKED_VALUES = 1 << 18


@dataclass(frozen=True)
class BinaryCodeIndex:
    """Blocks of `bits`-bit codes for vectors of up to `width` dimensions, with the rotation determined by `seed`."""

    blocks: Blocks
    width: int
    bits: int
    seed: int
    block_values: int


def build_index(
    candidates: DataFrame,
    min_bits: int = 256,
    seed: int = 0,
    block_values: int = BLOCK_VALUES,
) -> BinaryCodeIndex:
    """Quantize a DataFrame of `vec_id` and `embedding`, and store the index for reuse across searches.

    Other columns are ignored. Rows with a null or non-finite id, vector or component are dropped, as are
    zero vectors. Short vectors are zero-padded. Rows are deduplicated by id, keeping the vector that
    sorts first. Empty input produces an index that returns no results.

    Args:
        min_bits: shorter vectors are padded to this many dimensions, which tightens the error bound.
        block_values: number of vector components held by each task.
    """
    vectors = _filter_nonzero_vectors(candidates)
    width = vectors.width
    bits = -(-max(vectors.width, min_bits) // 64) * 64
    blocks = vectors.in_blocks(
        width,
        block_values,
        lambda block: binary_quantize(block, build_rotation_matrix(width, bits, seed)),
    )
    return BinaryCodeIndex(blocks.stored(), width, bits, seed, block_values)


def search_top_k_cosine(
    queries: DataFrame, index: BinaryCodeIndex, k: int, deviations: float = 2.5
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the exact cosine similarity of the original vectors, with ties broken by the smaller id.
    A query never matches its own id, and returns all candidates if there are fewer than `k`. Queries
    follow the same input rules as indexed rows.

    Args:
        deviations: error bound in standard deviations. Higher values rerank more rows and improve recall.
    """
    query_vectors = _filter_nonzero_vectors(queries)
    scan_fn = partial(
        estimate_and_rerank,
        turn=build_rotation_matrix(index.width, index.bits, index.seed),
        deviations=deviations,
    )
    return search_blocks(
        query_vectors,
        index.blocks,
        scan_fn,
        k,
        max(query_vectors.width, index.width),
        index.block_values,
    )


def build_rotation_matrix(width: int, bits: int, seed: int) -> np.ndarray:
    """Return the first `width` rows of a random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, width)))[0].T


def binary_quantize(vectors: np.ndarray, turn: np.ndarray) -> Arrays:
    """Quantize a block into packed sign bits and correction factors, keeping its vectors for reranking."""
    vectors, norms = _rescale_vectors(vectors)
    unit_vectors = vectors / norms[:, None]
    centroid = unit_vectors.mean(axis=0)
    residuals = (unit_vectors - centroid) @ turn
    bits = residuals.shape[1]
    squared_norms = np.square(residuals).sum(axis=1)
    scale = squared_norms / np.maximum(
        np.abs(residuals).sum(axis=1), np.finfo(float).tiny
    )
    error_stddev = np.sqrt(np.maximum(bits * scale**2 - squared_norms, 0) / (bits - 1))
    return {
        "codes": _pack_bits(residuals > 0),
        "scale": scale,
        "deviation": error_stddev,
        "centre": centroid,
        "towards_centre": (unit_vectors - centroid) @ centroid,
        "vectors": vectors,
        "lengths": norms,
    }


def estimate_and_rerank(
    queries: np.ndarray,
    block: Arrays,
    leaders: TopKCandidates,
    turn: np.ndarray,
    deviations: float,
) -> None:
    """Update `leaders` with exact cosine similarities for candidates whose upper bound reaches the top-k threshold."""
    queries, norms = _rescale_vectors(queries)
    queries = queries[:, : len(turn)]
    unit_vectors = queries / norms[:, None]
    residuals = (unit_vectors - block["centre"]) @ turn
    planes, min_value, step = _quantize_to_bit_planes(residuals)
    centroid_dots = (unit_vectors @ block["centre"])[:, None]
    residual_sums = residuals.sum(axis=1, keepdims=True)
    # Quantizing the query adds a separate error term.
    residual_norms = np.linalg.norm(residuals, axis=1)
    quantization_error = step[:, 0] * np.sqrt(residuals.shape[1] / 6)

    for batch_slice in iter_growing_slices(len(block["ids"])):
        codes = block["codes"][:, batch_slice]
        scale = block["scale"][batch_slice]
        masked_sums = min_value * np.bitwise_count(codes).sum(
            axis=0
        ) + step * _compute_level_sums(planes, codes)
        estimate = (
            centroid_dots
            + block["towards_centre"][batch_slice]
            + scale * (2 * masked_sums - residual_sums)
        )
        variance = np.outer(
            residual_norms**2, block["deviation"][batch_slice] ** 2
        ) + np.outer(quantization_error**2, scale**2)
        rerank_indices = np.flatnonzero(
            estimate + deviations * np.sqrt(variance) >= leaders.to_beat[:, None]
        )

        for pair_indices in np.array_split(
            rerank_indices, len(rerank_indices) * len(turn) // _RERANKED_VALUES + 1
        ):
            query_idx, candidate_idx = np.divmod(pair_indices, codes.shape[1])
            candidate_idx += batch_slice.start
            dot_products = (queries[query_idx] * block["vectors"][candidate_idx]).sum(
                axis=1
            )
            leaders.offer(
                query_idx,
                block["ids"][candidate_idx],
                dot_products / (norms[query_idx] * block["lengths"][candidate_idx]),
            )


def _filter_nonzero_vectors(df: DataFrame) -> Vectors:
    return Vectors(df.filter(exists("embedding", lambda value: value != 0)))


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and norms scaled by powers of two, which preserves cosines and prevents overflow when squaring."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.square(vectors).sum(axis=1))


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of bits into 64-bit words, with output shape (words, rows)."""
    return np.ascontiguousarray(np.packbits(bits, axis=1).view(np.uint64).T)


def _quantize_to_bit_planes(
    residuals: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Quantize each component as `min_value + step * level` and pack the levels into bit planes."""
    min_value = residuals.min(axis=1, keepdims=True)
    step = np.maximum(
        np.ptp(residuals, axis=1, keepdims=True) / (2**_QUERY_BITS - 1),
        np.finfo(float).tiny,
    )
    levels = np.rint((residuals - min_value) / step).astype(np.uint8)
    return (
        [_pack_bits(levels >> bit & 1) for bit in range(_QUERY_BITS)],
        min_value,
        step,
    )


def _compute_level_sums(planes: list[np.ndarray], codes: np.ndarray) -> np.ndarray:
    """Sum each query's quantization levels over the set bits of each code."""
    sums = np.zeros((planes[0].shape[1], codes.shape[1]), np.int32)
    for plane in reversed(planes):
        sums <<= 1
        for query_words, code_words in zip(plane, codes):
            sums += np.bitwise_count(query_words[:, None] & code_words)
    return sums
