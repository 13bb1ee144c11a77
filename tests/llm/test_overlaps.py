"""Test the similarity bounds against a brute-force comparison of all token span pairs."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tillworks.llm.overlaps import TokenOverlapIndex
from tillworks.llm.ragged import RaggedArray

MIN_SPAN_LENGTH = 8


def get_span_token_sets(tokens: np.ndarray) -> dict[tuple[int, int], set[int]]:
    bounds = combinations(range(len(tokens) + 1), 2)
    return {
        (start, end): set(tokens[start:end].tolist())
        for start, end in bounds
        if end - start >= MIN_SPAN_LENGTH
    }


@pytest.mark.parametrize("similarity", [0.7, 0.8, 1.0])
def test_candidates_cover_all_similar_spans_and_prune_most_other_pairs(similarity):
    rng, count = np.random.default_rng(5), 100
    template = np.array([0, 1, 2, 3, 4, 5, 2, 3, 6, 7, 8, 9, 10, 11])
    mutated = np.where(
        rng.random((count, 14)) < 0.15, rng.integers(40, size=(count, 14)), template
    )
    sequences = [sequence[rng.integers(4) :].astype(np.uint32) for sequence in mutated]
    tokens = RaggedArray.of_lengths(
        np.concatenate(sequences), [len(sequence) for sequence in sequences]
    )
    is_eligible = RaggedArray(rng.random(len(tokens.values)) < 0.3, tokens.offsets)
    tile_ids = np.arange(count) // 70
    doc_ids = np.arange(count) // 2
    is_query = rng.random(count) < 0.4

    candidates = TokenOverlapIndex(tokens, tile_ids, doc_ids, is_query).candidates(
        is_eligible.values, MIN_SPAN_LENGTH, similarity
    )

    candidate_spans = {}
    for query, sources, overlap_mask, spans in candidates:
        assert overlap_mask.tolist() == [
            np.isin(sequences[query], sequences[source]).tolist() for source in sources
        ]
        for source_index, start, end in spans.T:
            candidate_spans.setdefault((query, sources[source_index]), []).append(
                (start, end)
            )
    pairs = [
        (query, source)
        for source, query in combinations(range(count), 2)
        if is_query[query] and not is_query[source]
    ]
    pairs = [
        (query, source)
        for query, source in pairs
        if tile_ids[query] == tile_ids[source] and doc_ids[source] < doc_ids[query]
    ]
    similar_pairs = set()
    for query, source in pairs:
        source_sets = get_span_token_sets(sequences[source]).values()
        for (start, end), query_set in get_span_token_sets(sequences[query]).items():
            # A matching span's first and last tokens must also appear in the source span.
            boundary_tokens = {
                int(sequences[query][start]),
                int(sequences[query][end - 1]),
            }
            max_jaccard = max(
                (
                    len(query_set & source_set) / len(query_set | source_set)
                    for source_set in source_sets
                    if boundary_tokens <= source_set
                ),
                default=0,
            )
            if max_jaccard >= similarity and is_eligible[query][start:end].any():
                similar_pairs.add((query, source))
                assert any(
                    low <= start and end <= high
                    for low, high in candidate_spans[query, source]
                )
    assert similar_pairs and set(candidate_spans) <= set(pairs)
    assert len(candidate_spans) - len(similar_pairs) < 0.5 * (
        len(pairs) - len(similar_pairs)
    )
