"""Vectorized pruning of pairs of short token lists that cannot share a similar passage.

Two upper bounds on the similarity are used. The first counts only the query tokens missing from a source, and
is computed for a block of sources at a time. The second also counts the source tokens missing from the query.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tillworks.llm.ragged import RaggedArray, is_run_start, concat_ranges

_MASK_DTYPE = np.dtype("<u2")
_LANES = 8 * _MASK_DTYPE.itemsize
_CELLS_PER_BATCH = 1 << 17


class TokenOverlapIndex:
    """Inverted index from each token to the sources in its tile that contain it, with one bitmask per source block.

    Members must be sorted by `tile` and `doc`. Members that are not queries are the sources.
    """

    def __init__(
        self,
        tokens: RaggedArray,
        tile: np.ndarray,
        doc: np.ndarray,
        is_query: np.ndarray,
    ):
        self._lengths = tokens.lengths
        self._sources = np.flatnonzero(~is_query)
        self._width = int(self._lengths.max())
        self._number = np.min_scalar_type(-self._width - 1)
        sources_before = np.cumsum(~is_query) - ~is_query
        self._first_source = np.maximum.accumulate(sources_before * is_run_start(tile))
        self._earlier = is_query * (
            np.maximum.accumulate(sources_before * is_run_start(tile, doc))
            - self._first_source
        )
        block, lane = np.divmod(sources_before - self._first_source, _LANES)
        np.maximum.at(block_counts := np.zeros(tile[-1] + 1, np.int64), tile, block + 1)

        sorted_keys = np.sort(
            tokens.values.astype(np.int64) << 31 | np.arange(len(tokens.values))
        )
        position = sorted_keys & 0x7FFFFFFF
        token_id = sorted_keys >> 31
        member = np.arange(len(tokens)).repeat(self._lengths)[position]
        position -= tokens.offsets[member]
        run_starts = np.flatnonzero(is_run_start(token_id, tile[member]))
        is_first = is_run_start(token_id, member)
        is_query_token = is_query[member]
        cells = member * self._width + position

        # Tokens found only in a tile's queries or only in its sources all point to the empty masks at the front.
        is_shared = np.logical_or.reduceat(
            is_query_token, run_starts
        ) & ~np.logical_and.reduceat(is_query_token, run_starts)
        widths = is_shared * block_counts[tile[member[run_starts]]]
        slots = (is_shared * (block_counts.max() + widths.cumsum() - widths)).repeat(
            np.diff(run_starts, append=len(position))
        )
        postings = np.flatnonzero(is_first & ~is_query_token & (slots > 0))
        self._masks = np.zeros(block_counts.max() + widths.sum(), _MASK_DTYPE)
        np.add.at(
            self._masks,
            slots[postings] + block[member[postings]],
            (1 << lane).astype(_MASK_DTYPE)[member[postings]],
        )

        self._slots = np.zeros((len(tokens), self._width), np.int64)
        self._first_at = np.full(self._slots.shape, self._width, self._number)
        self._slots.put(cells, slots)
        self._first_at.put(cells, position[is_first][is_first.cumsum() - 1])
        self._is_first = self._first_at == np.arange(self._width)

    def candidates(
        self, is_active: np.ndarray, min_length: int, similarity: float
    ) -> Iterator[tuple]:
        """Find spans that contain an active token and may be similar to a span in an earlier source of the same tile.

        Yields a query index, its candidate sources in order, a mask of the query tokens each source contains, and
        the spans as columns of (index into those sources, start, end). `is_active` has one flag per token.
        """
        padded = np.zeros(self._slots.shape, bool)
        padded[self._first_at < self._width] = is_active
        last_active = np.maximum.accumulate(
            np.where(padded, np.arange(self._width, dtype=self._number), -1), axis=1
        )
        latest_start = np.clip(np.arange(self._width) + 1 - min_length, -1, last_active)
        position_buffer = np.full(len(self._masks), self._width, self._number)

        for queries, sources in self._dense_pairs(latest_start, similarity):
            run_starts = np.flatnonzero(is_run_start(queries))
            batch_starts = run_starts[
                is_run_start(run_starts * self._width // _CELLS_PER_BATCH)
            ]
            for query, source in zip(
                np.split(queries, batch_starts)[1:], np.split(sources, batch_starts)[1:]
            ):
                in_source, pair, start, end = self._possible_spans(
                    query, source, position_buffer, latest_start, similarity
                )
                unique_pairs, pair = np.unique(pair, return_inverse=True)
                for low, high in _runs(query[unique_pairs[pair]]):
                    rows = unique_pairs[pair[low] : pair[high - 1] + 1]
                    spans = np.array(
                        [pair[low:high] - pair[low], start[low:high], end[low:high]]
                    )
                    yield int(query[rows[0]]), source[rows], in_source[
                        rows, : self._lengths[query[rows[0]]]
                    ], spans

    def _dense_pairs(
        self, latest_start: np.ndarray, similarity: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, earlier source) pairs that pass the first bound."""
        queries = np.flatnonzero((self._earlier > 0) & (latest_start >= 0).any(axis=1))
        queries = queries[self._lengths[queries].argsort()]
        block_counts = -(-self._earlier // _LANES)
        batch_ids = (
            np.cumsum((block_counts * self._lengths)[queries]) // _CELLS_PER_BATCH
        )
        for batch in np.split(queries, np.flatnonzero(is_run_start(batch_ids)))[1:]:
            query, block = batch.repeat(block_counts[batch]), concat_ranges(
                np.zeros_like(batch), block_counts[batch]
            )
            tables = self._slots, self._is_first, latest_start
            slots, is_first, batch_latest_start = (
                table[query, : self._lengths[batch[-1]]].T.copy() for table in tables
            )
            match_idx, lane = np.nonzero(
                _find_dense_lanes(
                    self._masks[slots + block], is_first, batch_latest_start, similarity
                )
            )
            query, source_offset = query[match_idx], block[match_idx] * _LANES + lane
            is_earlier = source_offset < self._earlier[query]
            yield query[is_earlier], self._sources[
                (self._first_source[query] + source_offset)[is_earlier]
            ]

    def _possible_spans(
        self,
        query: np.ndarray,
        source: np.ndarray,
        position_buffer: np.ndarray,
        latest_start: np.ndarray,
        similarity: float,
    ) -> tuple[np.ndarray, ...]:
        """Return each pair's shared-token mask, and the pair index, start and end of spans that pass the second bound.

        `position_buffer` is scratch space for one query's token positions, and is restored before returning.
        """
        width = self._width
        query_positions = np.empty((len(query), self._width), self._number)
        for low, high in _runs(query):
            query_slots = self._slots[query[low]]
            position_buffer[query_slots], position_buffer[0] = (
                self._first_at[query[low]],
                width,
            )
            query_positions[low:high], position_buffer[query_slots] = (
                position_buffer.take(self._slots[source[low:high]]),
                width,
            )

        # Count a source's distinct unshared tokens before its first and its last occurrence of each query token.
        unshared = (
            (self._is_first[source] & (query_positions == width))
            .cumsum(axis=1, dtype=self._number)
            .ravel()
        )
        row_offsets = np.arange(len(query))[:, None] * (width + 1)
        cells = (row_offsets + query_positions).ravel()
        query_cells = row_offsets + self._first_at[query]
        np.maximum.at(
            max_unshared := np.full(len(query) * (width + 1), -1, self._number),
            cells,
            unshared,
        )
        max_unshared[width :: width + 1] = -1
        np.minimum.at(min_unshared := max_unshared.copy(), cells, unshared)
        min_unshared, max_unshared = min_unshared.take(query_cells), max_unshared.take(
            query_cells
        )

        in_source = max_unshared >= 0
        is_boundary = np.ones((len(query), width + 1), bool)
        is_boundary[:, 1:-1] = (min_unshared[:, 1:] != min_unshared[:, :-1]) | (
            max_unshared[:, 1:] != max_unshared[:, :-1]
        )
        run_first = np.flatnonzero(in_source & is_boundary[:, :-1])
        run_last = np.flatnonzero(in_source & is_boundary[:, 1:])
        num_missing = (~in_source & self._is_first[query]).cumsum(
            axis=1, dtype=self._number
        )
        num_missing, min_unshared, max_unshared = (
            counts.take(run_first).astype(np.int64)
            for counts in (num_missing, min_unshared, max_unshared)
        )
        pair, start = np.divmod(run_first, width)
        end = start + run_last + 1 - run_first

        # A span ends with a run, and starts with any run of the same pair at or before its `latest_start`.
        first_run = np.maximum.accumulate(np.arange(len(pair)) * is_run_start(pair))
        num_starts = (
            run_first.searchsorted(
                run_first - start + latest_start[query[pair], end - 1], "right"
            )
            - first_run
        )
        low = concat_ranges(first_run, num_starts)
        high = np.arange(len(pair)).repeat(num_starts)
        cumulative_lengths = np.append(0, np.cumsum(end - start))
        num_shared = cumulative_lengths[high + 1] - cumulative_lengths[low]
        num_mismatched = (
            num_missing[high]
            - num_missing[low]
            + np.maximum(min_unshared[high] - max_unshared[low], 0)
        )
        passes_bound = num_shared / (num_shared + num_mismatched) >= similarity
        return (
            in_source,
            pair[low[passes_bound]],
            start[low[passes_bound]],
            end[high[passes_bound]],
        )


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise([*np.flatnonzero(is_run_start(values)).tolist(), len(values)])


def _find_dense_lanes(
    masks: np.ndarray, is_first: np.ndarray, latest_start: np.ndarray, similarity: float
) -> np.ndarray:
    """Flag the bit lanes in each mask column that match both endpoints and enough other tokens of some span.

    A matched token scores 1, and a missing token flagged in `is_first` costs the number of matches needed to offset it.
    A span ending at a row must start at or before that row's `latest_start`.
    """
    length, num_columns = masks.shape
    penalty = max(cost for cost in range(length + 1) if cost / (cost + 1) <= similarity)
    sentinel = length * (penalty + 1) + 1
    score_type = np.min_scalar_type(-4 * sentinel).type
    costs = (
        (is_first * score_type(penalty) + score_type(1))
        .repeat(_LANES, axis=1)
        .reshape(length, num_columns, _LANES)
    )
    starts = (latest_start + 1) * num_columns + np.arange(num_columns)

    score = np.zeros((num_columns, _LANES), score_type)
    is_dense = np.zeros((num_columns, _LANES), bool)
    prefix_min = np.empty((length + 1, num_columns, _LANES), score_type)
    prefix_min[0] = sentinel
    for step in range(length):
        is_missing = (
            np.unpackbits(~masks[step].view(np.uint8), bitorder="little")
            .reshape(-1, _LANES)
            .astype(score_type)
        )
        endpoint_penalty = is_missing * score_type(sentinel)
        np.minimum(prefix_min[step], score + endpoint_penalty, out=prefix_min[step + 1])
        score += 1 - is_missing * costs[step]
        is_dense |= score - endpoint_penalty >= prefix_min.reshape(-1, _LANES).take(
            starts[step], axis=0
        )
    return is_dense
