"""Helpers shared by both vector searches: size-bounded blocks, block pairing, and top-k merging.

Queries and candidates are hash-partitioned into blocks by id, so a frequent vector does not cause skew.
A task compares one query block with one candidate block and keeps the top `k` rows per query.
Nothing is broadcast or collected, so both sides may be of any size. Queries are processed in waves of a
few blocks, so the shuffle holds only a few copies of the candidates at a time, regardless of the query count.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillworks.llm.ragged import RaggedArray, is_run_start
from tillworks.llm.tasks import Columns, map_groups, materialize
from tillworks.operators.frames import union_all
from tillworks.operators.ranking import get_top_n_per_group

BLOCK_VALUES = 1 << 20
BLOCKS_PER_WAVE = 2
_MIN_BLOCK_ROWS = 1024

# A score matrix of this many queries by this many candidates fits in the CPU cache.
_QUERY_BATCH_SIZE = 64
_MAX_SLICE_WIDTH = 2048

Arrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """Serialized vector blocks. Each row holds a `block` index below `count` and its named `arrays` in .npz format."""

    rows: DataFrame
    count: int
    is_stored: bool = False

    def stored(self) -> Blocks:
        return (
            self
            if self.is_stored
            else Blocks(materialize(self.rows), self.count, is_stored=True)
        )

    def share(self, split_idx: int, num_splits: int) -> Blocks:
        """Return one of `num_splits` roughly equal ranges of blocks, reindexed from 0."""
        start, end = (self.count * i // num_splits for i in (split_idx, split_idx + 1))
        block = col("block")
        return Blocks(
            self.rows.filter(block.between(start, end - 1)).withColumn(
                "block", block - start
            ),
            end - start,
        )


class Vectors:
    """The rows with a non-null `vec_id` and a finite `embedding`, plus their count and maximum dimension."""

    def __init__(self, table: DataFrame):
        df = table.select(
            col("vec_id").cast("long"), col("embedding").cast("array<double>")
        )
        is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
        self.rows = df.filter(col("vec_id").isNotNull() & is_finite)
        self.count, max_dim = self.rows.agg(
            F.count("*"), F.max(size("embedding"))
        ).first()
        self.width = max_dim or 1

    def in_blocks(
        self, dim: int, block_values: int, build_arrays: Callable[[np.ndarray], Arrays]
    ) -> Blocks:
        """Partition the vectors into blocks of up to roughly `block_values` components.

        Each block holds its `ids` in ascending order and the arrays that `build_arrays` returns for its vectors.
        """
        min_blocks = min(
            self.rows.sparkSession.sparkContext.defaultParallelism,
            self.count // _MIN_BLOCK_ROWS,
        )
        num_blocks = max(math.ceil(self.count * dim / block_values), min_blocks, 1)

        def serialize_block(block: pa.Table) -> Columns:
            ids, vectors = _deduplicate_vectors(block, dim)
            buffer = io.BytesIO()
            np.savez(buffer, ids=ids, **build_arrays(vectors))
            return [[block["block"][0].as_py()], [buffer.getvalue()]]

        bucketed_df = self.rows.withColumn(
            "block", pmod(xxhash64("vec_id"), num_blocks)
        )
        return Blocks(
            map_groups(
                bucketed_df, "block", serialize_block, "block long, arrays binary"
            ),
            num_blocks,
        )


class TopKCandidates:
    """The running top `k` candidates per query, by descending score. Empty slots have a score of -inf."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids = query_ids
        self.ids = np.zeros((len(query_ids), k), np.int64)
        self.scores = np.full((len(query_ids), k), -np.inf)

    @property
    def to_beat(self) -> np.ndarray:
        """The k-th best score per query. Candidates arrive in ascending id order, so a new candidate loses a tie."""
        return self.scores[:, -1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored (query index, candidate id) pairs into the top `k`, excluding self-matches."""
        is_eligible = (scores > self.to_beat[query_indices]) & (
            ids != self.query_ids[query_indices]
        )
        num_queries, k = self.ids.shape
        query_indices = np.append(
            np.repeat(np.arange(num_queries), k), query_indices[is_eligible]
        )
        ids = np.append(self.ids, ids[is_eligible])
        scores = np.append(self.scores, scores[is_eligible])
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], np.arange(num_queries))[:, None]
            + np.arange(k)
        ]
        self.ids, self.scores = ids[top_indices], scores[top_indices]

    def columns(self) -> Columns:
        is_filled = self.scores > -np.inf
        return [
            np.repeat(self.query_ids, is_filled.sum(axis=1)),
            self.ids[is_filled],
            self.scores[is_filled],
        ]


def iter_growing_slices(count: int) -> Iterator[slice]:
    """Yield growing slices of a block. They start small because nothing can be pruned until score thresholds exist."""
    start = 0
    while start < count:
        end = min(start + min(max(start, 32), _MAX_SLICE_WIDTH), count)
        yield slice(start, end)
        start = end


def search_blocks(
    queries: Vectors,
    candidates: Blocks,
    scan: Callable[[np.ndarray, Arrays, TopKCandidates], None],
    k: int,
    dim: int,
    block_values: int,
) -> DataFrame:
    """Return (`query_id`, `rank`, `vec_id`, `score`) for the top `k` candidates that `scan` finds for each query."""
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_tile(tile: pa.Table) -> Columns:
        if tile.num_rows < 2:
            return []
        candidate_block, query_block = (
            dict(np.load(io.BytesIO(payload)))
            for payload in tile.sort_by("asks")["arrays"].to_pylist()
        )
        results = []
        for start in range(0, len(query_block["ids"]), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            top_k = TopKCandidates(query_block["ids"][batch_slice], k)
            scan(query_block["vectors"][batch_slice], candidate_block, top_k)
            results.append(top_k.columns())
        return [np.concatenate(column) for column in zip(*results)]

    def search(query_blocks: Blocks, candidate_blocks: Blocks) -> DataFrame:
        scored_df = map_groups(
            _build_tiles(query_blocks, candidate_blocks),
            "tile",
            search_tile,
            "query_id long, vec_id long, score double",
        )
        top_k_df = get_top_n_per_group(
            scored_df, ["query_id"], [desc("score"), "vec_id"], k
        )
        return top_k_df.select(
            "query_id", col("rank_no").alias("rank"), "vec_id", "score"
        )

    query_blocks = queries.in_blocks(
        dim, block_values, lambda vectors: {"vectors": vectors}
    )
    num_waves = math.ceil(queries.count * dim / (block_values * BLOCKS_PER_WAVE))
    if num_waves <= 1:
        return search(query_blocks, candidates)
    # Materializing each wave frees its shuffle files and limits recomputation after executor loss to one wave.
    query_blocks, candidates = query_blocks.stored(), candidates.stored()
    return union_all(
        materialize(search(query_blocks.share(wave, num_waves), candidates))
        for wave in range(num_waves)
    )


def _build_tiles(query_blocks: Blocks, candidate_blocks: Blocks) -> DataFrame:
    """Pair every query block with every candidate block as two rows sharing a `tile` id. `asks` marks the query row."""
    block = col("block")
    tiles_per_row = candidate_blocks.count
    query_tile_ids = sequence(
        block * tiles_per_row, block * tiles_per_row + tiles_per_row - 1
    )
    candidate_tile_ids = sequence(
        block,
        block + (query_blocks.count - 1) * tiles_per_row,
        lit(tiles_per_row).cast("long"),
    )
    return query_blocks.rows.select(
        explode(query_tile_ids).alias("tile"), lit(True).alias("asks"), "arrays"
    ).union(
        candidate_blocks.rows.select(explode(candidate_tile_ids), lit(False), "arrays")
    )


def _deduplicate_vectors(block: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted unique ids and their zero-padded vectors, keeping the lexicographically smallest vector per id."""
    ids = block["vec_id"].to_numpy()
    embeddings = RaggedArray.from_arrow(block["embedding"].combine_chunks())
    vectors = np.zeros((len(ids), dim))
    vectors[np.arange(dim) < embeddings.lengths[:, None]] = embeddings.values
    order = np.argsort(ids)
    if not is_run_start(ids[order]).all():
        order = np.lexsort((*vectors.T[::-1], ids))
    order = order[is_run_start(ids[order])]
    return ids[order], vectors[order]
