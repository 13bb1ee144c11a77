"""Near-duplicate detection with MinHash LSH and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014).

Documents that match on a band of MinHash values share a bucket. The values are also folded into a
parity bitmap (odd sketch). Values shared by two documents cancel out under XOR, so the Hamming distance
between two sketches gives a precise estimate at high similarity. Candidates that pass this prefilter
are verified against their full shingle sets.

Buckets are never expanded into all pairs, and never capped:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's leader (minimum id). This connects most groups of any size.
3. If a bucket still spans several components, members outside the largest are prefiltered against
   all others in tiles of bounded size. The resulting candidate edges form clusters.
4. Each cluster is tiled again, this time with its texts, and tiles emit only edges that merge components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.collisions import find_key_collisions
from tillworks.llm.components import join_labels, find_connected_components
from tillworks.llm.ragged import RaggedArray, is_run_start
from tillworks.llm.tasks import Columns, select_texts_with_id, map_slices, materialize
from tillworks.llm.words import generate_odd_multipliers, hash_shingles
from tillworks.operators.joins import KeySet, SizeStats, skew_safe_join
from tillworks.operators.ranking import get_top_n_per_group
from tillworks.session import get_shuffle_partitions

NUM_MINHASHES = 240
SKETCH_BITS = 512
TILE_SIZE = 512

_LSH_FALSE_NEGATIVE_RATE = 1e-5
_PREFILTER_STDDEVS = 4.75
_BYTES_PER_MEMBER = 4096
_SHINGLE_BATCH_SIZE = 1024
_BAND_ENTRY_DTYPE = np.dtype([("key", "<i8"), ("doc_id", "<i8")])
_SIGNATURE_SCHEMA = "doc_id long, weight int, n_shingles long, fingerprint binary, bands array<long>, sketch array<long>"
_EDGE_SCHEMA = "node long, neighbour long"
_MINHASH_MULTIPLIERS = generate_odd_multipliers(NUM_MINHASHES, "sample").astype(
    np.uint32
)[:, None]
_FOLD_MULTIPLIERS = generate_odd_multipliers(NUM_MINHASHES, "fold")


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the minimum Jaccard `similarity` over shingles of `shingle_words` consecutive words."""

    shingle_words: int = 5
    similarity: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.1 <= self.similarity <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must lie between 0.1 and 1"
            )

    @property
    def band_rows(self) -> int:
        """The maximum rows per band with a false negative rate of at most 1 in 100,000 at the threshold."""
        widths = range(1, NUM_MINHASHES + 1)
        return max(
            rows
            for rows in widths
            if (1 - self.similarity**rows) ** (NUM_MINHASHES // rows)
            <= _LSH_FALSE_NEGATIVE_RATE
        )

    @property
    def most_odd_bits(self) -> int:
        """The sketch Hamming distance cutoff, which a pair at the threshold exceeds about once in a million times."""
        expected_unshared = 2 * NUM_MINHASHES * (1 - self.similarity)
        slope = math.exp(-2 * expected_unshared / SKETCH_BITS)
        variance = (
            slope**2 * expected_unshared * (2 * self.similarity - 1)
            + SKETCH_BITS * (1 - slope**2) / 4
        )
        return math.ceil(
            SKETCH_BITS * (1 - slope) / 2 + _PREFILTER_STDDEVS * math.sqrt(variance)
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        return [
            hashes[is_run_start(hashes)]
            for hashes in map(np.sort, hash_shingles(texts, self.shingle_words))
        ]

    def holds(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        threshold = Fraction(self.similarity).limit_denominator()
        return (
            intersection_sizes * threshold.denominator
            >= (size_sums - intersection_sizes) * threshold.numerator
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    tile_members: int = TILE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in its connected component) and `kept` per row.

    Only `doc_id` and `text` are read, and ASCII letters are lowercased. A text shorter than a shingle counts as
    one shingle. Null texts and texts without words have no shingles and match nothing. Rows with a null id are
    dropped. Rows with duplicate ids each get a result, in the same component. Empty input gives empty output.

    Args:
        tile_members: approximate number of documents on each side of a comparison tile. A long text counts as several.
    """
    texts = select_texts_with_id(documents)
    signatures = materialize(
        map_slices(texts, partial(_compute_signatures, likeness), _SIGNATURE_SCHEMA)
    )
    unique_signatures = materialize(
        get_top_n_per_group(
            signatures.filter(col("n_shingles") > 0), ["fingerprint"], ["doc_id"], 1
        )
    )
    representatives = unique_signatures.select(
        "fingerprint", col("doc_id").alias("neighbour")
    )
    exact_matches = skew_safe_join(
        signatures.select("fingerprint", col("doc_id").alias("node")),
        representatives,
        "fingerprint",
        "inner",
    )

    num_entries = unique_signatures.count() * (NUM_MINHASHES // likeness.band_rows)
    members = materialize(
        find_key_collisions(
            unique_signatures.select("doc_id", "bands"),
            _explode_bands,
            _BAND_ENTRY_DTYPE,
            num_entries,
        )
    )
    leaders = members.groupBy("key").agg(F.min("doc_id").alias("leader"))
    non_leaders = materialize(
        skew_safe_join(members, leaders, "key", "inner").filter(
            col("doc_id") != col("leader")
        )
    )
    sketches = unique_signatures.select("doc_id", "weight", "sketch")
    edges = _find_leader_edges(non_leaders, sketches, texts, likeness).union(
        exact_matches.select("node", "neighbour")
    )
    components = find_connected_components(edges)

    merged_components = find_connected_components(
        _find_cross_component_edges(
            non_leaders, components, sketches, texts, likeness, tile_members
        )
    )
    labels = (
        join_labels(components, "component", merged_components, "least")
        .select("node", "least")
        .union(merged_components)
        .distinct()
    )
    groups = join_labels(
        signatures.select("doc_id", "n_shingles"), "doc_id", labels, "component_id"
    )
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the minimum id in each group, unchanged. Rows with a null id or no words are all kept."""
    duplicate_ids = materialize(
        find_near_duplicate_groups(documents, likeness)
        .filter(~col("kept"))
        .select("doc_id")
    )
    duplicate_ids = (
        broadcast(duplicate_ids) if SizeStats(duplicate_ids).is_small else duplicate_ids
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def compute_minhashes(shingle_set: np.ndarray) -> np.ndarray:
    """Return the minimum hash of the set under each of the `NUM_MINHASHES` hash functions."""
    values = (shingle_set >> 32).astype(np.uint32) | 1
    minhashes = np.full(NUM_MINHASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        minhashes = np.minimum(
            minhashes,
            (_MINHASH_MULTIPLIERS * values[start : start + _SHINGLE_BATCH_SIZE]).min(
                axis=1
            ),
        )
    return minhashes


def compute_odd_sketches(minhashes: np.ndarray) -> np.ndarray:
    """Return a parity bitmap per row, packed into 64-bit words, in which each MinHash value flips one bit."""
    bits = ((minhashes * _FOLD_MULTIPLIERS >> 48) % SKETCH_BITS).astype(np.int64)
    flips = np.bincount(
        (bits + SKETCH_BITS * np.arange(len(bits))[:, None]).ravel(),
        minlength=SKETCH_BITS * len(bits),
    )
    return np.packbits(flips.reshape(-1, SKETCH_BITS) & 1, axis=1).view(np.uint64)


def _compute_signatures(likeness: SimilarityConfig, part: pa.RecordBatch) -> Columns:
    shingle_sets = likeness.sets(part["text"])
    minhashes = np.stack([compute_minhashes(shingles) for shingles in shingle_sets])
    band_rows = likeness.band_rows
    bands = (
        (minhashes * _FOLD_MULTIPLIERS)[:, : NUM_MINHASHES // band_rows * band_rows]
        .reshape(len(shingle_sets), -1, band_rows)
        .sum(axis=2)
    )
    fingerprints = [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        for shingles in shingle_sets
    ]
    weights = (
        pc.binary_length(part["text"]).fill_null(0).to_numpy() // _BYTES_PER_MEMBER + 1
    )
    return [
        part["doc_id"],
        weights,
        [*map(len, shingle_sets)],
        fingerprints,
        *map(_to_list_array, (bands, compute_odd_sketches(minhashes))),
    ]


def _to_list_array(words: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        words.view(np.int64).ravel(), words.shape[1]
    )


def _explode_bands(part: pa.RecordBatch) -> Columns:
    bands = RaggedArray.from_arrow(part["bands"])
    return [bands.values, np.repeat(part["doc_id"].to_numpy(), bands.lengths)]


def _join_pair_values(pairs: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Join in `column` for each `doc_id`, and the same column for its `leader` as `leading`."""
    values = lookup_df.select("doc_id", column)
    return skew_safe_join(
        skew_safe_join(pairs, values, "doc_id", "inner"),
        values.toDF("leader", "leading"),
        "leader",
        "inner",
    )


def _find_leader_edges(
    non_leaders: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    def verify_pairs(pairs: pa.RecordBatch) -> Columns:
        leader_texts = pairs["leading"].dictionary_encode()
        leader_sets = likeness.sets(leader_texts.dictionary)
        set_pairs = [
            (doc_set, leader_sets[idx])
            for doc_set, idx in zip(
                likeness.sets(pairs["text"]), leader_texts.indices.to_numpy()
            )
        ]
        intersection_sizes = np.array(
            [
                len(np.intersect1d(doc_set, leader_set, assume_unique=True))
                for doc_set, leader_set in set_pairs
            ]
        )
        is_match = likeness.holds(
            intersection_sizes,
            np.array(
                [len(doc_set) + len(leader_set) for doc_set, leader_set in set_pairs]
            ),
        )
        return pairs.select(["doc_id", "leader"]).filter(is_match).columns

    candidates = _join_pair_values(
        non_leaders.select("doc_id", "leader").distinct(), sketches, "sketch"
    )
    words = range(SKETCH_BITS // 64)
    hamming_distance = sum(
        bit_count(col("sketch")[word].bitwiseXOR(col("leading")[word]))
        for word in words
    )
    filtered_pairs = materialize(
        candidates.filter(hamming_distance <= likeness.most_odd_bits).select(
            "doc_id", "leader"
        )
    )
    candidate_texts = materialize(
        KeySet(
            filtered_pairs.select(explode(array("doc_id", "leader")).alias("doc_id"))
        ).pick_from(texts)
    )
    return map_slices(
        _join_pair_values(filtered_pairs, candidate_texts, "text"),
        verify_pairs,
        _EDGE_SCHEMA,
    )


def _find_cross_component_edges(
    non_leaders: DataFrame,
    components: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    tile_members: int,
) -> DataFrame:
    """Return verified edges between components, where neither endpoint is the leader of their shared bucket."""
    buckets = non_leaders.selectExpr("key AS group", "doc_id", "1 AS weight")
    tiles = _build_tiles(
        join_labels(buckets, "doc_id", components, "component"),
        sketches.drop("weight"),
        tile_members,
    )
    clusters = find_connected_components(
        map_slices(tiles, partial(_find_tile_edges, likeness), _EDGE_SCHEMA)
    )

    cluster_members = join_labels(
        clusters.toDF("doc_id", "group"), "doc_id", components, "component"
    )
    weighted_members = skew_safe_join(
        cluster_members, sketches.drop("sketch"), "doc_id", "inner"
    )
    payloads = (
        KeySet(clusters.select(col("node").alias("doc_id")))
        .pick_from(texts)
        .join(sketches, "doc_id")
    )
    tiles = _build_tiles(
        weighted_members, payloads.select("doc_id", "sketch", "text"), tile_members
    )
    return map_slices(tiles, partial(_find_tile_edges, likeness), _EDGE_SCHEMA)


def _build_tiles(members: DataFrame, payloads: DataFrame, tile_size: int) -> DataFrame:
    """Partition each group's comparisons into tiles, returning one row of `members` per tile.

    Each member outside its group's largest component is a query (`asks`), paired with every other member once.
    """
    members = materialize(members)
    weight = col("weight")
    largest = col("largest")
    groups = (
        members.groupBy("group", "component")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("group")
        .agg(
            F.max(struct(weight, "component")).alias("largest"),
            F.sum(weight).alias("weight"),
        )
        .filter(weight > largest["weight"])
        .select(
            "group",
            largest["component"].alias("settled"),
            ceil((weight - largest["weight"]) / tile_size).alias("rows"),
            ceil(weight / tile_size).alias("columns"),
        )
    )
    joined = skew_safe_join(
        skew_safe_join(members, groups, "group", "inner"), payloads, "doc_id", "inner"
    )

    query_flags = when(col("component") == col("settled"), lit([False])).otherwise(
        lit([False, True])
    )
    doc_hash = xxhash64("doc_id")
    num_rows = col("rows")
    num_columns = col("columns")
    row_tiles = sequence(
        pmod(doc_hash, num_rows) * num_columns,
        (pmod(doc_hash, num_rows) + 1) * num_columns - 1,
    )
    column_tiles = sequence(
        pmod(doc_hash, num_columns), num_rows * num_columns - 1, num_columns
    )
    tile_ids = when(col("asks"), row_tiles).otherwise(column_tiles)
    assignments = joined.withColumn("asks", explode(query_flags)).withColumn(
        "tile", explode(tile_ids)
    )
    tiles = assignments.repartition(
        get_shuffle_partitions(members.sparkSession), "group", "tile"
    ).groupBy("group", "tile")
    return tiles.agg(
        collect_list(struct("asks", "component", *payloads.columns)).alias("members")
    ).select("members")


def _find_tile_edges(likeness: SimilarityConfig, tiles: pa.RecordBatch) -> Columns:
    return list(
        zip(
            *[
                edge
                for tile in tiles["members"]
                for edge in _find_spanning_edges(tile.values, likeness)
            ]
        )
    )


def _find_spanning_edges(
    members: pa.StructArray, likeness: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the matches in a tile.

    With texts, these are verified edges between components. Without, they are candidate edges between documents.
    """
    is_query = members.field("asks").to_numpy(zero_copy_only=False)
    ids = members.field("doc_id").to_numpy()
    components = members.field("component").to_numpy()
    sketches = (
        members.field("sketch")
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(ids), -1)
    )
    verify = (
        _make_jaccard_verifier(members.field("text"), likeness)
        if "text" in members.type.names
        else None
    )
    labels = (components if verify else ids).copy()
    targets = np.flatnonzero(~is_query)
    max_distance = likeness.most_odd_bits
    target_sketches = np.ascontiguousarray(sketches[targets].T)

    for query in np.flatnonzero(is_query):
        candidates = targets[
            np.bitwise_count(target_sketches ^ sketches[query][:, None]).sum(axis=0)
            <= max_distance
        ]
        matches = candidates[
            (components[candidates] != components[query])
            & (labels[candidates] != labels[query])
        ]
        if verify and len(matches):
            matches = verify(query, matches)
        if len(matches):
            matched_labels = np.unique(labels[matches])
            yield from ((labels[query], label) for label in matched_labels)
            labels[np.isin(labels, matched_labels)] = labels[query]


def _make_jaccard_verifier(
    texts: pa.Array, likeness: SimilarityConfig
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that filters a query's candidates by Jaccard similarity on the full shingle sets."""
    shingle_hashes = likeness.sets(texts)
    encoded = pa.array(np.concatenate(shingle_hashes)).dictionary_encode()
    shingle_sets = RaggedArray.of_lengths(
        encoded.indices.to_numpy(), [*map(len, shingle_hashes)]
    )

    def verify(query: int, candidates: np.ndarray) -> np.ndarray:
        in_query = np.zeros(len(encoded.dictionary), bool)
        in_query[shingle_sets[query]] = True
        candidate_sets = shingle_sets.take(candidates)
        intersection_sizes = np.add.reduceat(
            in_query[candidate_sets.values], candidate_sets.offsets[:-1], dtype=np.int64
        )
        return candidates[
            likeness.holds(
                intersection_sizes, candidate_sets.lengths + len(shingle_sets[query])
            )
        ]

    return verify
