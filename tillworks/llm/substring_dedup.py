"""Cross-document duplicate passage detection using compact windows (Peng, Wang and Deng, SIGMOD 2023).

Texts are tokenized into word shingles. For a given hash function, the Cartesian tree node at `centre`
represents every subsequence that contains the centre and lies within the node's subtree, all of which
share a min-hash. Only nodes at least one passage wide are needed, roughly two per passage length.

1. Group windows by min-hash and link each to the earliest window in its group. This avoids expanding
   a group into all pairs.
2. Interval-join the links from all hash functions within each document. Subsequences that enough
   hash functions link to the same document become candidates.
3. Pad candidates and their sources by one passage length, align them on all shared shingles,
   and verify them against the actual shingles.
4. The earliest window in a group may contain only a fragment or a different variant, masking the true source.
   Compare uncovered subsequences with every distinct earlier variant that shares enough min-hashes,
   in tiles of bounded size. Repeat step 3 for the sources that extend coverage.
5. Match subsequences by their full hash when every hash function links them but no source contains them
   verbatim, so that exact duplicates are never missed by the probabilistic steps.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillworks.llm.collisions import compute_num_buckets, pack_buckets, map_collisions
from tillworks.llm.overlaps import TokenOverlapIndex
from tillworks.llm.ragged import RaggedArray, is_run_start, concat_ranges
from tillworks.llm.tasks import (
    Columns,
    add_columns,
    select_texts_with_id,
    map_sorted_groups,
    map_slices,
    materialize,
)
from tillworks.llm.words import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    generate_odd_multipliers,
    hash_shingles,
)
from tillworks.operators.frames import union_all
from tillworks.operators.joins import KeySet, SizeStats, skew_safe_join
from tillworks.session import get_shuffle_partitions

TILE_SIZE = 2048

# Passage-length subsequences starting in [`first`, `last`] have their min-hash, `key`, at position `centre`.
_WINDOW_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("centre", "<i4"),
        ("first", "<i4"),
        ("last", "<i4"),
    ]
)
_WINDOW_SCHEMA = "key long, doc_id long, centre long, first long, last long"
_LINK_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("source_doc_id", "<i8"),
        ("shift", "<i4"),
        *_WINDOW_DTYPE.descr[2:],
    ]
)
_DOC_LINK_DTYPE = np.dtype([("doc_id", "<i8"), *_LINK_DTYPE.descr])
_DOC_LINK_SCHEMA = ", ".join(f"{name} long" for name in _DOC_LINK_DTYPE.names)
_LINK_BUCKET_SCHEMA = "bucket long, links binary"
# The subsequences shared by several windows. `first` and `last` are relative to the centre of one of them.
_JOINT_KEY_DTYPE = np.dtype(
    [("joint", "<i8"), ("first", "<i4"), ("last", "<i4"), ("is_open", "?")]
)
_WINDOW_JOINT_KEYS_SCHEMA = "key long, doc_id long, centre long, joints binary"
_UNRESOLVED_WINDOW_SCHEMA = (
    "key long, asks boolean, doc_id long, centre long, first long, last long"
)
_CANDIDATE_SPAN_SCHEMA = (
    "doc_id long, source_doc_id long, shift long, start long, end long"
)
_PASSAGE_SCHEMA = "doc_id long, start long, end long, source_doc_id long, source_start long, source_end long"
_TOKEN_DTYPE = np.dtype("<u4")
_BYTES_PER_WORD = 5
_MAX_COPIES_PER_BUCKET = 8
_CHAIN_BATCH_SIZE = 32
_TRUE_RUN_PATTERN = re.compile(b"\x01+")
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


@dataclass(frozen=True)
class PassageMatchConfig:
    """Thresholds and search parameters for duplicate passage detection.

    Attributes:
        min_words: Minimum passage length in words. A passage starts and ends with words shared with its source.
        shingle_words: Number of words per shingle (token).
        similarity: Minimum Jaccard similarity between the tokens of a passage and those of its source passage.
        hashes: Number of hash functions used to generate windows.
        votes: Number of hash functions that must agree on a source before it is verified.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    votes: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words < self.min_words
            and 0 < self.votes <= self.hashes
            and 0 < self.similarity <= 1
        ):
            raise ValueError(f"contradictory settings: {self}")

    @property
    def tokens(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def least_shared(self) -> int:
        return int(self.similarity * self.tokens)


class _MatchRun(NamedTuple):
    """A run of tokens in [`start`, `end`) that matches the source at offset `shift`."""

    start: int
    end: int
    shift: int


class _WindowExcerpt(NamedTuple):
    """A slice of a document's `tokens` that begins at `start` and surrounds a window's `centre`."""

    doc_id: int
    centre: int
    start: int
    tokens: np.ndarray


def find_duplicate_passages(
    documents: DataFrame,
    rule: PassageMatchConfig = PassageMatchConfig(),
    tile_members: int = TILE_SIZE,
) -> DataFrame:
    """Find passages that are exact or near duplicates of a passage in a document with a smaller id.

    Each row has `doc_id`, `start` and `end`, the corresponding source columns, and `similarity`. Positions are
    zero-based word offsets with exclusive ends. Passages from different sources may overlap.

    Only `doc_id` and `text` are read, and matching ignores ASCII case. Rows without an id, null texts and texts
    shorter than a passage are skipped. Duplicates within a document, or between rows with the same id, are ignored.
    Each task compares roughly `tile_members` variants of a passage against as many others at a time.
    """
    texts = select_texts_with_id(documents)
    estimated_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    num_buckets = compute_num_buckets(
        texts.sparkSession, 2 * rule.hashes * estimated_words // rule.tokens
    )
    links = materialize(
        _group_links_by_document(_build_window_links(texts, rule, num_buckets), rule)
    )
    candidates = materialize(
        map_slices(links, partial(_find_candidate_spans, rule), _CANDIDATE_SPAN_SCHEMA)
    )

    tokens = _tokenize_referenced_documents(candidates, texts, rule)
    verified = materialize(
        _verify_candidates(
            candidates.filter(col("source_doc_id").isNotNull()), tokens, rule
        )
    )
    known_passages = materialize(
        _collect_per_document(verified, "passages", "start", "end")
    )
    variants = _build_window_variants(
        _find_unresolved_windows(
            links, known_passages, rule, num_buckets, tile_members
        ),
        known_passages,
        texts,
        tokens,
        rule,
    )
    matches = verified.union(
        _match_later_sources(variants, verified, texts, rule, tile_members)
    )
    missed_duplicates = _find_missed_exact_duplicates(
        candidates.filter(col("source_doc_id").isNull()), matches, tokens, rule
    )
    word_end_columns = {
        name: col(name) + (rule.shingle_words - 1) for name in ("end", "source_end")
    }
    return materialize(
        matches.drop("verbatim")
        .union(missed_duplicates)
        .withColumns(word_end_columns)
        .distinct()
    )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove passages, returning `doc_id`, `passages`, the cleaned `text` and `removed_words` for each row with an id.

    Words are removed with their trailing whitespace. Null texts, texts without passages and the first occurrence
    of a passage are left unchanged. `times_repeated` counts the passages that have the document as their source.
    """
    doc_passages = passages.select(
        "doc_id", struct(*passages.drop("doc_id").columns).alias("passage")
    )
    references = union_all(
        [doc_passages, passages.select(col("source_doc_id").alias("doc_id"))]
    ).groupBy("doc_id")
    times_repeated = count_if(col("passage").isNull()).alias("times_repeated")
    passages_by_doc = materialize(
        references.agg(collect_set("passage").alias("passages"), times_repeated)
    )
    joined = skew_safe_join(
        select_texts_with_id(documents),
        passages_by_doc,
        "doc_id",
        size=SizeStats(passages_by_doc),
    )

    def remove_from_batch(texts: pa.Array, passage_lists: pa.Array) -> Columns:
        return list(
            zip(
                *map(
                    _remove_passages_from_text,
                    texts.to_pylist(),
                    passage_lists.to_pylist(),
                )
            )
        )

    filled = joined.withColumn(
        "passages", coalesce(sort_array("passages"), array())
    ).fillna(0, "times_repeated")
    return add_columns(
        filled,
        ["text", "passages"],
        remove_from_batch,
        "removed_words long, text string",
    )


def compute_compact_windows(
    hashes: RaggedArray, least_width: int
) -> tuple[np.ndarray, ...]:
    """Return the list index, left, centre and right of each Cartesian tree node at least `least_width` wide.

    The trees of all lists are built together, top-down, one level at a time. Priority is the upper 32 bits of the
    hash, with ties broken by a hashed position to keep trees shallow for repetitive text. Right is exclusive.
    """
    positions = concat_ranges(np.zeros(len(hashes), np.int64), hashes.lengths).astype(
        np.uint32
    )
    priorities = np.append(
        hashes.values >> 32 << 32 | positions * np.uint32(_HASH_MULTIPLIER),
        np.uint64(0),
    )
    list_idx = np.arange(len(hashes))
    left = np.zeros(len(hashes), np.int64)
    right = hashes.lengths
    levels = [(list_idx[:0],) * 4]
    while (is_wide := right - left >= least_width).any():
        list_idx = list_idx[is_wide]
        left = left[is_wide]
        right = right[is_wide]
        min_priority = np.minimum.reduceat(
            priorities,
            _interleave(left, right) + np.repeat(hashes.offsets[list_idx], 2),
        )[::2]
        centre = (
            min_priority.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        levels.append((list_idx, left, centre, right))
        list_idx = np.repeat(list_idx, 2)
        left = _interleave(left, centre + 1)
        right = _interleave(centre, right)
    return tuple(np.concatenate(column) for column in zip(*levels))


def _interleave(evens: np.ndarray, odds: np.ndarray) -> np.ndarray:
    return np.column_stack([evens, odds]).ravel()


def _compute_windows(rule: PassageMatchConfig, part: pa.RecordBatch) -> Columns:
    tokens = hash_shingles(part["text"], rule.shingle_words)
    doc_ids = part["doc_id"].to_numpy()
    windows = []
    for multiplier in generate_odd_multipliers(rule.hashes, "window"):
        hashes = RaggedArray(tokens.values * multiplier, tokens.offsets)
        row, left, centre, right = compute_compact_windows(hashes, rule.tokens)
        key = hashes.values[hashes.offsets[row] + centre].view(np.int64)
        first = np.maximum(left, centre - rule.tokens + 1)
        last = np.minimum(centre, right - rule.tokens)
        windows.append((key, doc_ids[row], centre, first, last))
    return [np.concatenate(column) for column in zip(*windows)]


def _tokenize_referenced_documents(
    candidates: DataFrame, texts: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Tokenize each document that contains a candidate span or is the source of one."""
    referenced_ids = candidates.select(
        explode(array("doc_id", "source_doc_id")).alias("doc_id")
    ).dropna()
    return materialize(_tokens(referenced_ids, texts, rule))


def _tokens(ids: DataFrame, texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    def tokenize(part: pa.RecordBatch) -> Columns:
        hashes = hash_shingles(part["text"], rule.shingle_words)
        return [
            part["doc_id"],
            [
                (doc_hashes >> 32).astype(_TOKEN_DTYPE).tobytes()
                for doc_hashes in hashes
            ],
        ]

    return map_slices(
        KeySet(ids).pick_from(texts), tokenize, "doc_id long, tokens binary"
    )


def _slice_tokens(start: str, end: str) -> Column:
    return substring(
        "tokens",
        col(start) * _TOKEN_DTYPE.itemsize + 1,
        (col(end) - col(start)) * _TOKEN_DTYPE.itemsize,
    )


def _build_window_links(
    texts: DataFrame, rule: PassageMatchConfig, num_buckets: int
) -> DataFrame:
    """Link windows that share a key, as in `_link_to_earliest_window`, and bucket the links by document.

    Most keys have all their windows in a single task and are linked locally. Only hot keys require a join.
    """

    def link_locally(windows: np.ndarray) -> Columns:
        key, doc, centre, first, last = (windows[name] for name in _WINDOW_DTYPE.names)
        group_starts = np.flatnonzero(is_run_start(key))

        def reduce_by_key(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
            return reducer.reduceat(values, group_starts).repeat(
                np.diff(group_starts, append=len(key))
            )

        source = reduce_by_key(np.minimum, doc)
        is_hot_key = reduce_by_key(np.logical_or, windows["spread"])
        shift = (
            reduce_by_key(
                np.minimum, np.where(doc == source, centre, centre.max(initial=0))
            )
            - centre
        )
        columns = np.array([doc, key, source, shift, centre, first, last])
        bucket_ids, links = _bucket_link_columns(
            num_buckets, columns.compress(~is_hot_key, axis=1)
        )
        return [
            [*bucket_ids.tolist(), None],
            [
                *links,
                np.rec.fromarrays(columns[:, is_hot_key], _DOC_LINK_DTYPE).tobytes(),
            ],
        ]

    link_buckets = map_collisions(
        texts,
        partial(_compute_windows, rule),
        _WINDOW_DTYPE,
        num_buckets,
        link_locally,
        _LINK_BUCKET_SCHEMA,
        _MAX_COPIES_PER_BUCKET,
    )
    link_buckets = materialize(link_buckets)
    needs_join = col("bucket").isNull()
    hot_windows = map_slices(
        link_buckets.filter(needs_join),
        lambda part: [*_unpack_records(part["links"], _DOC_LINK_DTYPE)[1:]],
        _DOC_LINK_SCHEMA,
    )
    return link_buckets.filter(~needs_join).union(
        _bucket_links(
            _link_to_earliest_window(hot_windows.select(*_WINDOW_DTYPE.names)),
            num_buckets,
        )
    )


def _link_to_earliest_window(windows: DataFrame) -> DataFrame:
    """Return windows that share a key, with the earliest one's `source_doc_id` and the `shift` to its centre."""
    windows = materialize(windows)
    groups = windows.groupBy("key").agg(
        F.min(struct("doc_id", "centre")).alias("earliest"), count("*").alias("n")
    )
    # Materialize both sides so that each gets its own shuffle, which lets AQE split skewed keys.
    return windows.join(
        materialize(groups.filter("n > 1").drop("n")), "key"
    ).selectExpr(
        *windows.columns,
        "earliest.doc_id AS source_doc_id",
        "earliest.centre - centre AS shift",
    )


def _bucket_link_columns(num_buckets: int, columns: Sequence[np.ndarray]) -> Columns:
    doc_hash = columns[0].view(np.uint64) * generate_odd_multipliers(1, "bucket") >> 33
    return pack_buckets(
        np.rec.fromarrays(columns, _DOC_LINK_DTYPE).view(np.ndarray),
        doc_hash.view(np.int64) % num_buckets,
    )


def _bucket_links(links: DataFrame, num_buckets: int) -> DataFrame:
    links = links.select(*_DOC_LINK_DTYPE.names)
    return map_slices(
        links,
        lambda part: _bucket_link_columns(
            num_buckets, [column.to_numpy() for column in part.columns]
        ),
        _LINK_BUCKET_SCHEMA,
    )


def _group_links_by_document(
    link_buckets: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Pack each document's distinct `links` into one binary value, dropping documents with fewer than `rule.votes`."""

    def deduplicate_and_pack(part: pa.RecordBatch) -> Columns:
        links = _unpack_records(part["links"], _DOC_LINK_DTYPE)[1:]
        doc, key, _, _, centre, first, last = links
        links = links.take(np.lexsort((key, first << 32 | last, centre, doc)), axis=1)
        doc, *columns = links.compress(is_run_start(*links), axis=1)
        group_starts = np.flatnonzero(is_run_start(doc))
        return [doc[group_starts], _pack_records(columns, group_starts, _LINK_DTYPE)]

    links_by_doc = map_sorted_groups(
        link_buckets, "bucket", deduplicate_and_pack, "doc_id long, links binary"
    )
    return links_by_doc.filter(
        octet_length("links") >= rule.votes * _LINK_DTYPE.itemsize
    )


def _pack_records(
    columns: Sequence[np.ndarray], group_starts: np.ndarray, dtype: np.dtype
) -> pa.Array:
    """Serialize rows as `dtype` records, starting a new binary value at each index in `group_starts`."""
    return RaggedArray(
        np.rec.fromarrays(columns, dtype), np.append(group_starts, len(columns[0]))
    ).to_binary()


def _unpack_records(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Deserialize packed records into an array of parent row indices followed by one array per field."""
    records = RaggedArray.from_binary(packed, dtype)
    rows = np.arange(len(records)).repeat(records.lengths)
    return np.array([rows, *[records.values[name] for name in dtype.names]], np.int64)


def _collect_per_document(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    return rows.groupBy("doc_id").agg(collect_set(struct(*columns)).alias(name))


def _flatten_struct_lists(part: pa.RecordBatch, name: str) -> np.ndarray:
    """Flatten a column of integer struct lists into an array of parent row indices followed by one array per field."""
    rows = np.repeat(np.arange(part.num_rows), part[name].value_lengths().fill_null(0))
    return np.array(
        [rows, *[field.to_numpy() for field in part[name].flatten().flatten()]],
        np.int64,
    )


def _find_candidate_spans(rule: PassageMatchConfig, part: pa.RecordBatch) -> Columns:
    """Return token spans to verify against a source, plus spans linked by every hash function (with a null source)."""
    row, _, source, shift, _, first, last = _unpack_records(part["links"], _LINK_DTYPE)
    doc = part["doc_id"].to_numpy()[row]
    has_earlier = (source != doc) | (shift != 0)
    doc, source, shift, first, last = (
        column[has_earlier] for column in (doc, source, shift, first, last)
    )

    has_enough_votes, _ = _find_interval_overlaps(
        [doc, source], first, last + 1, rule.votes
    )
    in_full_match, (full_match_rows, full_start, full_end) = _find_interval_overlaps(
        [doc], first, last + 1, rule.hashes
    )
    selected = np.flatnonzero((has_enough_votes | in_full_match) & (source != doc))
    alignment = [doc[selected], source[selected], shift[selected]]
    _, (span_rows, start, end) = _find_interval_overlaps(
        alignment, first[selected], last[selected] + rule.tokens, 1
    )

    rows = np.append(selected[span_rows], full_match_rows)
    null_source_mask = np.arange(len(rows)) >= len(span_rows)
    source_columns = [
        pa.array(column[rows], mask=null_source_mask) for column in (source, shift)
    ]
    return [
        doc[rows],
        *source_columns,
        np.append(start, full_start),
        np.append(end, full_end + rule.tokens - 1),
    ]


def _find_interval_overlaps(
    keys: Sequence[np.ndarray], starts: np.ndarray, ends: np.ndarray, min_depth: int
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Use a sweep line to find spans covered by at least `min_depth` intervals with the same `keys`.

    Returns a mask of the intervals that overlap such a span and, per span, a row index from its group, start and end.
    """
    order = np.lexsort(keys)
    is_group_start = is_run_start(*[key[order] for key in keys])
    group_offset = np.empty(len(order), np.int64)
    group_offset[order] = np.cumsum(is_group_start) - 1 << 32
    starts = group_offset + starts
    ends = group_offset + ends

    points, point_idx = np.unique(np.append(starts, ends), return_inverse=True)
    is_covered = (
        np.cumsum(np.bincount(point_idx, np.repeat([1, -1], len(starts)), len(points)))
        >= min_depth
    )
    span_start, span_end = points[np.diff(is_covered, prepend=False)].reshape(-1, 2).T
    overlaps_span = np.searchsorted(span_end, starts, "right") < np.searchsorted(
        span_start, ends
    )
    return overlaps_span, (
        order[is_group_start][span_start >> 32],
        span_start & 0xFFFFFFFF,
        span_end & 0xFFFFFFFF,
    )


def _verify_candidates(
    pieces: DataFrame, tokens: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Return verified passages in token positions, listing their passage-length exact matches in `verbatim`."""

    def verify(pairs: pa.RecordBatch) -> Columns:
        return list(
            zip(
                *[
                    passage
                    for pair in pairs.to_pylist()
                    for passage in _find_common_passages(pair, rule)
                ]
            )
        )

    pairs = pieces.groupBy("doc_id", "source_doc_id").agg(
        collect_list(array("start", "end", "shift")).alias("pieces"),
        expr(f"greatest(min(start) - {rule.tokens}, 0) AS start"),
        expr(f"max(end) + {rule.tokens} AS end"),
        expr(f"greatest(min(start + shift) - {rule.tokens}, 0) AS source_start"),
        expr(f"max(end + shift) + {rule.tokens} AS source_end"),
    )
    pairs = (
        skew_safe_join(pairs, tokens, "doc_id", "inner")
        .withColumn("own", _slice_tokens("start", "end"))
        .drop("tokens")
    )
    pairs = skew_safe_join(
        pairs, tokens.toDF("source_doc_id", "tokens"), "source_doc_id", "inner"
    )
    pairs = pairs.withColumn(
        "source", _slice_tokens("source_start", "source_end")
    ).drop("tokens")
    return map_slices(
        pairs,
        verify,
        f"{_PASSAGE_SCHEMA}, similarity double, verbatim array<struct<start: long, end: long>>",
    )


def _find_common_passages(pair: dict, rule: PassageMatchConfig) -> Iterator[tuple]:
    """Yield the passages shared by a pair of excerpts."""
    own = np.frombuffer(pair["own"], _TOKEN_DTYPE)
    source = np.frombuffer(pair["source"], _TOKEN_DTYPE)
    offset = pair["start"]
    source_offset = pair["source_start"]
    pieces = [
        _MatchRun(start - offset, end - offset, shift + offset - source_offset)
        for start, end, shift in pair["pieces"]
    ]
    for chain, similarity in _find_similar_chains(
        own, source, _find_matching_runs(own, source, pieces, rule.tokens), rule
    ):
        verbatim = [
            (offset + run.start, offset + run.end)
            for run in chain
            if run.end - run.start >= rule.tokens
        ]
        source_span = pair["source_doc_id"], *[
            source_offset + bound for bound in _get_source_bounds(chain)
        ]
        yield pair["doc_id"], offset + chain[0].start, offset + chain[
            -1
        ].end, *source_span, similarity, verbatim


def _get_source_bounds(chain: Sequence[_MatchRun]) -> tuple[int, int]:
    return min(run.start + run.shift for run in chain), max(
        run.end + run.shift for run in chain
    )


def _find_similar_chains(
    own: np.ndarray, source: np.ndarray, runs: list[_MatchRun], rule: PassageMatchConfig
) -> list[tuple[list[_MatchRun], float]]:
    """Chain matching runs, splitting each chain at its widest gap until it meets the similarity threshold."""

    def compute_similarity(chain: Sequence[_MatchRun]) -> float:
        if len(chain) == 1:
            return 1.0
        return _jaccard(
            own[chain[0].start : chain[-1].end],
            source[slice(*_get_source_bounds(chain))],
        )

    matches, is_unmatched, stack = {}, np.ones(len(runs), bool), [(0, len(runs))]
    while stack:
        low, high = stack.pop()
        if (
            not (chain := runs[low:high])
            or chain[-1].end - chain[0].start < rule.tokens
        ):
            continue
        if (similarity := compute_similarity(chain)) >= rule.similarity:
            matches[low, high], is_unmatched[low:high] = similarity, False
        else:
            gaps = [
                next_run.start - run.end + abs(next_run.shift - run.shift)
                for run, next_run in pairwise(chain)
            ]
            split_idx = (
                low
                + 1
                + max(
                    range(len(gaps)), key=lambda i: (gaps[i], -abs(2 * i - len(gaps)))
                )
            )
            stack += [(low, split_idx), (split_idx, high)]

    # The widest gap may fall inside a passage, so retry unmatched runs in chains that cross the split.
    for low, high, similarity in _find_longest_chains(
        own, source, runs, is_unmatched, rule
    ):
        matches = {
            span: value
            for span, value in matches.items()
            if span[0] < low or high < span[1]
        }
        matches[low, high], is_unmatched[low:high] = similarity, False
    return [(runs[low:high], similarity) for (low, high), similarity in matches.items()]


def _find_longest_chains(
    own: np.ndarray,
    source: np.ndarray,
    runs: Sequence[_MatchRun],
    wanted: np.ndarray,
    rule: PassageMatchConfig,
) -> Iterator[tuple[int, int, float]]:
    """For each starting run, yield the longest slice of `runs` that meets the similarity threshold.

    The slice must include a run still flagged in `wanted` and have small enough gaps in both texts.
    """
    if (
        len(runs) < 3
        or not wanted.any()
        or sum(end - start for start, end, _ in runs) < rule.least_shared
    ):
        return
    start, end, shift = np.array(runs).T
    cumulative_matched = np.cumsum(end - np.maximum(start, np.append(0, end[:-1])))
    run_indices = np.arange(len(runs))
    token_ids = None
    for batch_start in range(0, len(runs), _CHAIN_BATCH_SIZE):
        lows = run_indices[batch_start : batch_start + _CHAIN_BATCH_SIZE, None]
        num_matched = cumulative_matched - (cumulative_matched - end + start)[lows]
        length = end - start[lows]
        source_start = np.minimum.accumulate(
            np.where(lows <= run_indices, start + shift, len(source)), axis=1
        )
        source_end = np.maximum.accumulate(
            np.where(lows <= run_indices, end + shift, 0), axis=1
        )
        match_ratio = num_matched / np.maximum(
            length + source_end - source_start - num_matched, 1
        )
        is_dense = (
            (lows <= run_indices)
            & (length >= rule.tokens)
            & (match_ratio >= rule.similarity)
        )
        for row in np.flatnonzero(is_dense.any(axis=1)).tolist():
            low = batch_start + row
            if not (
                is_candidate := is_dense[row, low:]
                & np.logical_or.accumulate(wanted[low:])
            ).any():
                continue
            if token_ids is None:
                token_ids = np.unique(np.append(own, source), return_inverse=True)[1]
            similarities = _compute_cumulative_jaccard(
                _find_entry_steps(token_ids, start[low : low + 1], end[low:]),
                _find_entry_steps(
                    token_ids,
                    len(own) + source_start[row, low:],
                    len(own) + source_end[row, low:],
                ),
                len(is_candidate),
            )
            for last_step in np.flatnonzero(
                is_candidate & (similarities >= rule.similarity)
            )[-1:].tolist():
                yield low, low + last_step + 1, float(similarities[last_step])


def _find_entry_steps(
    token_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the index of the first expanding span that contains each token id, or the span count if none does."""
    positions = np.arange(starts[-1], ends[-1])
    steps = np.full(len(token_ids), len(ends))
    np.minimum.at(
        steps,
        token_ids[positions],
        np.maximum(
            (-starts).searchsorted(-positions), ends.searchsorted(positions, "right")
        ),
    )
    return steps


def _compute_cumulative_jaccard(
    some: np.ndarray, others: np.ndarray, steps: int
) -> np.ndarray:
    """Compute the Jaccard similarity of two growing sets after each step, given the step at which each item is added."""
    intersection, union = (
        np.bincount(combine(some, others), minlength=steps)[:steps]
        for combine in (np.maximum, np.minimum)
    )
    return intersection.cumsum() / union.cumsum()


def _find_matching_runs(
    own: np.ndarray, source: np.ndarray, pieces: Sequence[_MatchRun], margin: int
) -> list[_MatchRun]:
    """Return sorted, non-nested matching runs that cover every token shared with the source.

    The initial runs come from the aligned `pieces`, padded by `margin`. Each shared token they miss seeds another
    run, aligned to the occurrence in the source that best continues the previous run.
    """
    runs = []
    for start, end, shift in pieces:
        start, end = max(start - margin, 0, -shift), min(
            end + margin, len(own), len(source) - shift
        )
        if start < end:
            match_mask = (
                own[start:end] == source[start + shift : end + shift]
            ).tobytes()
            runs += [
                _MatchRun(start + run.start(), start + run.end(), shift)
                for run in _TRUE_RUN_PATTERN.finditer(match_mask)
            ]
    anchors = _drop_nested_runs(runs)

    is_unmatched = np.ones(len(own), bool)
    for run in anchors:
        is_unmatched[run.start : run.end] = False
    positions = is_unmatched.nonzero()[0]
    sorted_source = np.sort(source)
    positions = positions[
        sorted_source.searchsorted(own[positions])
        < sorted_source.searchsorted(own[positions], "right")
    ]
    runs = [*anchors]
    last_run = _MatchRun(0, 0, (anchors or pieces)[0].shift)
    order = source.argsort(kind="stable") if len(positions) else None
    for pos in positions.tolist():
        if pos >= last_run.end:
            anchor_idx = bisect_left(anchors, (pos,))
            prev_run = (
                anchors[anchor_idx - 1]
                if anchor_idx and anchors[anchor_idx - 1].end > last_run.end
                else last_run
            )
            occurrences = order[
                sorted_source.searchsorted(own[pos]) : sorted_source.searchsorted(
                    own[pos], "right"
                )
            ]
            source_pos = int(
                occurrences[
                    (
                        np.abs(occurrences - (pos + prev_run.shift)).argmin()
                        if len(occurrences) > 1
                        else 0
                    )
                ]
            )
            start = pos - _common_prefix_length(
                own[:pos][::-1], source[:source_pos][::-1]
            )
            runs.append(
                last_run := _MatchRun(
                    start,
                    pos + _common_prefix_length(own[pos:], source[source_pos:]),
                    source_pos - pos,
                )
            )
    return _drop_nested_runs(runs)


def _common_prefix_length(some: np.ndarray, others: np.ndarray) -> int:
    """Return the length of the common prefix of two token arrays."""
    return ((some[: len(others)] == others[: len(some)]).tobytes() + b"\0").index(0)


def _drop_nested_runs(runs: Sequence[_MatchRun]) -> list[_MatchRun]:
    outermost: list[_MatchRun] = []
    for run in sorted(runs, key=lambda run: (run.start, -run.end, run.shift)):
        if not outermost or run.end > outermost[-1].end:
            outermost.append(run)
    return outermost


def _jaccard(some: np.ndarray, others: np.ndarray) -> float:
    left = set(some.tolist())
    right = set(others.tolist())
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def _match_later_sources(
    variants: DataFrame,
    verified: DataFrame,
    texts: DataFrame,
    rule: PassageMatchConfig,
    tile_members: int,
) -> DataFrame:
    """Find passages missing from `verified` whose source is not the earliest document with their min-hashes."""
    candidates = materialize(
        map_slices(
            _build_tiles(variants, tile_members),
            partial(_find_tile_spans, rule),
            _CANDIDATE_SPAN_SCHEMA,
        ).distinct()
    )
    new_passages = materialize(
        _verify_candidates(
            candidates, _tokenize_referenced_documents(candidates, texts, rule), rule
        )
    )

    all_passages = verified.withColumn("rank", lit(None)).union(
        new_passages.withColumn("rank", col("source_doc_id"))
    )
    is_contained = expr(
        "found.doc_id = other.doc_id AND other.start <= found.start AND found.end <= other.end"
    )
    other_is_longer = expr("other.end - other.start > found.end - found.start")
    other_is_earlier = expr("other.rank IS NULL OR other.rank < found.source_doc_id")
    return materialize(
        new_passages.alias("found").join(
            all_passages.alias("other"),
            is_contained & (other_is_longer | other_is_earlier),
            "left_anti",
        )
    )


def _find_unresolved_windows(
    links: DataFrame,
    known_passages: DataFrame,
    rule: PassageMatchConfig,
    num_buckets: int,
    hot_key_threshold: int,
) -> DataFrame:
    """Return query windows (`asks`) and their potential sources, with `start` and `end` padded by a passage length."""
    uncovered_keys = materialize(
        map_slices(
            links.join(known_passages, "doc_id", "left"),
            partial(_find_uncovered_keys, rule),
            "key long",
        ).distinct()
    )
    matching_links = map_slices(links, _explode_links, _DOC_LINK_SCHEMA).join(
        uncovered_keys, "key", "left_semi"
    )
    links_by_doc = _group_links_by_document(
        _bucket_links(matching_links, num_buckets), rule
    ).join(known_passages, "doc_id", "left")
    joint_keys = materialize(
        map_slices(
            links_by_doc,
            partial(_compute_window_joint_keys, rule),
            _WINDOW_JOINT_KEYS_SCHEMA,
        )
    )

    # Process each key's windows in a single task. Keys above `hot_key_threshold` need a join to distribute the load.
    hot_keys = materialize(
        joint_keys.groupBy("key")
        .count()
        .filter(col("count") > hot_key_threshold)
        .select("key")
    )
    regular_windows, hot_windows = (
        joint_keys.join(hot_keys, "key", how) for how in ("left_anti", "left_semi")
    )
    unresolved = map_sorted_groups(
        regular_windows, "key", _assign_roles_locally, _UNRESOLVED_WINDOW_SCHEMA
    ).unionByName(_assign_roles_by_join(hot_windows))
    start = greatest(col("first") - rule.tokens, lit(0))
    end = col("last") + 2 * rule.tokens
    return materialize(
        unresolved.withColumns({"start": start, "end": end}).drop("first", "last")
    )


def _explode_links(part: pa.RecordBatch) -> Columns:
    row, *columns = _unpack_records(part["links"], _LINK_DTYPE)
    return [part["doc_id"].to_numpy()[row], *columns]


def _explode_joint_keys(part: pa.RecordBatch) -> Columns:
    row, joint_key, first, last, is_unresolved = _unpack_records(
        part["joints"], _JOINT_KEY_DTYPE
    )
    key, doc, centre = (
        part[name].to_numpy()[row] for name in ("key", "doc_id", "centre")
    )
    return [
        key,
        doc,
        centre,
        centre + first,
        centre + last,
        joint_key,
        is_unresolved > 0,
    ]


def _assign_roles_by_join(windows: DataFrame) -> DataFrame:
    """Assign query and source roles to windows by joining on their joint keys.

    A window is a query (`asks`) for its unresolved joint keys that occur in an earlier document, and a source
    for its joint keys that are unresolved in a later document.
    """
    joint_keys = map_slices(
        windows, _explode_joint_keys, f"{_WINDOW_SCHEMA}, joint long, is_open boolean"
    )
    doc = col("doc_id")
    is_unresolved = col("is_open")
    doc_bounds = joint_keys.groupBy("joint").agg(
        F.min(doc).alias("earliest"), F.max(when(is_unresolved, doc)).alias("latest")
    )
    roles = array(
        when(is_unresolved & (doc > col("earliest")), True),
        when(doc < col("latest"), False),
    )
    return (
        skew_safe_join(
            joint_keys, doc_bounds.filter("earliest < latest"), "joint", "inner"
        )
        .withColumn("asks", explode(array_compact(roles)))
        .groupBy("key", "asks", "doc_id", "centre")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _assign_roles_locally(part: pa.RecordBatch) -> Columns:
    """Assign roles as in `_assign_roles_by_join`, for a batch that contains every window for its keys."""
    row, joint_key, first, last, is_unresolved = _unpack_records(
        part["joints"], _JOINT_KEY_DTYPE
    )
    key, doc, centre = (part[name].to_numpy() for name in ("key", "doc_id", "centre"))
    joint_idx = pa.array(joint_key).dictionary_encode().indices.to_numpy()
    joint_doc = doc[row]
    is_unresolved = is_unresolved > 0
    np.minimum.at(earliest := np.full(len(joint_idx), doc.max()), joint_idx, joint_doc)
    np.maximum.at(
        latest := np.full(len(joint_idx), doc.min()),
        joint_idx[is_unresolved],
        joint_doc[is_unresolved],
    )
    results = []
    for is_query, mask in (
        (True, is_unresolved & (joint_doc > earliest[joint_idx])),
        (False, joint_doc < latest[joint_idx]),
    ):
        group_starts = np.flatnonzero(is_run_start(row[mask]))
        rows = row[mask][group_starts]
        bounds = np.minimum.reduceat(first[mask], group_starts), np.maximum.reduceat(
            last[mask], group_starts
        )
        results.append(
            (
                key[rows],
                np.full(len(rows), is_query),
                doc[rows],
                centre[rows],
                *(centre[rows] + bounds),
            )
        )
    return [np.concatenate(column) for column in zip(*results)]


def _is_uncovered(
    part: pa.RecordBatch, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return a mask of the token spans that are not contained in any of their row's `passages`."""
    passage_row, *bounds = _flatten_struct_lists(part, "passages")
    starts, ends = (np.append(-1, (passage_row << 32) + bound) for bound in bounds)
    order = np.argsort(starts)
    covered_end = np.maximum.accumulate(ends[order])[
        np.searchsorted(starts[order], (row << 32) + start, "right") - 1
    ]
    return covered_end < (row << 32) + end


def _find_uncovered_keys(rule: PassageMatchConfig, part: pa.RecordBatch) -> Columns:
    """Return the min-hashes of uncovered subsequences that share at least `rule.votes` with earlier documents."""
    row, key, source, _, _, first, last = _unpack_records(part["links"], _LINK_DTYPE)
    is_unresolved = (source != part["doc_id"].to_numpy()[row]) & _is_uncovered(
        part, row, first, last + rule.tokens
    )
    has_enough_votes, _ = _find_interval_overlaps(
        [row[is_unresolved]], first[is_unresolved], last[is_unresolved] + 1, rule.votes
    )
    return [np.unique(key[is_unresolved][has_enough_votes])]


def _compute_window_joint_keys(
    rule: PassageMatchConfig, part: pa.RecordBatch
) -> Columns:
    """Compute the intersection and `joint` key of every combination of `rule.votes` overlapping windows.

    Each combination is listed under one of its windows, with `is_open` set if it may still match another source.
    """
    links = _unpack_records(part["links"], _LINK_DTYPE)
    row, *_, first, _ = links
    row, key, source, shift, centre, first, last = links[:, np.lexsort((first, row))]
    doc = part["doc_id"].to_numpy()[row]

    # Extend each combination with every later window that starts before any of its members ends.
    # The anchor window used for alignment is chosen by key alone, so that both documents pick the same one.
    overlap_end = np.searchsorted((row << 32) + first, (row << 32) + last, "right")
    is_cross_doc = source != doc
    has_earlier = (source != doc) | (shift != 0)
    last_added = anchor = first_to_end = np.arange(len(row))
    joint_key = key
    all_cross_doc = is_cross_doc
    any_has_earlier = has_earlier
    for _ in range(rule.votes - 1):
        num_extensions = overlap_end[first_to_end] - last_added - 1
        parent = np.arange(len(num_extensions)).repeat(num_extensions)
        last_added = concat_ranges(last_added + 1, num_extensions)
        anchor = anchor[parent]
        first_to_end = first_to_end[parent]
        joint_key = joint_key[parent] + key[last_added]
        anchor = np.where(key[last_added] < key[anchor], last_added, anchor)
        first_to_end = np.where(
            last[last_added] < last[first_to_end], last_added, first_to_end
        )
        all_cross_doc = all_cross_doc[parent] & is_cross_doc[last_added]
        any_has_earlier = any_has_earlier[parent] | has_earlier[last_added]

    order = np.lexsort((key, (row << 32) + centre))
    window_id = np.empty_like(order)
    window_id[order] = is_run_start(row[order], centre[order], key[order]).cumsum()
    # Skip combinations whose windows are all the earliest in their groups: every text sharing them was already compared.
    combinations = (
        np.sort(
            window_id[anchor[any_has_earlier]] << 32 | np.flatnonzero(any_has_earlier)
        )
        & 0xFFFFFFFF
    )
    anchor = anchor[combinations]
    first = first[last_added[combinations]]
    last = last[first_to_end[combinations]]
    is_unresolved = all_cross_doc[combinations] & _is_uncovered(
        part, row[anchor], first, last + rule.tokens
    )
    group_starts = np.flatnonzero(is_run_start(window_id[anchor]))
    packed_joint_keys = _pack_records(
        [
            joint_key[combinations],
            first - centre[anchor],
            last - centre[anchor],
            is_unresolved,
        ],
        group_starts,
        _JOINT_KEY_DTYPE,
    )
    return [
        key[anchor[group_starts]],
        doc[anchor[group_starts]],
        centre[anchor[group_starts]],
        packed_joint_keys,
    ]


def _build_window_variants(
    windows: DataFrame,
    known_passages: DataFrame,
    texts: DataFrame,
    tokens: DataFrame,
    rule: PassageMatchConfig,
) -> DataFrame:
    """Attach `tokens` and known `passages` to windows, and deduplicate sources by tokens, keeping the earliest."""
    doc_ids = materialize(windows.select("doc_id").distinct())
    missing_tokens = _tokens(doc_ids.join(tokens, "doc_id", "left_anti"), texts, rule)
    doc_tokens = skew_safe_join(
        tokens, doc_ids, "doc_id", "left_semi", SizeStats(doc_ids)
    ).union(missing_tokens)
    overlapping_passages = expr(
        "if(asks, filter(passages, known -> known.start < end AND start < known.end), NULL) AS passages"
    )
    query_id = when(col("asks"), struct("doc_id", "centre")).alias("asker")
    return materialize(
        skew_safe_join(
            windows.join(known_passages, "doc_id", "left").select(
                *windows.columns, overlapping_passages
            ),
            doc_tokens,
            "doc_id",
            "inner",
        )
        .select(
            *windows.columns,
            query_id,
            "passages",
            _slice_tokens("start", "end").alias("tokens"),
        )
        .groupBy("key", "asks", "asker", "tokens")
        .agg(F.min(struct("doc_id", "centre", "start", "passages")).alias("earliest"))
        .select("key", "asks", "tokens", "earliest.*")
    )


def _build_tiles(variants: DataFrame, tile_size: int) -> DataFrame:
    """Group variants into tiles of `members` sorted by id, so each query-source pair of a key is in exactly one tile."""
    is_query = col("asks")
    num_rows = col("rows")
    num_columns = col("columns")
    grid_sizes = variants.groupBy("key").agg(
        ceil(count_if(is_query) / tile_size).alias("rows"),
        ceil(count_if(~is_query) / tile_size).alias("columns"),
    )
    salt = xxhash64("doc_id", "centre")
    row_tiles = sequence(
        pmod(salt, num_rows) * num_columns, (pmod(salt, num_rows) + 1) * num_columns - 1
    )
    column_tiles = sequence(
        pmod(salt, num_columns), num_rows * num_columns - 1, num_columns
    )
    tile_ids = when(is_query, row_tiles).otherwise(column_tiles)
    replicated = skew_safe_join(variants, grid_sizes, "key", "inner").withColumn(
        "tile", explode(tile_ids)
    )
    tiles = replicated.repartition(
        get_shuffle_partitions(variants.sparkSession), "key", "tile"
    ).groupBy("key", "tile")
    member = struct("doc_id", "centre", "start", "asks", "tokens", "passages")
    return tiles.agg(sort_array(collect_list(member)).alias("members")).select(
        "members"
    )


def _find_tile_spans(rule: PassageMatchConfig, tiles: pa.RecordBatch) -> Columns:
    """Return candidate spans pairing each query in a tile with the earliest sources that extend its coverage."""
    members = pa.RecordBatch.from_struct_array(tiles["members"].flatten())
    doc, offset, is_query = (
        members[name].to_numpy(zero_copy_only=False)
        for name in ("doc_id", "start", "asks")
    )
    tokens = RaggedArray.from_binary(members["tokens"], _TOKEN_DTYPE)
    centre = members["centre"].to_numpy()
    overlap_index = TokenOverlapIndex(
        tokens,
        np.arange(tiles.num_rows).repeat(tiles["members"].value_lengths()),
        doc,
        is_query,
    )

    row, *bounds = _flatten_struct_lists(members, "passages")
    start, end = (
        tokens.offsets[row] + np.clip(bound - offset[row], 0, tokens.lengths[row])
        for bound in bounds
    )
    uncovered_masks = RaggedArray(np.ones(len(tokens.values), bool), tokens.offsets)
    uncovered_masks.values[concat_ranges(start, end - start)] = False

    def get_excerpt(idx: int) -> _WindowExcerpt:
        return _WindowExcerpt(
            int(doc[idx]), int(centre[idx]), int(offset[idx]), tokens[idx]
        )

    results = []
    for query_idx, source_indices, shared_masks, spans in overlap_index.candidates(
        uncovered_masks.values, rule.tokens, rule.similarity
    ):
        is_uncovered = uncovered_masks[query_idx].copy()
        spans = spans[
            :, _may_extend_coverage(shared_masks, is_uncovered, rule)[spans[0]]
        ]
        results += _find_additional_spans(
            get_excerpt(query_idx),
            lambda i: get_excerpt(source_indices[i]),
            shared_masks,
            spans,
            is_uncovered,
            rule,
        )
    return list(zip(*results))


def _may_extend_coverage(
    shared_masks: np.ndarray, is_uncovered: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Flag sources that share enough tokens for a passage, with an uncovered token in the range those tokens span."""
    cumulative_uncovered = np.append(0, is_uncovered.cumsum())
    start = shared_masks.argmax(axis=1)
    end = shared_masks.shape[1] - shared_masks[:, ::-1].argmax(axis=1)
    return (shared_masks.sum(axis=1) >= rule.least_shared) & (
        cumulative_uncovered[end] > cumulative_uncovered[start]
    )


def _compute_coverable_mask(
    own: np.ndarray, is_shared: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    """Flag tokens in a passage-length span that starts and ends on shared tokens and shares enough distinct tokens."""
    order = own.argsort(kind="stable")
    prev_occurrence = np.full(len(own), -1)
    prev_occurrence[order[1:]] = np.where(
        own[order[1:]] == own[order[:-1]], order[:-1], -1
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_shared, prepend=False, append=False)).reshape(-1, 2).T
    )
    is_first_occurrence = (prev_occurrence < starts[:, None]) & (
        starts[:, None] <= np.arange(len(own))
    )
    num_shared, num_distinct = (
        (is_first_occurrence & mask).cumsum(axis=1)[:, ends - 1]
        for mask in (is_shared, True)
    )
    meets_thresholds = (ends - starts[:, None] >= rule.tokens) & (
        num_shared / np.maximum(num_distinct, 1) >= rule.similarity
    )
    max_end = np.zeros(len(own), np.int64)
    max_end[starts] = (meets_thresholds * ends).max(axis=1)
    return np.arange(len(own)) < np.maximum.accumulate(max_end)


def _find_additional_spans(
    query: _WindowExcerpt,
    get_source: Callable[[int], _WindowExcerpt],
    shared_masks: np.ndarray,
    spans: np.ndarray,
    is_uncovered: np.ndarray,
    rule: PassageMatchConfig,
) -> Iterator[tuple]:
    """Verify a query against each source in turn, while any source may still cover an uncovered token."""
    offset = query.start
    query_fields = {"doc_id": query.doc_id, "start": query.start, "own": query.tokens}

    def get_candidate_sources() -> set[int]:
        cumulative_uncovered = np.append(0, is_uncovered.cumsum())
        return set(
            spans[
                0, cumulative_uncovered[spans[2]] > cumulative_uncovered[spans[1]]
            ].tolist()
        )

    candidates = get_candidate_sources()
    rejected_masks = set()
    for source_idx in sorted(candidates):
        if (
            source_idx not in candidates
            or (mask_bytes := shared_masks[source_idx].tobytes()) in rejected_masks
        ):
            continue
        if not is_uncovered[
            _compute_coverable_mask(query.tokens, shared_masks[source_idx], rule)
        ].any():
            rejected_masks.add(mask_bytes)
            continue
        source = get_source(source_idx)
        pair = query_fields | {
            "source_doc_id": source.doc_id,
            "source_start": source.start,
            "source": source.tokens,
        }
        pair["pieces"] = [
            (offset, offset + len(is_uncovered), source.centre - query.centre)
        ]
        for (
            doc_id,
            start,
            end,
            source_id,
            source_start,
            source_end,
            *_,
        ) in _find_common_passages(pair, rule):
            if is_uncovered[start - offset : end - offset].any():
                is_uncovered[start - offset : end - offset] = False
                candidates = get_candidate_sources()
                for shift in {source_start - start, source_end - end}:
                    yield doc_id, source_id, shift, start, end


def _find_missed_exact_duplicates(
    candidates: DataFrame,
    verified: DataFrame,
    tokens: DataFrame,
    rule: PassageMatchConfig,
) -> DataFrame:
    """Merge candidate subsequences that are exact duplicates of one another into passages, in token positions."""
    multipliers = generate_odd_multipliers(rule.tokens, "subsequence")

    def hash_unmatched_subsequences(part: pa.RecordBatch) -> Columns:
        results = []
        for row in part.to_pylist():
            doc_tokens = np.frombuffer(row["tokens"], _TOKEN_DTYPE)
            is_unmatched = np.zeros(max(len(doc_tokens) - rule.tokens + 1, 0), bool)
            for name in ("suspects", "verbatim"):
                for span in row[name] or ():
                    is_unmatched[span["start"] : span["end"] - rule.tokens + 1] = (
                        name == "suspects"
                    )
            starts = np.flatnonzero(is_unmatched)
            if len(starts):
                keys = np.correlate(doc_tokens.astype(np.uint64), multipliers)[
                    starts
                ].view(np.int64)
                order = keys.argsort(kind="stable")
                results.append(
                    (
                        keys[order],
                        np.full(len(starts), row["doc_id"]),
                        starts[order],
                        is_run_start(keys[order]),
                    )
                )
        if not results:
            return []
        # Emit one row per distinct subsequence in a text, with all of its start positions.
        keys, doc, starts, is_group_start = (
            np.concatenate(column) for column in zip(*results)
        )
        start_lists = RaggedArray(
            starts, np.flatnonzero(np.append(is_group_start, True))
        )
        return [
            keys[is_group_start],
            doc[is_group_start],
            starts[is_group_start],
            start_lists.to_arrow(),
        ]

    verbatim_spans = _collect_per_document(
        verified.select("doc_id", inline("verbatim")), "verbatim", "start", "end"
    )
    spans_by_doc = _collect_per_document(candidates, "suspects", "start", "end").join(
        verbatim_spans, "doc_id", "left"
    )
    is_resolved = expr(
        "forall(suspects, s -> exists(verbatim, v -> v.start <= s.start AND s.end <= v.end))"
    )
    unresolved = spans_by_doc.filter(~is_resolved.eqNullSafe(True)).join(
        tokens, "doc_id"
    )
    links = _link_to_earliest_window(
        map_slices(
            unresolved,
            hash_unmatched_subsequences,
            "key long, doc_id long, centre long, starts array<int>",
        )
    )
    links = links.filter("doc_id != source_doc_id").withColumn(
        "first", explode("starts")
    )

    window_spec = Window.partitionBy("doc_id", "source_doc_id").orderBy("first")
    runs = links.withColumn("run", col("first") - dense_rank().over(window_spec))
    start = col("first")
    source_start = col("centre") + col("shift")
    return (
        runs.groupBy("doc_id", "source_doc_id", "run")
        .agg(
            F.min(start).alias("start"),
            F.max(start + rule.tokens).alias("end"),
            F.min(source_start).alias("source_start"),
            F.max(source_start + rule.tokens).alias("source_end"),
        )
        .select(
            "doc_id",
            "start",
            "end",
            "source_doc_id",
            "source_start",
            "source_end",
            lit(1.0),
        )
    )


def _remove_passages_from_text(
    text: str | None, passages: Sequence[dict]
) -> tuple[int, str | None]:
    if not passages or not text:
        return 0, text
    words = re.findall(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*", text)
    output_parts = [text[: len(text) - sum(map(len, words))]]
    cursor = 0
    for passage in passages:
        output_parts += words[cursor : passage["start"]]
        cursor = max(cursor, passage["end"])
    output_parts += words[cursor:]
    return len(words) + 1 - len(output_parts), "".join(output_parts)
