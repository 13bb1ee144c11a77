"""Tests for substring deduplication against a brute-force index of all passage-length word n-grams."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_words,
    read_sample_rows,
    create_text_df,
    words_of,
)
from tests.support import assert_rows_equal, create_df
from tillworks.llm import queries, substring_dedup
from tillworks.llm.ragged import RaggedArray
from tillworks.llm.substring_dedup import (
    compute_compact_windows,
    remove_passages,
    find_duplicate_passages,
)
from tillworks.llm.words import generate_odd_multipliers
from tillworks.llm.words import hash_shingles as hashed_shingles


def assert_sound_and_complete(texts: dict[int, str], actual: dict[int, dict]) -> None:
    """Assert that every exact 50-word duplicate is covered and every passage has its reported similarity."""
    words = {doc_id: words_of(text) for doc_id, text in texts.items()}

    def get_shingles(doc_id: int, start: int, end: int) -> set[tuple]:
        return {tuple(words[doc_id][pos : pos + 5]) for pos in range(start, end - 4)}

    source_counts = Counter(
        passage["source_doc_id"]
        for row in actual.values()
        for passage in row["passages"]
    )
    first_seen: dict[str, int] = {}
    for doc_id in sorted(texts):
        passages = actual[doc_id]["passages"]
        covered = {
            pos
            for passage in passages
            for pos in range(passage["start"], passage["end"])
        }
        for start in range(len(words[doc_id]) - 49):
            if (
                first_seen.setdefault(
                    " ".join(words[doc_id][start : start + 50]), doc_id
                )
                < doc_id
            ):
                assert covered >= set(range(start, start + 50)), (doc_id, start)
        for passage in passages:
            shingles = get_shingles(doc_id, passage["start"], passage["end"])
            source_shingles = get_shingles(
                passage["source_doc_id"], passage["source_start"], passage["source_end"]
            )
            assert (
                passage["source_doc_id"] < doc_id
                and passage["end"] - passage["start"] >= 50
            )
            assert (
                shingles <= source_shingles
                or len(shingles & source_shingles) / len(shingles | source_shingles)
                == passage["similarity"]
                >= 0.8
            )
        assert (actual[doc_id]["removed_words"], actual[doc_id]["times_repeated"]) == (
            len(covered),
            source_counts[doc_id],
        )
        assert words_of(actual[doc_id]["text"]) == [
            word for pos, word in enumerate(words[doc_id]) if pos not in covered
        ]


def jaccard_similarity(left_words: list[str], right_words: list[str]) -> float:
    left, right = (
        {tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)}
        for words in (left_words, right_words)
    )
    return len(left & right) / len(left | right)


def test_each_long_subsequence_maps_to_one_window_centred_on_its_minimum():
    values = np.random.default_rng(1).integers(9, size=120).astype(np.uint64) << 32
    hashes = RaggedArray.of_lengths(values, [50, 0, 4, 6, 60])

    windows = list(zip(*compute_compact_windows(hashes, least_width=6)))

    for doc_index, doc_hashes in enumerate(hashes):
        doc_windows = [window[1:] for window in windows if window[0] == doc_index]
        for start in range(len(doc_hashes)):
            for end in range(start + 6, len(doc_hashes) + 1):
                (centre,) = [
                    centre
                    for left, centre, right in doc_windows
                    if left <= start <= centre < end <= right
                ]
                assert doc_hashes[centre] == doc_hashes[start:end].min()


def test_finds_exact_and_near_duplicates_and_ignores_short_matches(spark):
    passage = generate_words(random.Random(2), 200)
    edited = [*passage[:60], "changed", *passage[61:130], "inserted", *passage[130:]]

    def generate_unique_words(count: int, prefix: str) -> list[str]:
        return [f"{prefix}{i}" for i in range(count)]

    texts = [
        generate_unique_words(30, "a") + passage + generate_unique_words(10, "b"),
        generate_unique_words(7, "c")
        + [word.upper() for word in passage[20:70]]
        + generate_unique_words(90, "d"),
        generate_unique_words(70, "e")
        + passage[20:69]
        + generate_unique_words(90, "f"),
        generate_unique_words(5, "g") + edited,
        generate_unique_words(60, "h") * 3,
    ]

    result_df = find_duplicate_passages(create_text_df(spark, texts))

    assert_rows_equal(
        result_df, [(1, 7, 57, 0, 50, 100, 1.0), (3, 5, 206, 0, 30, 230, 187 / 206)]
    )


def test_finds_sources_despite_earlier_fragments_and_repetitive_texts(spark):
    rng = random.Random(3)
    lines = [generate_words(rng, rng.randint(8, 30)) for _ in range(9)]
    passage = generate_words(rng, 52)
    texts = [
        generate_words(rng, 60) + fragment + generate_words(rng, 60)
        for fragment in (passage[:49], passage[3:], *lines)
    ]
    texts += [
        generate_words(rng, rng.randint(0, 70)) + passage + generate_words(rng, 20)
        for _ in range(40)
    ]
    texts += [sum(rng.choices(lines, k=12), []) for _ in range(40)]
    texts += [
        ["so"] * 300,
        ["once"] + ["so"] * 80,
        lines[0] * 9,
        generate_words(rng, 3) + lines[0] * 12,
    ]
    documents_df = create_text_df(spark, texts)

    actual = collect_by_doc_id(
        remove_passages(documents_df, find_duplicate_passages(documents_df))
    )

    assert_sound_and_complete(
        {doc_id: " ".join(text) for doc_id, text in enumerate(texts)}, actual
    )


def test_finds_near_duplicates_when_every_shingle_occurs_in_an_earlier_fragment(spark):
    passages = [[f"p{i}w{pos}" for pos in range(80)] for i in range(60)]
    texts = [
        passage[start : start + 14]
        for passage in passages
        for start in range(0, 70, 10)
    ]
    texts += [passage[-14:] for passage in passages]
    texts = [
        [*fragment, *[f"f{i}w{pos}" for pos in range(45)]]
        for i, fragment in enumerate(texts)
    ]
    source_ids = range(len(texts), len(texts) + len(passages))
    texts += [
        *passages,
        *[[*passage[:40], "changed", *passage[41:]] for passage in passages],
    ]
    documents_df = create_text_df(spark, texts)

    actual = collect_by_doc_id(
        remove_passages(documents_df, find_duplicate_passages(documents_df))
    )

    assert_sound_and_complete(
        {doc_id: " ".join(text) for doc_id, text in enumerate(texts)}, actual
    )
    reported_sources = [
        {
            passage["source_doc_id"]
            for passage in actual[source_id + len(passages)]["passages"]
        }
        for source_id in source_ids
    ]
    # These duplicates are right at the similarity threshold, where MinHash alone misses about 1 in 200.
    assert sum(
        ids == {source_id} for ids, source_id in zip(reported_sources, source_ids)
    ) >= 0.97 * len(passages)


@pytest.mark.parametrize("tiling", [{}, {"tile_members": 2}])
def test_near_duplicate_chains_match_all_pairs_comparison(spark, tiling):
    texts = []
    for chain_id in range(40):
        variant = [f"p{chain_id}w{pos}" for pos in range(60)]
        texts.append(variant)
        for pos in (20, 40, 10, 50):
            variant = [*variant[:pos], f"p{chain_id}changed{pos}", *variant[pos + 1 :]]
            texts += [variant] * (1 + chain_id % 2)
    documents_df = create_text_df(spark, texts)

    actual = collect_by_doc_id(
        remove_passages(documents_df, find_duplicate_passages(documents_df, **tiling))
    )

    assert_sound_and_complete(
        {doc_id: " ".join(text) for doc_id, text in enumerate(texts)}, actual
    )
    # Compute six MinHash values per 50-word window. Two texts must share three to become a candidate pair.
    shingle_hashes = hashed_shingles(pa.array(map(" ".join, texts)), 5)
    signatures = [
        sliding_window_view(
            hashes[:, None] * generate_odd_multipliers(6, "window"), 46, axis=0
        ).min(axis=2)
        for hashes in shingle_hashes
    ]
    similar_pairs = [
        (doc_id, source_id)
        for source_id, doc_id in combinations(range(len(texts)), 2)
        if texts[doc_id][0] == texts[source_id][0]
    ]
    similar_pairs = [
        (doc_id, source_id)
        for doc_id, source_id in similar_pairs
        if jaccard_similarity(texts[doc_id], texts[source_id]) >= 0.8
    ]
    candidate_ids = {
        doc_id
        for doc_id, source_id in similar_pairs
        if (signatures[doc_id][:, None] == signatures[source_id]).sum(axis=2).max() >= 3
    }
    assert len(candidate_ids) >= 0.97 * len({doc_id for doc_id, _ in similar_pairs})
    assert [
        doc_id
        for doc_id in sorted(candidate_ids)
        if actual[doc_id]["removed_words"] < 60
    ] == []


def test_handles_word_insertion_or_deletion_at_each_position(spark):
    texts, lengths = [], {}
    for pos in range(5, 50):
        for edit_id, (inserted, num_deleted) in enumerate([(["inserted"], 0), ([], 1)]):
            words = [f"p{pos}e{edit_id}w{i}" for i in range(135)]
            edited = [*words[:pos], *inserted, *words[pos + num_deleted : 55]]
            assert jaccard_similarity(edited, words[:55]) >= 0.8
            texts += [
                words[55:65] + words[:55] + words[65:95],
                words[95:125] + edited + words[125:],
            ]
            lengths[len(texts) - 1] = len(edited)
    documents_df = create_text_df(spark, texts)

    actual = collect_by_doc_id(
        remove_passages(documents_df, find_duplicate_passages(documents_df))
    )

    assert_sound_and_complete(
        {doc_id: " ".join(text) for doc_id, text in enumerate(texts)}, actual
    )
    # MinHash may miss a source, but a detected duplicate is always removed in full.
    assert all(
        actual[doc_id]["removed_words"] in (0, length)
        for doc_id, length in lengths.items()
    )
    assert sum(actual[doc_id]["removed_words"] > 0 for doc_id in lengths) >= 0.97 * len(
        lengths
    )


def test_nearby_shared_phrase_does_not_split_passage_at_insertion(spark):
    texts = []
    for i in range(30):
        words = [f"p{i}w{pos}" for pos in range(90)]
        passage = words[:70]
        phrase = words[70:75]
        inserted = words[75:81]
        texts += [
            [*passage, words[88], *phrase],
            [*passage[:35], *inserted, *passage[35:], words[89], *phrase],
        ]

    actual = find_duplicate_passages(create_text_df(spark, texts)).collect()

    assert {
        (row.start, row.end, row.source_start, row.source_end) for row in actual
    } == {(0, 76, 0, 70)}
    assert len(actual) >= 0.9 * 30


def test_jaccard_comparisons_are_bounded_for_many_short_matches(monkeypatch):
    """Compare two synthetic tables that share a row template and a closing passage but have different values."""
    tokens, source_tokens = (
        np.array(
            [
                *[token for row in range(150) for token in (*range(12), offset + row)],
                *range(100, 160),
            ],
            "<u4",
        )
        for offset in (1000, 2000)
    )
    pair = {
        "doc_id": 1,
        "source_doc_id": 0,
        "start": 0,
        "source_start": 0,
        "pieces": [(0, len(tokens), 0)],
    }
    calls = []
    original_jaccard = substring_dedup._jaccard
    monkeypatch.setattr(
        substring_dedup,
        "_jaccard",
        lambda *sets: calls.append(sets) or original_jaccard(*sets),
    )

    actual = list(
        substring_dedup._find_common_passages(
            pair | {"own": tokens, "source": source_tokens},
            substring_dedup.PassageMatchConfig(),
        )
    )

    assert [
        (start, end, similarity) for _, start, end, *_, similarity, _ in actual
    ] == [(141 * 13, len(tokens), 0.8)]
    assert len(calls) <= 150


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(random.Random(4), 120_000))
    unchanged_rows = [*enumerate(EDGE_CASE_TEXTS), (50, long_text), (50, long_text)]
    rows = [
        *unchanged_rows,
        (None, long_text),
        (51, f"\n Kept  words\t{long_text}\n\nand more "),
    ]
    documents_df = create_df(spark, "doc_id long, text string", rows).selectExpr(
        "*", "1 AS passages", "2 AS key", "3 AS end"
    )

    deduplicated_df = remove_passages(
        documents_df, find_duplicate_passages(documents_df)
    ).select("doc_id", "text", "removed_words")

    assert_rows_equal(
        deduplicated_df,
        [
            *[(*row, 0) for row in unchanged_rows],
            (51, "\n Kept  words\tand more ", 120_000),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    documents_df = create_text_df(spark, [])

    assert (
        remove_passages(documents_df, find_duplicate_passages(documents_df)).count()
        == 0
    )


def test_deduplicates_sample_data(spark, sample_shop):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_shop, "documents")
    }

    assert_sound_and_complete(
        texts,
        collect_by_doc_id(queries.texts_without_repeated_passages(spark, sample_shop)),
    )
