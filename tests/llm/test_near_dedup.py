"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    run_sql,
    create_text_df,
    words_of,
)
from tests.support import assert_rows_equal, assert_tables_equal, create_df
from tillworks.llm import queries, statements
from tillworks.llm.near_dedup import (
    NUM_MINHASHES,
    SKETCH_BITS,
    SimilarityConfig,
    drop_near_duplicates,
    compute_minhashes,
    find_near_duplicate_groups,
    compute_odd_sketches,
)


def brute_force_groups(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingles = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edit_indices = rng.sample(range(len(words)), num_edits)
    return [
        f"new{rng.random()}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def test_groups_connected_by_near_threshold_edges_match_brute_force(spark):
    rng = random.Random(1)
    texts = [generate_words(rng, 120) for _ in range(4)]
    for _ in range(260):
        texts.append(
            replace_random_words(
                rng, rng.choice(texts), rng.choice([0, 2, 5, 6, 7, 7, 8])
            )
        )
    rng.shuffle(texts)

    groups_df = find_near_duplicate_groups(
        create_text_df(spark, texts), SimilarityConfig(2, 0.8), tile_members=8
    )

    assert_rows_equal(
        groups_df, brute_force_groups([" ".join(text) for text in texts], 2)
    )


def test_handles_edge_case_texts_and_similarity_exactly_at_threshold(spark):
    long_doc_words = generate_words(random.Random(2), 150_000)
    short_texts = [
        "a b c d e",
        "A b\tc d e f",
        "a b c d x",
        "X",
        "é",
        "É",
        "go go",
        "go go go go",
        "go",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *short_texts,
        " ".join(long_doc_words),
        " ".join(long_doc_words[500:]),
        " ".join(long_doc_words[:90_000]),
    ]
    docs = create_text_df(spark, texts).selectExpr(
        "*", "1 AS kept", "2 AS key", "3 AS component_id"
    )

    assert_rows_equal(
        find_near_duplicate_groups(docs, SimilarityConfig(2, 0.8)),
        brute_force_groups(texts, 2),
    )


def test_drop_near_duplicates_leaves_retained_rows_unchanged(spark):
    words = generate_words(random.Random(3), 200)
    original = " ".join(words)
    near_duplicate = " ".join(words[:-3])
    expected = [
        (1, original, "a"),
        (1, original, "a"),
        (None, original, "b"),
        (3, None, "c"),
        (4, None, None),
        (5, "other", "d"),
    ]
    docs = create_df(
        spark,
        "doc_id long, text string, kept string",
        [*expected, (2, near_duplicate, "e"), (2, near_duplicate, "e")],
    )

    assert_rows_equal(drop_near_duplicates(docs), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_text_df(spark, [])).count() == 0


@pytest.mark.parametrize(("shared", "passes"), [(950, True), (800, True), (400, False)])
def test_odd_sketches_estimate_jaccard_similarity(shared, passes):
    hamming_distances = []
    for seed in range(100):
        union = np.random.default_rng(seed).integers(2**64, size=1000, dtype=np.uint64)
        num_exclusive = (1000 - shared) // 2
        left, right = compute_odd_sketches(
            np.stack(
                [
                    compute_minhashes(union[num_exclusive:]),
                    compute_minhashes(union[:-num_exclusive]),
                ]
            )
        )
        hamming_distances.append(np.bitwise_count(left ^ right).sum())

    estimates = 1 + SKETCH_BITS / (4 * NUM_MINHASHES) * np.log(
        1 - 2 * np.array(hamming_distances) / SKETCH_BITS
    )
    assert estimates.mean() == pytest.approx(shared / 1000, abs=0.02)
    assert all(
        (distance <= SimilarityConfig().most_odd_bits) == passes
        for distance in hamming_distances
    )


def test_components_match_reference_sql_on_sample_data(spark, sample_shop):
    expected = run_sql(sample_shop, "documents", statements.NEAR_DUPLICATE_COMPONENTS)

    assert_tables_equal(queries.near_duplicate_components(spark, sample_shop), expected)
