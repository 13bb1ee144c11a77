"""Test rank-order n-gram profiles against a pure-Python reference, and check accuracy on held-out documents."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_words,
    read_sample_rows,
    create_text_df,
)
from tests.support import assert_rows_equal, create_df
from tillworks.llm import queries
from tillworks.llm.language_id import predict_language, fit_language_profiles

LABELLED_SCHEMA = "lang string, text string"


def build_reference_profile(texts: list[str | None], size: int) -> list[str]:
    words = "".join(
        char.lower()[0] if char.isalpha() else " "
        for text in texts
        for char in f"{text or ''} "
    ).split()
    ngram_counts = Counter(
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    return sorted(
        ngram_counts.keys() - {" "},
        key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram),
    )[:size]


def test_scores_match_out_of_place_distance(spark):
    rng, size = random.Random(1), 60
    labelled_rows = [
        (language, " ".join(generate_words(rng, 40, language)))
        for language in ("aa", "bb") * 10
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            " ".join(generate_words(rng, count) + generate_words(rng, 20, "bb"))
            for count in range(0, 90, 9)
        ],
    ]
    profiles = {
        name: build_reference_profile(
            [text for language, text in labelled_rows if language == name], size
        )
        for name in ("aa", "bb")
    }

    actual = collect_by_doc_id(
        predict_language(
            create_text_df(spark, texts),
            fit_language_profiles(
                create_df(spark, LABELLED_SCHEMA, labelled_rows), size
            ),
        )
    )

    for doc_id, text in enumerate(texts):
        doc_profile = build_reference_profile([text], size)
        distance, language = min(
            (
                sum(
                    abs(profile.index(ngram) - rank) if ngram in profile else size
                    for rank, ngram in enumerate(doc_profile)
                ),
                name,
            )
            for name, profile in profiles.items()
        )
        expected = (
            (language, pytest.approx(1 - distance / size / len(doc_profile)))
            if doc_profile
            else ("und", 0)
        )
        assert (actual[doc_id]["lang_pred"], actual[doc_id]["score"]) == expected


def test_long_text_is_scored_without_truncation(spark):
    rng = random.Random(2)
    labelled_df = create_df(
        spark,
        LABELLED_SCHEMA,
        [
            (language, " ".join(generate_words(rng, 500, language)))
            for language in ("aa", "bb")
        ],
    )
    docs = create_text_df(
        spark, [generate_words(rng, 5000) + generate_words(rng, 400_000, "bb")]
    )

    assert (
        predict_language(docs, fit_language_profiles(labelled_df, size=100))
        .first()
        .lang_pred
        == "bb"
    )


def test_predict_language_handles_edge_case_rows(spark):
    labelled_df = create_df(
        spark,
        LABELLED_SCHEMA,
        [("z", "ab"), ("y", "AB"), (None, "ab"), ("x", None), ("w", "12")],
    )
    rows = [
        (1, "ab", "old", "kept"),
        (1, "ab", "old", "kept"),
        (None, "42 + 1", None, None),
        (2, "ж", "", ""),
    ]
    docs = create_df(
        spark, "doc_id long, text string, SCORE string, `a.b` string", rows
    )

    predictions_df = predict_language(docs, fit_language_profiles(labelled_df))

    assert predictions_df.columns == ["doc_id", "text", "a.b", "lang_pred", "score"]
    tied_row = (1, "ab", "kept", "y", 1.0)
    assert_rows_equal(
        predictions_df,
        [
            tied_row,
            tied_row,
            (None, "42 + 1", None, "und", 0.0),
            (2, "ж", "", "y", 0.0),
        ],
    )


def test_handles_empty_training_data_and_input(spark):
    empty_profiles = fit_language_profiles(create_df(spark, LABELLED_SCHEMA, []))

    assert_rows_equal(
        predict_language(create_text_df(spark, ["words"]), empty_profiles),
        [(0, "words", "und", 0.0)],
    )
    assert predict_language(create_text_df(spark, []), empty_profiles).count() == 0


def test_accuracy_on_held_out_sample_data(spark, sample_shop):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_shop, "documents")
    }

    predictions = collect_by_doc_id(queries.predicted_languages(spark, sample_shop))

    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert predictions.keys() == labels.keys() and held_out_ids == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert sum(
        predictions[doc_id]["lang_pred"] == labels[doc_id] for doc_id in held_out_ids
    ) >= 0.98 * len(held_out_ids)
