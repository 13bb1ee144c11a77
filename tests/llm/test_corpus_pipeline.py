"""Each stage's decisions take effect. The texts, and the addresses in them, are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_words
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from tillworks.llm.chunks import read_tokenizer
from tillworks.llm.queries import TOKENIZER_FILE

STAGES = dict(corpus_pipeline.STAGES)
ONE, OTHER, LONG = (
    " ".join(generate_words(random.Random(count), count))
    for count in (200, 201, 100_000)
)
EDGE_CASE_ROWS = [
    (1, ONE, "aa", "s", len(ONE)),
    (1, ONE, "aa", "s", len(ONE)),
    (2, f"{ONE} mi@example.org", None, "s", None),
    (3, None, None, None, None),
    (4, "", "aa", "s", 0),
    (5, "Жёлтый шкаф", None, None, 11),
    (6, LONG, "aa", "t", len(LONG)),
    (None, OTHER, "aa", "s", len(OTHER)),
]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [1, 1, 2, 6, None]),
        ("near_dedup", [1, 1, 3, 4, 5, 6, None]),
        ("pii", [1, 1, 2, 3, 4, 5, 6, None]),
        ("mixing", [6, *[1, 1, 2, 3, 4, 5, None] * 2]),
        ("bpe", [1, 1, 2, 3, 4, 5, 6, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(spark, name, ids):
    colliding_columns = [
        f"'x' AS {column}"
        for column in ("score", "lang_pred", "kept", "spans", "size", "budget", "ids")
    ]

    result_df = STAGES[name](
        spark,
        create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).selectExpr(
            "*", *colliding_columns
        ),
        "unused",
    )

    assert_rows_equal(result_df.select("doc_id"), [(doc_id,) for doc_id in ids])
    assert (
        name == "bpe"
        or result_df.dtypes == create_df(spark, DOCUMENTS_SCHEMA, []).dtypes
    )


def test_unlabelled_corpus_keeps_all_texts_containing_letters(spark):
    rows = [
        (doc_id, text, None, source, n_chars)
        for doc_id, text, _, source, n_chars in EDGE_CASE_ROWS
    ]

    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_df(spark, DOCUMENTS_SCHEMA, [*rows, (7, "12", None, "s", 2)]), ""
    )

    assert_rows_equal(filtered_df, [row for row in rows if row[1]])


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_end_to_end(spark, tmp_path):
    rng = random.Random(1)
    reference = Tokenizer.from_str(read_tokenizer(TOKENIZER_FILE))
    small_source_texts = [f"{ONE} mi@example.org", f"{ONE} again", "12 34", OTHER]
    large_source_texts = [" ".join(generate_words(rng, 100, "bb")) for _ in range(100)]
    rows = [
        (doc_id, text, "aa", "scarce", len(text))
        for doc_id, text in enumerate(small_source_texts)
    ]
    rows += [
        (doc_id, text, "bb" if doc_id % 9 else None, "wide", len(text))
        for doc_id, text in enumerate(large_source_texts, 10)
    ]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    actual = collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path)))

    first_ids, last_ids = (
        reference.encode(text, add_special_tokens=False).ids
        for text in (f"{ONE} [EMAIL]", OTHER)
    )
    expected_upsampled = [(0, "aa", "scarce", len(first_ids), first_ids)] * 2 + [
        (3, "aa", "scarce", len(last_ids), last_ids)
    ] * 2
    assert [row[:5] for row in actual if row[2] == "scarce"] == expected_upsampled
    assert all(
        digest == sha256(reference.decode(ids).encode()).hexdigest()
        for *_, ids, digest in actual
    )
    assert [row[1] for row in actual if row[2] == "wide"] == ["bb"] * round(
        (1.5 * 10_402 - 2 * 402) / 100
    )
