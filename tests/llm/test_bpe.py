"""Test byte-pair encoding and decoding against the `tokenizers` library."""

from __future__ import annotations

import json
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_words,
    read_sample_rows,
    create_text_df,
)
from tests.support import assert_rows_equal, create_df
from tillworks.llm import queries
from tillworks.llm.bpe import BytePairCodec, MergeRules, decode, encode
from tillworks.llm.chunks import CachingChunkEncoder, read_tokenizer
from tillworks.llm.ragged import RaggedArray

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate synthetic fuzz inputs from fragments of the edge-case texts and random characters."""
    rng = random.Random(1)
    source_text = " ".join(filter(None, EDGE_CASE_TEXTS))

    def sample_fragment() -> str:
        start = rng.randrange(len(source_text))
        return (
            source_text[start : start + rng.randint(1, 15)]
            if rng.random() < 0.7
            else chr(rng.randrange(0xD800))
        )

    return [
        "".join(sample_fragment() for _ in range(rng.randint(0, 12)))
        for _ in range(count)
    ]


def test_merges_apply_in_rank_order_and_resolve_overlaps_left_to_right():
    merges = MergeRules([(2, 3, 10), (1, 1, 11), (1, 2, 12), (11, 11, 13), (1, 10, 14)])
    words = [[1, 2, 3], [], [1] * 7, [1], [1, 1, 1, 2], [2], [3]]

    merged = merges.apply(
        RaggedArray.of_lengths(np.array(sum(words, [])), [*map(len, words)])
    )

    assert [word.tolist() for word in merged] == [
        [14],
        [],
        [13, 11, 1],
        [1],
        [11, 12],
        [2],
        [3],
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_codec_matches_reference_on_fuzz_texts(name):
    reference = Tokenizer.from_str(read_tokenizer(name))
    codec = BytePairCodec(read_tokenizer(name))
    texts = generate_fuzz_texts(4000)
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    truncated_ids = [ids[1:-1] for ids in expected_ids]

    actual_ids = [
        ids.tolist()
        for start in (0, 2000)
        for ids in codec.encode(pa.array(texts).slice(start, 2000))
    ]

    assert actual_ids == expected_ids
    expected_texts = [
        reference.decode(ids, skip_special_tokens=False)
        for ids in expected_ids + truncated_ids
    ]
    assert (
        codec.decode(pa.array(expected_ids + truncated_ids)).to_pylist()
        == expected_texts
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_handles_edge_case_rows(spark, name):
    reference = Tokenizer.from_str(read_tokenizer(name))
    long_doc_words = generate_words(random.Random(2), 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc_words),
        "".join(long_doc_words),
    ]
    docs = create_text_df(spark, texts).selectExpr(
        "*", "'old' AS ids", "'old' AS decoded", "'kept' AS _0"
    )

    actual = collect_by_doc_id(encode(docs, read_tokenizer(name), with_decoded=True))

    for doc_id, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert actual[doc_id] == {
            "doc_id": doc_id,
            "text": text,
            "_0": "kept",
            "ids": ids,
            "decoded": decoded,
        }


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = create_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([64, None, -7, 10**9, 65],), ([64, 65],)],
    )

    assert_rows_equal(
        decode(encoded_df, read_tokenizer(TOKENIZER_FILES[1])).select("decoded"),
        [("",), ("",), ("ab",), ("ab",)],
    )


def test_handles_empty_and_all_null_input(spark):
    tokenizer = read_tokenizer(TOKENIZER_FILES[0])

    assert decode(encode(create_text_df(spark, []), tokenizer), tokenizer).count() == 0
    assert_rows_equal(
        encode(create_text_df(spark, [None]), tokenizer, with_decoded=True),
        [(0, None, [], "")],
    )


def test_unsupported_tokenizer_raises_before_any_job_runs(spark):
    tokenizer_config = json.loads(read_tokenizer(TOKENIZER_FILES[0])) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }

    with pytest.raises(ValueError, match="byte-level"):
        encode(create_text_df(spark, []), json.dumps(tokenizer_config))


@pytest.mark.parametrize(
    ("changes", "cache_bytes", "wanted"),
    [
        ({}, 1000, ["ab", " ab", ","]),
        ({}, 0, ["ab", " ab", ","] * 2),
        ({"normalizer": {"type": "Strip"}}, 1000, ["ab ab, ab"]),
    ],
)
def test_chunks_are_encoded_once_while_cache_has_capacity(changes, cache_bytes, wanted):
    cache_misses = []

    def encode_as_lengths(chunks: list[str]) -> RaggedArray:
        cache_misses.extend(chunks)
        return RaggedArray.of_lengths(np.array([*map(len, chunks)]), [1] * len(chunks))

    encoder = CachingChunkEncoder(
        json.loads(read_tokenizer(TOKENIZER_FILES[0])) | changes,
        encode_as_lengths,
        cache_bytes,
    )

    assert [encoder(pa.array(["ab ab, ab"])).values.sum() for _ in range(2)] == [9, 9]
    assert cache_misses == wanted


def test_round_trip_digests_match_reference_on_sample_data(spark, sample_shop):
    reference = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER_FILE))
    expected = []
    for row in read_sample_rows(sample_shop, "documents"):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *[sha256(text.encode()).hexdigest() for text in hash_inputs],
            )
        )

    assert_rows_equal(queries.byte_pair_round_trip(spark, sample_shop), expected)
