"""Tests that token files round-trip the exact token IDs produced by the tokenizers library."""

from __future__ import annotations

import json
import random
import zlib
from collections import Counter
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    read_sample_rows,
    create_text_df,
)
from tests.support import assert_rows_equal, create_df
from tillworks.llm import queries, token_files, varbyte
from tillworks.llm.chunks import BatchedChunkEncoder, read_tokenizer
from tillworks.llm.token_files import read_token_files, write_token_files


def build_expected_token_rows(rows: list[tuple], name: str, end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    sorted_rows = sorted((doc_id, text or "") for doc_id, text in rows)
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for _, text in sorted_rows
    ]
    return list(
        zip(
            [doc_id for doc_id, _ in sorted_rows],
            accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )


def test_varbyte_control_and_data_byte_layout():
    packed = varbyte.pack(np.array([1, 0x0302, 0x060504, 0x0A090807, 0xFF]))

    assert packed == bytes([0b11100100, 0, *range(1, 11), 0xFF, 0, 0, 0])


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 5, 1001])
def test_varbyte_round_trips_values_of_every_width(count):
    rng = np.random.default_rng(count)
    values = rng.integers(2**32, size=count) >> rng.integers(33, size=count)

    assert varbyte.unpack(varbyte.pack(values), count).tolist() == values.tolist()


def test_varbyte_rejects_truncated_input():
    with pytest.raises(ValueError, match="control bytes"):
        varbyte.unpack(varbyte.pack(np.arange(300))[:-1], 300)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_order_across_blocks(spark, tmp_path, name):
    rng = random.Random(1)
    output_dir = tmp_path / "a corpus"
    texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(generate_words(rng, count)) for count in (*range(150), 50_000)],
    ]
    rows = [
        *zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts),
        (5, "b"),
        (5, "a"),
        (5, "a"),
    ]
    documents_df = create_df(
        spark, "doc_id long, text string", [*rows, (None, "no id")]
    ).selectExpr("*", "1 AS start")
    expected = build_expected_token_rows(rows, name, end_id=70_000)

    write_token_files(
        documents_df,
        str(output_dir),
        read_tokenizer(name),
        end_id=70_000,
        block_bytes=2000,
    )

    assert_rows_equal(read_token_files(spark, str(output_dir)), expected)
    token_counts = Counter(token for _, _, ids in expected for token in ids)
    assert np.fromfile(output_dir / "ranks.bin", "<u4").tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert (
        sum(file.stat().st_size for file in output_dir.glob("*.tokens"))
        < 1.4 * token_counts.total()
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_unseen_words_are_batched_into_few_tokenizer_inputs(monkeypatch, name):
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    text = " ".join(generate_words(random.Random(2), 5000))
    tokenizer_spy = Mock(wraps=tokenizer)
    monkeypatch.setattr(
        token_files, "Tokenizer", Mock(from_str=lambda _: tokenizer_spy)
    )

    ids = token_files._build_library_encoder.__wrapped__(read_tokenizer(name))(
        pa.array([text])
    )

    assert ids[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    num_inputs = tokenizer_spy.encode.call_count + sum(
        len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
    )
    assert 0 < num_inputs < len(set(text.split())) / 20


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"normalizer": {"type": "NFC"}},
        {"normalizer": {"type": "Prepend", "prepend": "_"}},
        {
            "post_processor": {
                "type": "ByteLevel",
                "add_prefix_space": True,
                "trim_offsets": True,
            }
        },
    ],
)
def test_chunk_encoding_is_independent_of_adjacent_chunks(name, changes):
    tokenizer_config = json.loads(read_tokenizer(name)) | changes
    rng = random.Random(3)
    tokenizer = Tokenizer.from_str(json.dumps(tokenizer_config))
    source_text = " ".join(filter(None, EDGE_CASE_TEXTS))
    # Build synthetic, garbled chunks from random substrings of the edge-case texts.
    starts = rng.choices(range(len(source_text)), k=10_000)
    chunks = [
        rng.choice(["", " ", "\n"])
        + source_text[start : start + rng.choice([*range(16), 100])]
        for start in starts
    ]
    encoder = BatchedChunkEncoder(tokenizer_config, tokenizer)

    actual = [ids.tolist() for ids in encoder(chunks)]

    assert actual == [
        tokenizer.encode(chunk, add_special_tokens=False).ids for chunk in chunks
    ]
    assert len(encoder([])) == 0


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    output_dir = tmp_path / "corpus"
    tokenizer_json = read_tokenizer(queries.TOKENIZER_FILE)
    write_token_files(
        create_text_df(spark, ["some words"]), str(output_dir), tokenizer_json, end_id=1
    )
    (file,) = output_dir.glob("*.tokens")

    # Simulate an orphan file, then a corrupt one.
    (output_dir / "000000-000000-0.tokens").write_bytes(b"left by a lost executor")
    assert read_token_files(spark, str(output_dir)).count() == 1
    file.write_bytes(file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(output_dir)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(
            create_text_df(spark, []), str(output_dir), tokenizer_json, end_id=1
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        create_text_df(spark, []),
        f"{tmp_path}/corpus",
        read_tokenizer(queries.TOKENIZER_FILE),
        end_id=1,
    )

    assert read_token_files(spark, f"{tmp_path}/corpus").count() == 0


def test_sample_data_checksums_match_reference(spark, sample_shop):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_shop, "documents")
    ]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in build_expected_token_rows(
            rows, queries.TOKENIZER_FILE, end_id=1
        )
    ]

    assert_rows_equal(queries.token_file_round_trip(spark, sample_shop), expected)
