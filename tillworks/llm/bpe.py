"""Byte-pair encoding (BPE) and decoding, using an inverted index of pair occurrences.

The uncached words in each batch are stored as a single linked list of symbols. The index maps the rank of
each mergeable pair to all its positions. Merges run in ascending rank order, each at all its positions
at once, and only the pairs adjacent to a merge are looked up and added to the index.

Normalization and pre-tokenization are delegated to the tokenizers library, configured from the tokenizer
file, so that Unicode handling matches exactly. Merging and decoding are implemented here.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillworks.llm.chunks import CachingChunkEncoder, get_tokenizer_steps
from tillworks.llm.ragged import RaggedArray, is_run_start
from tillworks.llm.tasks import Columns, add_columns

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 256)
)
_NONE = -1
_CACHE_BYTES = 24 << 20


def encode(
    documents: DataFrame, tokenizer: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each full `text` into an `ids` column, optionally adding the round-tripped text as `decoded`.

    Special tokens are not inserted, but any present in the text map to their ids. Null and empty texts produce
    no ids. Duplicate rows are preserved, and empty input gives empty output. Existing output columns are replaced.

    Args:
        tokenizer: JSON definition of a byte-level BPE tokenizer. Truncation and padding settings are ignored.
    """
    tokenizer_broadcast = _broadcast_tokenizer(documents, tokenizer)

    def encode_batch(texts: pa.Array) -> Columns:
        codec = _get_codec(tokenizer_broadcast.value)
        ids = codec.encode(texts).to_arrow()
        return [ids, codec.decode(ids)] if with_decoded else [ids]

    added_schema = (
        "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    )
    return add_columns(documents, ["text"], encode_batch, added_schema)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode `ids` into a `decoded` column, keeping special tokens. Null lists and null or unknown ids produce no text."""
    tokenizer_broadcast = _broadcast_tokenizer(encoded, tokenizer)
    return add_columns(
        encoded,
        ["ids"],
        lambda ids: [_get_codec(tokenizer_broadcast.value).decode(ids)],
        "decoded string",
    )


class MergeRules:
    """Ranked BPE merges (left id, right id, merged id). Each merged token must be produced once, before it is used."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        has_forward_reference = any(
            rank_by_token.get(token_id, -1) >= rank
            for rank, rule in enumerate(rules)
            for token_id in rule[:2]
        )
        if has_forward_reference or len(rank_by_token) < len(rules):
            raise ValueError(
                "each token must come from one merge, which ranks before those that use it"
            )
        self._rules = rules
        pairs = np.array(
            [*[left << 32 | right for left, right, _ in rules], np.iinfo(np.int64).max]
        )
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Merge the symbols of each word until no rule applies."""
        num_symbols = len(words.values)
        symbols = np.append(words.values, _NONE).astype(np.int64)
        next_pos = np.arange(1, num_symbols + 2)
        prev_pos = np.arange(-1, num_symbols)
        next_pos[words.offsets - 1] = prev_pos[words.offsets] = num_symbols
        positions_by_rank: dict[int, list[np.ndarray]] = {}
        rank_heap: list[int] = []

        def index_pairs(positions: np.ndarray) -> None:
            pairs = symbols[positions] << 32 | symbols[next_pos[positions]]
            pair_indices = self._pairs.searchsorted(pairs)
            is_mergeable = self._pairs[pair_indices] == pairs
            ranks = self._ranks[pair_indices[is_mergeable]]
            order = ranks.argsort()
            ranks = ranks[order]
            positions = positions[is_mergeable][order]
            starts = np.flatnonzero(is_run_start(ranks))
            for rank, (start, end) in zip(
                ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
            ):
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank.setdefault(rank, []).append(positions[start:end])

        index_pairs(np.arange(num_symbols))
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right, merged = self._rules[rank]
            positions = np.concatenate(positions_by_rank.pop(rank))
            positions = positions[
                (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = _drop_overlapping_pairs(np.sort(positions), next_pos)
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions] = merged, _NONE
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            neighbours = prev_pos[positions]
            index_pairs(
                np.concatenate(
                    [
                        positions,
                        neighbours[
                            (symbols[neighbours] != merged)
                            & (neighbours != num_symbols)
                        ],
                    ]
                )
            )

        remaining_positions = np.flatnonzero(symbols != _NONE)
        return RaggedArray(
            symbols[remaining_positions],
            np.searchsorted(remaining_positions, words.offsets),
        )


class BytePairCodec:
    """BPE encoder and decoder for Arrow columns, built from a tokenizer's JSON definition."""

    def __init__(self, tokenizer: str):
        config = json.loads(tokenizer)
        _validate_tokenizer(config)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeRules(
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in pairs
            ]
        )

        # Represent each special token as a single symbol, using a placeholder code point above those used for bytes.
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._marks = {
            content: chr(code_point)
            for code_point, content in enumerate(
                special_tokens, max(_CODE_POINT_TO_BYTE) + 1
            )
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        self._inner, self._final = np.zeros(
            (2, max(_CODE_POINT_TO_BYTE) + 1 + len(special_tokens)), np.int64
        )
        for code_point in _CODE_POINT_TO_BYTE:
            self._inner[code_point], self._final[code_point] = (
                vocabulary[chr(code_point)],
                vocabulary[chr(code_point) + suffix],
            )
        for content, placeholder in self._marks.items():
            self._final[ord(placeholder)] = special_tokens[content]

        hf_tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalize = (
            hf_tokenizer.normalizer.normalize_str if hf_tokenizer.normalizer else str
        )
        self._split = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        self._chunks = CachingChunkEncoder(config, self._encode_chunks, _CACHE_BYTES)

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | special_tokens).items()
        }
        tokens = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        self._restores_bytes = config.get("decoder") is not None
        self._tokens = pa.array(
            [token and _token_to_bytes(token) for token in tokens]
            if self._restores_bytes
            else tokens
        )
        self._is_token = np.array([token is not None for token in [*tokens, None]])

    def encode(self, texts: pa.Array) -> RaggedArray:
        return self._chunks(texts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode ids to text, restoring the original bytes with a byte-level decoder or else joining tokens with spaces."""
        ids = RaggedArray.of_lengths(
            id_lists.flatten().fill_null(_NONE).to_numpy(),
            id_lists.value_lengths().fill_null(0),
        )
        valid_positions = np.flatnonzero(
            self._is_token[ids.values.clip(_NONE, len(self._tokens))]
        )
        offsets = pa.array(np.searchsorted(valid_positions, ids.offsets), pa.int32())
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(ids.values[valid_positions])
        )
        if not self._restores_bytes:
            return pc.binary_join(tokens, " ")
        byte_strings = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def _encode_chunks(self, chunks: list[str]) -> RaggedArray:
        words: list[str] = []
        word_offsets = [0]
        for chunk in chunks:
            for i, part in enumerate(self._special.split(chunk)):
                words += (
                    [self._marks[part]]
                    if i % 2
                    else [word for word, _ in self._split(self._normalize(part))]
                )
            word_offsets.append(len(words))
        code_points = RaggedArray.of_lengths(
            np.frombuffer("".join(words).encode("utf-32-le"), np.uint32),
            [*map(len, words)],
        )
        symbols = self._inner[code_points.values]
        last_positions = code_points.offsets[1:] - 1
        symbols[last_positions] = self._final[code_points.values[last_positions]]
        return self._merges.apply(RaggedArray(symbols, code_points.offsets)).joined(
            np.array(word_offsets)
        )


@lru_cache(maxsize=1)
def _get_codec(tokenizer: str) -> BytePairCodec:
    return BytePairCodec(tokenizer)


def _broadcast_tokenizer(df: DataFrame, tokenizer: str) -> Broadcast:
    _validate_tokenizer(json.loads(tokenizer))
    return df.sparkSession.sparkContext.broadcast(tokenizer)


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("only plain BPE models are supported")
    if [step["type"] for step in get_tokenizer_steps(config, "pre_tokenizer")][-1:] != [
        "ByteLevel"
    ]:
        raise ValueError("only byte-level vocabularies are supported")
    if (config.get("decoder") or {}).get("type") not in (None, "ByteLevel"):
        raise ValueError("only a byte-level decoder, or none, is supported")
    if any(token[flag] for token in config["added_tokens"] for flag in flags):
        raise ValueError("added tokens must match exactly as they are written")


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (e.g. `aaaa`), starting from the left."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(
            np.append(False, next_pos[positions[:-1]] == positions[1:]), 0, indices
        )
    )
    return positions[(indices - run_starts) % 2 == 0]


def _token_to_bytes(token: str) -> bytes:
    code_points = [*map(ord, token)]
    return (
        bytes(map(_CODE_POINT_TO_BYTE.get, code_points))
        if all(code_point in _CODE_POINT_TO_BYTE for code_point in code_points)
        else token.encode()
    )
