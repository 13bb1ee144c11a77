"""Chunked text encoding with caching, so that a worker tokenizes each distinct word only once."""

from __future__ import annotations

import os
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillworks.llm.ragged import RaggedArray

# Pre-tokenizers for which no token crosses a word boundary or depends on the preceding text.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CHUNKABLE_PRE_TOKENIZERS = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)
_CHUNKABLE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_CHUNKS_PER_BATCH = 128
# Above this many characters, computing token offsets costs more than encoding the chunk in a separate call.
_MAX_BATCHED_CHUNK_LENGTH = 64


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON text from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def get_tokenizer_steps(config: dict, stage: str) -> list[dict]:
    """Return a tokenizer's `normalizer` or `pre_tokenizer` steps, omitting settings that only affect offsets."""
    stage_config = config.get(stage) or {}
    steps = (
        stage_config.get("normalizers")
        or stage_config.get("pretokenizers")
        or [stage_config]
    )
    return [
        {key: value for key, value in step.items() if key != "trim_offsets"}
        for step in steps
        if step
    ]


class CachingChunkEncoder:
    """Encode full texts to the same ids as `encode_fn`, calling it only for uncached chunks.

    Texts are split after a word, before the following whitespace or punctuation. If that is not known to be
    safe for the tokenizer's `config`, each text is one chunk. The cache is cleared when it exceeds `cache_bytes`.
    """

    def __init__(
        self,
        config: dict,
        encode_fn: Callable[[list[str]], RaggedArray],
        cache_bytes: int,
    ):
        self._encode = encode_fn
        self._cache_bytes = cache_bytes
        self._cuts = _build_boundary_table(config)
        self._forget()

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Null texts produce no ids."""
        chunks, chunk_offsets = self._cut(texts.cast(pa.string()).fill_null(""))
        dict_encoded = chunks.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        ids = (
            self._ids.take(cache_indices)
            .take(dict_encoded.indices.to_numpy())
            .joined(chunk_offsets)
        )
        if (
            self._known.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > self._cache_bytes
        ):
            self._forget()
        return ids

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids = RaggedArray.of_lengths(np.empty(0, np.int32), [])

    def _cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts into zero-copy chunks and return them with the index of each text's first chunk."""
        _, offsets, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        # Classify each character by its UTF-8 lead byte, looking back up to two bytes from its last byte.
        lead_bytes = data.copy()
        for _ in range(2):
            continuation_positions = np.flatnonzero(lead_bytes & 0xC0 == 0x80)
            lead_bytes[continuation_positions] = lead_bytes[continuation_positions - 1]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.ravel()[
            lead_bytes[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets - offsets[0]] = True
        starts = (np.flatnonzero(is_boundary) + offsets[0]).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), data_buffer
        )
        return chunks, np.searchsorted(starts, offsets)

    def _places(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any misses."""
        matches = pc.index_in(self._known, chunks).fill_null(len(chunks)).to_numpy()
        cache_indices = np.full(len(chunks) + 1, -1)
        cache_indices[matches] = np.arange(len(matches))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))

        new_chunks = chunks.take(cache_misses)
        encoded = self._encode(new_chunks.to_numpy(zero_copy_only=False).tolist())
        self._known = pa.concat_arrays([self._known, new_chunks])
        offsets = np.append(
            self._ids.offsets, self._ids.offsets[-1] + encoded.offsets[1:]
        )
        self._ids = RaggedArray(
            np.append(self._ids.values, encoded.values.astype(np.int32)), offsets
        )
        return cache_indices[:-1]


class BatchedChunkEncoder:
    """Encode chunks in concatenated batches, producing the same ids as calling `hf_tokenizer` on each one.

    The library's per-text overhead exceeds the cost of encoding a word. Chunks are concatenated only at boundaries
    that are safe for the tokenizer's `config`, so no token spans two chunks and its offset identifies its chunk.
    """

    def __init__(self, config: dict, hf_tokenizer: Tokenizer):
        self._library = hf_tokenizer
        self._cuts = _build_boundary_table(config)

    def __call__(self, chunks: list[str]) -> RaggedArray:
        ids, offsets = [], [0]
        for batch in self._runs(chunks):
            if len(batch) == 1:
                (encoded,) = self._library.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            else:
                encoded = self._library.encode("".join(batch), add_special_tokens=False)
                spans, base_offset = encoded.offsets, len(ids)
                offsets += [
                    base_offset + bisect_left(spans, (boundary,))
                    for boundary in accumulate(map(len, batch[:-1]))
                ]
            ids += encoded.ids
            offsets.append(len(ids))
        return RaggedArray(np.array(ids, np.int32), np.array(offsets))

    def _runs(self, chunks: list[str]) -> Iterator[list[str]]:
        texts = pa.array(chunks, pa.string())
        lengths = pc.utf8_length(texts).to_numpy()
        is_batchable = (lengths > 0) & (lengths <= _MAX_BATCHED_CHUNK_LENGTH)
        first_chars = pc.utf8_slice_codeunits(texts, 0, 1)
        last_chars = pc.utf8_slice_codeunits(texts, -1)
        continues_batch = np.zeros(len(chunks) + 1, bool)
        continues_batch[1:-1] = (
            is_batchable[:-1]
            & is_batchable[1:]
            & self._cuts[_first_bytes(last_chars)[:-1], _first_bytes(first_chars)[1:]]
        )
        continues_batch[::_CHUNKS_PER_BATCH] = False
        return (
            chunks[start:end]
            for start, end in pairwise(np.flatnonzero(~continues_batch).tolist())
        )


def _first_bytes(texts: pa.StringArray) -> np.ndarray:
    """Return the first UTF-8 byte of each text, treating empty strings as a space."""
    lead_bytes = pc.binary_slice(pc.utf8_rpad(texts, 1).cast(pa.binary()), 0, 1)
    return np.frombuffer(lead_bytes.buffers()[2], np.uint8, len(texts))


def _build_boundary_table(config: dict) -> np.ndarray:
    """Build a lookup table of safe split points, indexed by the UTF-8 lead bytes of two adjacent characters."""
    can_split = np.zeros((256, 256), bool)
    added_tokens = config["added_tokens"]
    if (
        get_tokenizer_steps(config, "pre_tokenizer") in _CHUNKABLE_PRE_TOKENIZERS
        and all(
            step in _CHUNKABLE_NORMALIZERS
            for step in get_tokenizer_steps(config, "normalizer")
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
    ):
        # Non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
        non_whitespace_bytes = [
            *range(0x21, 0x7F),
            *range(0xC3, 0xE1),
            *range(0xE4, 0xF0),
        ]
        can_split[np.ix_(non_whitespace_bytes, [*string.whitespace.encode()])] = True
        can_split[
            np.ix_([*string.ascii_letters.encode()], [*string.punctuation.encode()])
        ] = True
        for token in added_tokens:
            lead_bytes = [character.encode()[0] for character in token["content"]]
            can_split[lead_bytes[:-1], lead_bytes[1:]] = False
    return can_split
