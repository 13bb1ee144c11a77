"""Word tokenization and shingle hashing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillworks.llm.ragged import RaggedArray, concat_ranges

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the vocabulary and each text's words as indices into it. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return encoded.dictionary, RaggedArray.of_lengths(
        encoded.indices.to_numpy(), word_lists.value_lengths().fill_null(0).to_numpy()
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Compute a 64-bit hash of every `shingle_size` consecutive words, after lowercasing ASCII letters.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    vocabulary, words = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad after each text so that shingles do not cross text boundaries.
    starts = words.offsets[:-1] + np.arange(len(words)) * shingle_size
    padded = np.zeros(len(words.values) + (len(words) + 1) * shingle_size, np.uint64)
    padded[concat_ranges(starts, words.lengths)] = word_hashes[words.values]
    shingle_hashes = sum(
        padded[i : i - shingle_size] * multiplier
        for i, multiplier in enumerate(
            generate_odd_multipliers(shingle_size, "shingle")
        )
    )
    shingle_counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    return RaggedArray.of_lengths(
        shingle_hashes[concat_ranges(starts, shingle_counts)], shingle_counts
    )


def generate_odd_multipliers(count: int, salt: str) -> np.ndarray:
    """Generate deterministic pseudo-random odd numbers. Multiplying by any of them permutes the 64-bit integers."""
    return np.array(
        [xxhash.xxh3_64_intdigest(salt.encode(), seed) | 1 for seed in range(count)],
        np.uint64,
    )
