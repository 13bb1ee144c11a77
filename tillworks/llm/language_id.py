"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or a language, most frequent first.
The out-of-place distance sums the differences between each n-gram's rank in the text and its rank in
the language. An n-gram missing from the language profile incurs a penalty equal to the profile size.

N-grams are one to three lowercase letters, with each run of non-letters collapsed to one space. Each is
packed losslessly into one integer as three code points, with unused positions set to zero.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, shiftright

from tillworks.llm.ragged import RaggedArray, is_run_start, concat_ranges
from tillworks.llm.tasks import Columns, add_columns, map_slices
from tillworks.operators.ranking import get_top_n_per_group

UNDETERMINED = "und"
MAX_PROFILE_ENTRIES = 2_000_000

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21
_CODE_POINT_MASK = (1 << _CODE_POINT_BITS) - 1
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """Parallel arrays of sorted `grams`, the language of each entry, and its 0-based rank (below `size`)."""

    names: list[str]
    size: int
    grams: np.ndarray
    languages: np.ndarray
    ranks: np.ndarray

    def nearest(self, trigrams: np.ndarray) -> tuple[str, float]:
        """Return the nearest language by out-of-place distance, with score 1 - distance / maximum possible distance."""
        ngrams, counts = _count_ngrams(trigrams)
        if not len(ngrams) or not self.names:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        match_starts = np.searchsorted(self.grams, profile)
        match_counts = np.searchsorted(self.grams, profile, "right") - match_starts
        match_idx = concat_ranges(match_starts, match_counts)
        rank_diffs = np.abs(
            self.ranks[match_idx] - np.repeat(np.arange(len(profile)), match_counts)
        )
        max_distance = self.size * len(profile)
        distances = max_distance - np.bincount(
            self.languages[match_idx], self.size - rank_diffs, len(self.names)
        )
        return self.names[distances.argmin()], 1 - distances.min() / max_distance


def fit_language_profiles(labelled: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams per `lang`, counted over the full `text` of every row.

    Rows with no language or no letters are ignored, and duplicate rows are each counted. Frequency ties
    go to the shorter n-gram, then to the lower code points. Profiles are broadcast to every task, so a
    `ValueError` is raised if they would need more than `MAX_PROFILE_ENTRIES` entries.
    """
    training_df = labelled.select(col("lang").cast("string"), "text").dropna()
    partial_counts = map_slices(
        training_df,
        _count_ngrams_by_language,
        "lang string, gram long, seen long",
        _SLICE_BYTES,
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("seen").alias("seen"))
    length_sort_keys = [
        shiftright("gram", shift).bitwiseAND(_CODE_POINT_MASK) != 0
        for shift in (0, _CODE_POINT_BITS)
    ]
    ranked = get_top_n_per_group(
        totals, ["lang"], [desc("seen"), *length_sort_keys, "gram"], size
    )
    entries = ranked.limit(MAX_PROFILE_ENTRIES + 1).toArrow().sort_by("gram")
    if entries.num_rows > MAX_PROFILE_ENTRIES:
        raise ValueError(f"too many languages for profiles of {size} n-grams")
    names = sorted(entries["lang"].unique().to_pylist())
    languages = pc.index_in(entries["lang"], pa.array(names, pa.string())).to_numpy()
    return LanguageProfiles(
        names,
        size,
        entries["gram"].to_numpy(),
        languages,
        entries["rank_no"].to_numpy() - 1,
    )


def predict_language(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1 to each row, based only on its full `text`.

    Null texts and texts without letters get `und` with score 0, as does every text if `profiles` is
    empty. Ties go to the language whose name sorts first. Duplicate rows are preserved, and empty input
    gives empty output. Existing `lang_pred` and `score` columns are replaced; all others are kept.
    """
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(profiles)

    def predict(texts: pa.Array) -> Columns:
        return list(
            zip(*map(broadcast_profiles.value.nearest, _extract_trigrams(texts)))
        )

    return add_columns(
        documents, ["text"], predict, "lang_pred string, score double", _SLICE_BYTES
    )


def _count_ngrams_by_language(part: pa.RecordBatch) -> Columns:
    names = part["lang"].unique()
    counts_by_language = [
        _count_ngrams(
            _extract_trigrams(part["text"].filter(pc.equal(part["lang"], name))).values
        )
        for name in names
    ]
    ngrams, counts = zip(*counts_by_language)
    return [
        names.take(np.repeat(np.arange(len(names)), [*map(len, ngrams)])),
        *map(np.concatenate, (ngrams, counts)),
    ]


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(char.lower()[0]) if char.isalpha() else _SPACE_CODE_POINT
            for char in characters
        ),
        np.int32,
    )


def _extract_trigrams(texts: pa.Array) -> RaggedArray:
    """Return the packed trigram at each position of each normalized text, zero-padded past its end."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    raw = RaggedArray.of_lengths(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32),
        [*map(len, padded)],
    )
    normalized = _build_lowercase_table().take(raw.values)
    keep_mask = (normalized != _SPACE_CODE_POINT) | is_run_start(normalized)
    keep_mask[raw.offsets[:-1]] = True
    code_points = RaggedArray.of_lengths(
        normalized[keep_mask].astype(np.int64),
        np.add.reduceat(keep_mask, raw.offsets[:-1], dtype=np.int32),
    )

    trigrams = code_points.values
    shifted = code_points.values
    for _ in range(2):
        shifted = np.roll(shifted, -1)
        shifted[code_points.offsets[1:] - 1] = 0
        trigrams = trigrams << _CODE_POINT_BITS | shifted
    return RaggedArray(trigrams, code_points.offsets)


def _count_ngrams(trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct within-word n-grams, sorted by length and code points, and their counts.

    One sort covers all lengths, since every shorter n-gram is a prefix of a trigram.
    """
    sorted_trigrams = np.sort(trigrams)
    starts = np.flatnonzero(is_run_start(sorted_trigrams))
    unique_trigrams = sorted_trigrams[starts]
    trigram_counts = np.diff(starts, append=len(sorted_trigrams))
    bigrams, bigram_counts = _count_prefixes(
        unique_trigrams, trigram_counts, _CODE_POINT_BITS
    )
    unigrams, unigram_counts = _count_prefixes(
        bigrams, bigram_counts, 2 * _CODE_POINT_BITS
    )
    within_word = np.concatenate(
        [
            unigrams >> 2 * _CODE_POINT_BITS != _SPACE_CODE_POINT,
            bigrams >> _CODE_POINT_BITS & _CODE_POINT_MASK != 0,
            (unique_trigrams & _CODE_POINT_MASK != 0)
            & (
                unique_trigrams >> _CODE_POINT_BITS & _CODE_POINT_MASK
                != _SPACE_CODE_POINT
            ),
        ]
    )
    counts = np.concatenate([unigram_counts, bigram_counts, trigram_counts])
    return (
        np.concatenate([unigrams, bigrams, unique_trigrams])[within_word],
        counts[within_word],
    )


def _count_prefixes(
    ngrams: np.ndarray, counts: np.ndarray, suffix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    prefixes = ngrams >> suffix_bits << suffix_bits
    starts = np.flatnonzero(is_run_start(prefixes))
    return prefixes[starts], np.add.reduceat(counts, starts)
