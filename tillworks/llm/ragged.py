"""Ragged arrays: variable-length lists stored as a flat array of values and each list's start offset."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length lists, where list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, np.append(0, np.cumsum(lengths, dtype=np.int64)))

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> RaggedArray:
        """Build from an Arrow list array, treating null lists as empty."""
        lengths = list_array.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(
            list_array.flatten().to_numpy(zero_copy_only=False), lengths
        )

    @classmethod
    def from_binary(cls, binary_array: pa.Array, dtype: np.dtype) -> RaggedArray:
        """Decode each binary value as a list of packed `dtype` items. Values must not be null."""
        values = binary_array.to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(len, values), np.int64, len(values)) // dtype.itemsize
        return cls.of_lengths(np.frombuffer(b"".join(values), dtype), lengths)

    def to_binary(self) -> pa.Array:
        byte_offsets = self.offsets * np.int64(self.values.itemsize)
        data = self.values.tobytes()
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the lists at the given indices, in that order."""
        lengths = self.lengths[indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def joined(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate adjacent lists into groups, with `group_offsets` giving the group boundaries as list indices."""
        return RaggedArray(self.values, self.offsets[group_offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start
