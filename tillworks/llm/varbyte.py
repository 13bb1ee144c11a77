"""Integers in one to four bytes each, with their lengths in separate control bytes (Lemire, Kurz and Rupp, 2018).

A control byte holds four lengths, less one, in two bits each and the first lowest. Data bytes are
little-endian. A last group of fewer than four values is filled up with zeros.
"""

from __future__ import annotations

import numpy as np

_LENGTH_TABLE = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
# For each control byte, a mask of which of the 16 bytes in a group of four 32-bit values are stored.
_BYTE_MASK_TABLE = (np.arange(4) < _LENGTH_TABLE[:, :, None]).reshape(256, 16)


def pack(values: np.ndarray) -> bytes:
    """All control bytes of unsigned 32-bit values, followed by all their data bytes."""
    groups = np.pad(values.astype("<u4"), (0, -len(values) % 4)).reshape(-1, 4)
    codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return (
        control.tobytes()
        + groups.view(np.uint8)
        .compress(_BYTE_MASK_TABLE.take(control, axis=0).ravel())
        .tobytes()
    )


def unpack(packed: bytes | memoryview, count: int) -> np.ndarray:
    """The `count` values of `pack`. A table lookup of the control bytes says where each data byte goes."""
    control, data = np.split(np.frombuffer(packed, np.uint8), [-(-count // 4)])
    byte_positions = np.flatnonzero(_BYTE_MASK_TABLE.take(control, axis=0))
    if len(byte_positions) != len(data) or 4 * len(control) < count:
        raise ValueError("the control bytes do not fit the data bytes")
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[byte_positions] = data
    return decoded.view("<u4")[:count]
