"""Stream VByte codec: unsigned 32-bit integers in 1-4 bytes each, with lengths stored separately.

A control byte holds the lengths of four values, two bits each, least significant first (Lemire, Kurz
and Rupp, "Stream VByte", 2018). Decoding is branchless: a lookup table maps each control byte to a
mask of the stored bytes among the sixteen that make up its four values.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = (0, 2, 4, 6)
_EXTRA_BYTES = np.arange(256)[:, None] >> _SHIFTS & 3
_IS_STORED = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode values as control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = np.zeros(4 * control_size(len(values)), np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        extra_bytes[: len(values)] += values >= limit
    control = sum(
        extra_bytes[offset::4] << shift for offset, shift in enumerate(_SHIFTS)
    )
    data = np.compress(_stored_byte_mask(control, len(values)), values.view(np.uint8))
    return control.tobytes(), data.tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode `count` values from the control and data bytes produced by `encode`."""
    values = np.zeros(count, "<u4")
    byte_indices = np.flatnonzero(
        _stored_byte_mask(np.frombuffer(control, np.uint8), count)
    )
    values.view(np.uint8)[byte_indices] = np.frombuffer(data, np.uint8)
    return values


def _stored_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _IS_STORED.take(control, axis=0).ravel()[: 4 * count]
