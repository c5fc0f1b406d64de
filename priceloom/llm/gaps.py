"""Delta and varint encoding of ascending integer sequences, reducing shuffle size to a byte or two per value."""

import numpy as np
import pyarrow as pa

from priceloom.llm.batches import to_binary_array, flatten_binary_array

# Smallest values that need 2, 3, ... varint bytes. Each byte has seven payload bits and a high continuation bit.
_VARINT_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run ``values[offsets[i]:offsets[i + 1]]`` as one binary value. Runs must be non-empty."""
    values = values.astype(np.int64).view(np.uint64)
    deltas = np.diff(values, prepend=np.uint64(0))
    deltas[offsets[:-1]] = values[offsets[:-1]]
    byte_counts = 1 + np.searchsorted(_VARINT_THRESHOLDS, deltas, side="right")
    varint_offsets = np.append(0, np.cumsum(byte_counts))
    data = (np.repeat(deltas, byte_counts) >> _varint_shifts(varint_offsets)).astype(
        np.uint8
    ) | 0x80
    data[varint_offsets[1:] - 1] &= 0x7F
    return to_binary_array(data, varint_offsets[offsets])


def unpack_runs(encoded: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed runs, returning the concatenated values and the length of each run."""
    data, byte_offsets = flatten_binary_array(encoded)
    varint_offsets = np.append(0, np.flatnonzero(data < 0x80) + 1)
    prefix_sums = np.append(
        np.uint64(0),
        np.cumsum((data & 0x7F).astype(np.uint64) << _varint_shifts(varint_offsets)),
    )
    lengths = np.diff(np.searchsorted(varint_offsets, byte_offsets))
    return (
        prefix_sums[varint_offsets[1:]]
        - np.repeat(prefix_sums[byte_offsets[:-1]], lengths)
    ).view(np.int64), lengths


def _varint_shifts(offsets: np.ndarray) -> np.ndarray:
    """Return the bit shift of each byte's payload within its decoded value."""
    return (
        7 * (np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets)))
    ).astype(np.uint64)
