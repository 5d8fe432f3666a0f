"""NumPy helpers for ragged arrays, stored as a flat array of values plus row start offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPLITMIX64_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def count_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    run_starts = np.flatnonzero(run_start_mask(values))
    return (
        values[run_starts],
        np.concatenate([run_starts[1:], [len(values)]]) - run_starts,
    )


def iter_row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_values`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _SPLITMIX64_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 64-bit integer starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def from_binary(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def to_lists(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 strings into code points and row offsets."""
    data, offsets = from_binary(texts)
    continuation_indices = np.flatnonzero(data & 0xC0 == 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, offsets - np.searchsorted(continuation_indices, offsets)
