"""NumPy helpers for flattened ragged arrays. Segment ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

import numpy as np
import pyarrow as pa


def bounds_from_lengths(lengths) -> np.ndarray:
    """Convert segment lengths to segment bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive elements that are equal in all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, end)`` for each start and end into one array."""
    bounds = bounds_from_lengths(ends - starts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment in double precision. Empty segments sum to 0."""
    totals = np.zeros(len(bounds) - 1)
    is_nonempty = np.diff(bounds) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=np.float64
    )
    return totals


def previous(values: np.ndarray, bounds: np.ndarray, fill_value: int = 0) -> np.ndarray:
    """Lag the values by one within each segment, using ``fill_value`` for the first position."""
    shifted = np.roll(values, 1)
    shifted[bounds[bounds < len(values)]] = fill_value
    return shifted


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened bytes and bounds of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array with each segment's raw bytes as one value."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
