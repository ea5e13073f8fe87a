"""NumPy utilities for hashing and ragged arrays.

A ragged array is a flat array plus its offsets, or *bounds*: segment ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to 64-bit integers, so each output bit depends on every input bit."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute one 64-bit hash per row from equal-length 64-bit columns."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix(column.view(np.uint64) + hashes)
    return hashes


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their stable sort indices.

    A plain sort is several times faster than an argsort, so each index is packed into its hash's low bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes[fixup_order], order[fixup_order]
    return sorted_hashes, order


def group_by(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group small non-negative labels, returning stable sort indices, distinct labels and group bounds."""
    downcast = labels.astype(np.min_scalar_type(labels.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    sorted_labels = downcast[order]
    bounds = run_bounds(sorted_labels)
    return order, sorted_labels[bounds[:-1]].astype(np.int64), bounds


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from its predecessor."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to bounds."""
    bounds = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty: float = 0
) -> np.ndarray:
    """Reduce each segment with ``operation``, returning ``empty`` for empty segments."""
    non_empty = bounds[1:] > bounds[:-1]
    results = np.full(len(non_empty), empty, dtype=values.dtype)
    results[non_empty] = operation.reduceat(values, bounds[:-1][non_empty])
    return results


def lower_bounds(
    get_values, low: np.ndarray, high: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Find the first index in each ``[low, high)`` whose value is >= its target, using vectorised binary search.

    ``get_values`` maps indices to values, which must be ascending within each range. Ranges must be non-empty.
    """
    low, sizes = low.copy(), high - low
    for _ in range((int(sizes.max(initial=1)) - 1).bit_length()):
        steps = sizes >> 1
        sizes -= steps
        steps *= get_values(low + steps) < targets
        low += steps
    return low + (get_values(low) < targets)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert ragged bytes to an Arrow binary array."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_ragged_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to ragged bytes. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
