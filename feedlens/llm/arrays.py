"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets.

Segment i of a ragged array is `values[offsets[i]:offsets[i+1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with SplitMix64, without collisions."""
    bits = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    bits ^= bits >> 30
    bits *= _MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= _MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits


def slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to slot indices in a table of `2**bits` entries."""
    return (hashes >> (64 - bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment (0 if empty). Booleans are counted, and hashes wrap on overflow."""
    if values.dtype.kind != "f":
        return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])
    # Avoid a cumulative sum for floats: rounding error would carry over from earlier segments.
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return totals


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into slices that cost at most `budget`. A row over budget gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def masked_indices(null_mask: np.ndarray) -> pa.Array:
    """Return row indices that are null where `null_mask` is set, so `take` nulls out those rows."""
    return pa.array(np.arange(len(null_mask)), mask=null_mask)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array containing the raw bytes of each segment."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data[offsets[0] : offsets[-1]] if data else b"", dtype)
    return values, (offsets - offsets[0]) // values.itemsize
