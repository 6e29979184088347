"""Conversions between Spark array columns in Arrow format and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 1 << 17


def iter_chunk_slices(length: int, item_bytes: int = 8) -> Iterator[slice]:
    """Iterate over consecutive array slices small enough for each chunk's working set to fit in the CPU cache."""
    chunk_size = _CHUNK_BYTES // item_bytes
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def take_wrapped(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Take the values at ``indices`` with wraparound, which is much faster than bounds checking."""
    return values.take(indices, axis, mode="wrap")


def lookup_values(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Look up ``keys`` in ``table``, upcasting the narrow integer keys only one chunk at a time."""
    result = np.empty(len(keys), table.dtype)
    for chunk in iter_chunk_slices(len(keys)):
        table.take(keys[chunk], out=result[chunk], mode="wrap")
    return result


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them, which also sorts fastest."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct integer with the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, summing in column order so that ties are exact."""
    distances = np.zeros((len(left), len(right)))
    diff = np.empty_like(distances)
    for left_col, right_col in zip(left.T, np.ascontiguousarray(right.T)):
        np.subtract(left_col[:, None], right_col, out=diff)
        distances += np.square(diff, out=diff)
    return distances
