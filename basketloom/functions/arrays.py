"""Conversions between Arrow columns and NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    num_rows, width = matrix.shape
    return to_lists(matrix.ravel(), np.full(num_rows, width))


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a list column from consecutive segments of ``values`` with the given ``lengths``."""
    return pa.ListArray.from_arrays(_run_offsets(lengths).astype(np.int32), values)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Encode matrix rows as binary float32 values, which Spark copies much faster than arrays."""
    floats = np.ascontiguousarray(matrix, dtype=np.float32)
    row_type = pa.binary(floats.shape[1] * floats.itemsize)
    rows = pa.Array.from_buffers(row_type, len(floats), [None, pa.py_buffer(floats)])
    return rows.cast(pa.binary())


def unpack_rows(packed: ArrowColumn, width: int) -> np.ndarray:
    """Decode the output of ``pack_rows`` into a matrix with ``width`` columns."""
    rows = packed.cast(pa.binary(4 * width))
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    floats = np.frombuffer(
        rows.buffers()[1], np.float32, (rows.offset + len(rows)) * width
    )
    return floats.reshape(-1, width)[rows.offset :]


def split_lists(values: np.ndarray, lists: ArrowColumn) -> list[np.ndarray]:
    """Split ``values``, aligned with the flattened ``lists``, into one view per list."""
    return _split_runs(values, np.asarray(pc.list_value_length(lists)))


def split_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> list[np.ndarray]:
    """Split ``values`` by group ID (0 to ``num_groups`` - 1), preserving order within groups."""
    order = np.argsort(group_ids, kind="stable")
    return _split_runs(values[order], np.bincount(group_ids, minlength=num_groups))


def find_indices(values: ArrowColumn, value_set: ArrowColumn) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is null or missing."""
    indices = pc.index_in(values, value_set, skip_nulls=True)
    return np.asarray(indices.fill_null(-1)).astype(np.intp)


def _split_runs(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    offsets = _run_offsets(lengths).tolist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def _run_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])
