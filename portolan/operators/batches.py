"""Helpers for the Arrow batches that tasks receive and return."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_values(list_array: pa.Array) -> np.ndarray:
    """Recursively flatten an array column in row order, converting null elements to NaN."""
    return list_array.flatten(recursive=True).to_numpy(zero_copy_only=False)


def element_row_indices(list_array: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in an array column."""
    return np.repeat(
        np.arange(len(list_array)), pc.list_value_length(list_array).to_numpy()
    )


def to_dense_block(
    labels: pa.Array, values: pa.Array, axis: np.ndarray, fill_value: float = 0.0
) -> np.ndarray:
    """Convert sparse rows to a matrix with a column per sorted ``axis`` label, ignoring other labels."""
    col_idx = axis_positions(labels.flatten(), axis)
    block = np.full((len(labels), len(axis) + 1), fill_value, dtype=float)
    block[element_row_indices(labels), col_idx] = flatten_values(values)
    return block[:, :-1]


def axis_positions(labels: pa.Array, axis: np.ndarray) -> np.ndarray:
    """Return each label's index in ``axis``, or ``len(axis)`` if it is not found."""
    indices = pc.index_in(labels, value_set=pa.array(axis, labels.type))
    return indices.fill_null(len(axis)).to_numpy()


def split_batch_by_group(
    batch: pa.RecordBatch, group_cols: Sequence[str]
) -> Iterator[tuple[dict[str, pa.Scalar], pa.RecordBatch]]:
    """Split a batch by ``group_cols``, yielding each group's key values and rows."""
    grouped = (
        batch.select(list(group_cols))
        .to_pandas()
        .groupby(list(group_cols), dropna=False)
    )
    for row_idx in grouped.indices.values():
        group_batch = batch.take(row_idx)
        yield {name: group_batch[name][0] for name in group_cols}, group_batch


def chunk_by_rows(
    items: Iterable, size_fn: Callable[..., int], min_rows: int
) -> Iterator[list]:
    """Group items into chunks, yielding each once it reaches ``min_rows``; the last may be smaller."""
    chunk, num_rows = [], 0
    for item in items:
        chunk.append(item)
        if (num_rows := num_rows + size_fn(item)) >= min_rows:
            yield chunk
            chunk, num_rows = [], 0
    if num_rows:
        yield chunk


def build_keyed_batch(key: Mapping[str, pa.Scalar], columns: Mapping) -> pa.RecordBatch:
    """Build a batch from ``columns``, prepending the ``key`` values as constant columns."""
    num_rows = len(next(iter(columns.values())))
    key_columns = {name: pa.repeat(value, num_rows) for name, value in key.items()}
    return pa.RecordBatch.from_pydict({**key_columns, **columns})


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
