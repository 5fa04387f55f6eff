"""Vectorized operations on ragged arrays, stored as flat arrays of concatenated sequences."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence sizes to start offsets, followed by the end offset of the last sequence."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end of the last run."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def unique_per_sequence(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the distinct count of each sequence."""
    values = values.copy()
    sequence_ids = parent_indices(sizes)
    for start, stop in pairwise(sizes_to_offsets(sizes).tolist()):
        values[start:stop].sort()
    run_starts = find_run_boundaries(sequence_ids, values)[:-1]
    return values[run_starts], np.bincount(
        sequence_ids[run_starts], minlength=len(sizes)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the uint64 that starts at each byte offset, zero-padding past the end of the data."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,))


def hash_slices(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a platform-independent 64-bit hash of each slice of the data."""
    words = sliding_uint64(data)
    hashes = splitmix64(words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_slices = np.flatnonzero(sizes > 8)
    tail_word_counts = (sizes[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, tail_word_counts)
    offsets = 8 * concat_ranges(1, tail_word_counts)
    tail_words = (
        words[starts[slice_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[slice_ids] - offsets, 8)]
    )
    np.add.at(
        hashes, slice_ids, splitmix64(splitmix64(tail_words) + offsets.view(np.uint64))
    )
    return hashes + sizes.astype(np.uint64) * GOLDEN_GAMMA


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def lowest_reachable(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node ID in its connected component, given undirected edges."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return labels


def build_span_lists(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray, **extra_fields
) -> pa.ListArray:
    """Group sorted spans of concatenated texts into one list per text, relative to its offset."""
    list_offsets = np.searchsorted(starts, offsets)
    base_offsets = np.repeat(offsets[:-1], np.diff(list_offsets))
    fields = {
        "start": starts - base_offsets,
        "stop": stops - base_offsets,
        **extra_fields,
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)
