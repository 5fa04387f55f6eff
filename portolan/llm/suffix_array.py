"""Per-shard suffix arrays via SA-IS (Nong, Zhang and Chan, 2009), and their LCP arrays."""

import numpy as np

from portolan.llm.arrays import sliding_uint64, concat_ranges, find_run_boundaries

# Slot markers during construction: _EMPTY stays empty in this scan, _AWAITED is yet to be filled.
_EMPTY, _AWAITED = -1, -2
_SHORT_WAVE, _LONG_WAVE = 48, 1 << 15


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order. ``symbols`` must end in a unique 0 sentinel."""
    size = len(symbols)
    if size == 1:
        return np.zeros(1, np.int32)
    run_bounds = find_run_boundaries(symbols)
    run_symbols = symbols[run_bounds[:-1]]
    is_s_type = np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(run_bounds)
    )
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    lms_index = np.full(size, -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_index.take(_induced_sort(symbols, is_s_type, lms_positions))
    lms_order = lms_order.take(np.flatnonzero(lms_order >= 0))
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    if ranks.max() + 1 < len(ranks):
        lms_order = build_suffix_array(ranks)
    return _induced_sort(symbols, is_s_type, lms_positions[lms_order])


def permuted_lcp(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix length with its sorted predecessor.

    Only irreducible LCP values are computed by comparing symbols; the rest are derived from the
    previous text position (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    bwt = symbols.take(suffix_array - 1)
    run_ends = np.flatnonzero(bwt[1:] != bwt[:-1])
    suffixes = suffix_array[run_ends + 1].astype(np.intp)
    predecessors = suffix_array[run_ends].astype(np.intp)
    ends = suffixes.copy()
    distance = predecessors - suffixes
    blocks = sliding_uint64(symbols.tobytes())[:: symbols.itemsize].copy()
    for values, step in ((blocks, 8 // symbols.itemsize), (symbols, 1)):
        active = np.arange(len(ends))
        while len(active):
            pos = ends[active]
            active = active[
                np.flatnonzero(values[pos] == values[pos + distance[active]])
            ]
            ends[active] += step
    positions = np.arange(len(suffix_array))
    match_ends = positions.copy()
    match_ends[suffixes] = ends
    return np.maximum.accumulate(match_ends) - positions


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the LMS substrings, so that equal substrings share a rank."""
    starts = lms_positions[lms_order]
    sizes = np.append(np.diff(lms_positions) + 1, 1)[lms_order]
    differs = np.append(False, sizes[1:] != sizes[:-1])
    same_size = np.flatnonzero(~differs)[1:]
    substring_idx = np.repeat(same_size, sizes[same_size])
    pos = concat_ranges(starts[same_size], sizes[same_size])
    prev_pos = pos + np.repeat(
        starts[same_size - 1] - starts[same_size], sizes[same_size]
    )
    differs[substring_idx[np.flatnonzero(symbols[pos] != symbols[prev_pos])]] = True
    ranks = np.empty(len(lms_order), np.int32)
    ranks[lms_order] = np.cumsum(differs)
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffixes from the LMS suffixes, then the S-type ones in a reverse scan."""
    symbols = symbols.astype(np.int32, copy=False)
    max_symbol = symbols.max()
    counts = np.bincount(2 * symbols + is_s_type, minlength=2 * max_symbol + 2)
    bucket_ends = np.cumsum(counts)

    suffix_array = np.repeat(
        np.tile(np.int32([_AWAITED, _EMPTY]), max_symbol + 1), counts
    )
    _append_to_buckets(
        suffix_array, bucket_ends[::2].copy(), symbols[lms_suffixes], lms_suffixes
    )
    _induce_scan(
        suffix_array, bucket_ends[::2] - counts[::2], np.where(is_s_type, -1, symbols)
    )

    suffix_array[np.repeat(np.tile([False, True], max_symbol + 1), counts)] = _AWAITED
    suffix_array[0] = len(symbols) - 1
    reversed_array = suffix_array[::-1].copy()
    _induce_scan(
        reversed_array,
        len(symbols) - bucket_ends[::-2],
        np.where(is_s_type, max_symbol - symbols, -1),
    )
    return reversed_array[::-1]


def _induce_scan(
    suffix_array: np.ndarray, heads: np.ndarray, bucket_ids: np.ndarray
) -> None:
    """Scan left to right, appending the suffix that starts one position earlier to its bucket, if any.

    All slots before the next ``_AWAITED`` one are final, so they are processed as one batch.
    """
    prev_buckets = np.concatenate([[-1], bucket_ids[:-1], [-1]], dtype=np.int32)
    slots = memoryview(suffix_array)
    next_free = memoryview(heads)
    prev_buckets_view = memoryview(prev_buckets)
    cursor, lookahead = 0, _LONG_WAVE
    while cursor < len(suffix_array):
        batch = suffix_array[cursor : cursor + lookahead]
        batch = batch[: (batch == _AWAITED).argmax() or None]
        lookahead = min(4 * len(batch) + 8 * _SHORT_WAVE, _LONG_WAVE)
        if len(batch) >= _SHORT_WAVE:
            buckets = prev_buckets.take(batch)
            valid_idx = (buckets >= 0).nonzero()[0]
            _append_to_buckets(
                suffix_array, heads, buckets[valid_idx], batch[valid_idx] - 1
            )
            cursor += len(batch)
            continue
        for suffix in slots[cursor : cursor + 2 * _SHORT_WAVE]:
            if (bucket := prev_buckets_view[suffix]) >= 0:
                slots[next_free[bucket]] = suffix - 1
                next_free[bucket] += 1
        cursor += 2 * _SHORT_WAVE


def _append_to_buckets(
    suffix_array: np.ndarray, heads: np.ndarray, buckets: np.ndarray, items: np.ndarray
) -> None:
    """Append items to their buckets, preserving their relative order."""
    indices = np.arange(len(items))
    packed = buckets.astype(np.int64) << 32 | indices
    packed.sort()
    buckets = packed >> 32
    bounds = find_run_boundaries(buckets)
    run_starts = bounds[:-1]
    used_buckets = buckets[run_starts]
    counts = bounds[1:] - run_starts
    suffix_array[(heads[used_buckets] - run_starts).repeat(counts) + indices] = items[
        packed & 0xFFFFFFFF
    ]
    heads[used_buckets] += counts
