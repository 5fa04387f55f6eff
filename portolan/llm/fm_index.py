"""An FM-index (Ferragina and Manzini, 2000) over the word ids of one shard."""

import numpy as np

from portolan.llm.arrays import parent_indices, concat_ranges, find_run_boundaries


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._blocks = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._blocks)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions with the given bits through a stable partition of zeros before ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class FmIndex:
    """A phrase search index over a sequence terminated by a unique 0 sentinel.

    The Burrows-Wheeler transform is stored as a wavelet tree, laid out level by level from the
    least significant bit. This leaves the leaves in sorted order, so one traversal yields a
    symbol's rank plus the number of smaller symbols, which is one backward search step. The suffix
    array is sampled at every ``sample_every``-th text position.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        suffix_array = _build_suffix_array(symbols)
        is_sampled = suffix_array % sample_every == 0
        self._size = len(suffix_array)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._levels = []
        bwt = symbols.take(suffix_array - 1)
        for level in range(int(symbols.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and position of each occurrence of the given ``symbols`` slices.

        A negative symbol represents one that does not occur in the indexed sequence.
        """
        phrase_ids = np.arange(len(starts))
        row_ranges = np.repeat([[0], [self._size]], len(phrase_ids), axis=1)
        for offset in reversed(range(sizes.max(initial=0))):
            active = np.flatnonzero(sizes[phrase_ids] > offset)
            query_symbols = symbols[starts[phrase_ids[active]] + offset]
            next_ranges = row_ranges[:, active]
            for level, bits in enumerate(self._levels):
                next_ranges = bits.descend(next_ranges, query_symbols >> level & 1)
            row_ranges[:, active] = np.where(query_symbols < 0, 0, next_ranges)
            has_match = row_ranges[0] < row_ranges[1]
            phrase_ids = phrase_ids[has_match]
            row_ranges = row_ranges[:, has_match]
        counts = row_ranges[1] - row_ranges[0]
        return phrase_ids[parent_indices(counts)], self._locate(
            concat_ranges(row_ranges[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by LF-mapping to a sampled suffix and adding the steps."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            for bits in self._levels:
                rows = bits.descend(rows, bits[rows])
        return positions


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    This is efficient for word sequences, where most suffixes differ within the first four words.
    """
    suffix_array = np.arange(len(symbols))
    rank = symbols.astype(np.int64)
    tied, prefix_length = suffix_array.copy(), 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        run_bounds = find_run_boundaries(keys[sort_order])
        run_lengths = np.diff(run_bounds)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        rank[suffixes] = tied[run_bounds[:-1]].repeat(run_lengths)
        tied = tied.compress((run_lengths > 1).repeat(run_lengths))
        prefix_length = 2 * prefix_length
    return suffix_array
