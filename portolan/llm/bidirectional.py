"""A bidirectional FM-index (Lam et al., 2009) over the word IDs of one shard.

The index stores the Burrows-Wheeler transforms of a sequence and its reverse as wavelet trees. A
phrase's occurrences form a row interval in each transform. The distinct symbols in one interval
are the phrase's extensions on that side, and their counts partition the other interval, so a
phrase can be extended in either direction without rescanning the sequence.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from portolan.llm.arrays import sizes_to_offsets

LEFT, RIGHT = 0, 1
# Separator symbol that never appears in a phrase.
BREAK_SYMBOL = 0


@dataclass(frozen=True)
class PhraseIntervals:
    """Equal-length phrases with their ``symbols``, interval ``starts`` per side, and ``counts``."""

    symbols: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def __getitem__(self, mask: np.ndarray) -> Self:
        return PhraseIntervals(
            *(array.compress(mask, axis=-1) for array in vars(self).values())
        )


@dataclass(frozen=True)
class BidirectionalIndex:
    """Both wavelet trees over ``size`` symbols, as packed ``bits`` indexed by side and level.

    Levels run from the least to the most significant bit. A top-down traversal therefore ends at
    the symbol's rank plus the number of smaller symbols, which is the row of the extended phrase.
    """

    bits: np.ndarray
    size: int

    @classmethod
    def build(cls, symbols: np.ndarray, depth: int) -> Self:
        """Index a sequence ending in `BREAK_SYMBOL`, for phrases of up to ``depth`` symbols."""
        trees = [
            _build_wavelet_bits(_burrows_wheeler_transform(seq, depth - 1))
            for seq in (symbols, symbols[::-1])
        ]
        return cls(np.stack(trees), len(symbols))

    @classmethod
    def from_bytes(cls, data: bytes, size: int) -> Self:
        """Deserialize an index from the raw bytes of its ``bits``."""
        return cls(np.frombuffer(data, np.uint8).reshape(2, -1, (size + 7) // 8), size)

    def empty_phrase(self) -> PhraseIntervals:
        """Return the empty phrase that starts every search; its extensions are single symbols."""
        return PhraseIntervals(
            np.zeros((0, 1), int), np.zeros((2, 1), int), np.array([self.size])
        )

    def extend(self, phrases: PhraseIntervals, side: int) -> PhraseIntervals:
        """Return all one-symbol extensions of ``phrases`` on the given side."""
        num_levels = self.bits.shape[1]
        low = phrases.starts[side]
        high = low + phrases.counts
        keys = np.arange(len(low)) << num_levels
        for level, packed in enumerate(self.bits[side]):
            ranks = sizes_to_offsets(np.unpackbits(packed, count=self.size))
            num_zeros = self.size - ranks[-1]
            rank_low = ranks[low]
            rank_high = ranks[high]
            low = np.concatenate([low - rank_low, num_zeros + rank_low])
            high = np.concatenate([high - rank_high, num_zeros + rank_high])
            non_empty = np.flatnonzero(low < high)
            keys = np.concatenate([keys, keys | 1 << level])[non_empty]
            low, high = low[non_empty], high[non_empty]

        order = np.argsort(keys)
        parent, new_symbols = np.divmod(keys[order], 1 << num_levels)
        counts = (high - low)[order]
        # On the opposite side, extensions are subintervals of the parent's, in symbol order.
        sibling_offsets = (
            sizes_to_offsets(counts)[:-1] - sizes_to_offsets(phrases.counts)[parent]
        )
        starts = [low[order], phrases.starts[1 - side][parent] + sibling_offsets]
        symbols = [new_symbols[None], phrases.symbols.take(parent, axis=1)]
        step = 1 if side == LEFT else -1
        extended = PhraseIntervals(
            np.concatenate(symbols[::step]), np.stack(starts[::step]), counts
        )
        return extended[new_symbols != BREAK_SYMBOL]


def _burrows_wheeler_transform(symbols: np.ndarray, prefix_length: int) -> np.ndarray:
    """Return the BWT, sorting rotations by their first ``prefix_length`` symbols only.

    Limiting the sort depth to the phrase length makes the cost independent of repeat length.
    """
    bit_width = int(symbols.max()).bit_length()
    keys = np.zeros(len(symbols), np.int64)
    # Pack the preceding symbol into the key's low bits so it can be read from the sorted keys.
    for offset in [*range(prefix_length), -1]:
        if int(keys.max()).bit_length() + bit_width > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys << bit_width | np.roll(symbols, -offset)
    return (np.sort(keys) & (1 << bit_width) - 1).astype(symbols.dtype)


def _build_wavelet_bits(symbols: np.ndarray) -> np.ndarray:
    levels = []
    for level in range(max(int(symbols.max()).bit_length(), 1)):
        bits = symbols & (1 << level) != 0
        levels.append(np.packbits(bits))
        symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
    return np.stack(levels)
