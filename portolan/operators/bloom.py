"""A Bloom filter built and probed with SQL functions, to prefilter a table without shuffling it.

This is a blocked Bloom filter with eight words per block (Putze, Sanders and Singler, 2007). A key
maps to one block and sets one bit in each word, so a probe is one lookup in a broadcast table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
# Maximum blocks per filter (64 MB in total), and their key capacity at a 0.1% false positive rate.
MAX_BLOCKS = 1 << 20
CAPACITY = MAX_BLOCKS * 512 // BITS_PER_KEY

_WORD_COLUMNS = [f"_word{i}" for i in range(8)]


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over key columns. Probe keys must have the same types as the inserted keys."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame, count: int) -> Self:
        """Build a filter for about ``count`` keys. False positives increase beyond `CAPACITY`."""
        size = min(max(math.ceil(count * BITS_PER_KEY / 512), 1), MAX_BLOCKS)
        block_sql, masks = _bloom_positions_sql(keys.columns, size)
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word}")
            for word, mask in zip(_WORD_COLUMNS, masks)
        )
        return cls(
            keys.groupBy(F.expr(block_sql).alias("_block")).agg(*word_aggs), size
        )

    def sift(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return rows.join(F.broadcast(self.blocks), self._passes(key), "left_semi")

    def mark(self, rows: DataFrame, key: Sequence[str], name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row's key may be in the filter."""
        probed_df = rows.join(F.broadcast(self.blocks), self._passes(key), "left")
        return probed_df.withColumn(name, F.isnotnull("_block")).drop(
            "_block", *_WORD_COLUMNS
        )

    def _passes(self, key: Sequence[str]) -> Column:
        block_sql, masks = _bloom_positions_sql(key, self.size)
        bit_checks = (
            f"{word} & {mask} != 0" for word, mask in zip(_WORD_COLUMNS, masks)
        )
        return F.expr(" AND ".join([f"_block = {block_sql}", *bit_checks]))


def _bloom_positions_sql(key: Sequence[str], size: int) -> tuple[str, list[str]]:
    """Return SQL expressions for a key's block index and for its bit mask in each word."""
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    masks = [
        f"shiftleft(1L, int(xxhash64({key_hash}) >> {6 * i} & 63))" for i in range(8)
    ]
    return f"pmod({key_hash}, {size})", masks
