"""A size-bounded Bloom filter that tasks probe with NumPy to skip values that cannot match."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.arrays import splitmix64

MAX_BLOOM_WORDS = 4 << 20

_HASHES_PER_WORD = 8


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes. Each hash sets up to four bits in one word."""

    words: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        hash_func: Callable[[pa.RecordBatch], np.ndarray],
        max_words: int = MAX_BLOOM_WORDS,
    ) -> Self:
        """Build a filter of at most ``max_words`` 64-bit words from one hash per row.

        ``df`` is read twice, so it should be materialized.
        """
        num_words = min(df.count() // _HASHES_PER_WORD + 1, max_words)

        def compute_positions(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots, masks = _bloom_positions(hash_func(batch), num_words)
                yield pa.record_batch({"slot": slots, "bits": masks})

        positions = df.mapInArrow(compute_positions, "slot int, bits bigint")
        slot_masks = (
            positions.groupBy("slot").agg(F.expr("bit_or(bits) AS bits")).toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(words)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        slots, masks = _bloom_positions(hashes, len(self.words))
        return self.words[slots] & masks == masks


def _bloom_positions(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    mixed = splitmix64(hashes.view(np.uint64))
    masks = reduce(
        np.bitwise_or, (1 << (mixed >> shift & 63) for shift in (0, 6, 12, 18))
    )
    return ((mixed >> 32) * num_words >> 32).astype(np.int32), masks.view(np.int64)
