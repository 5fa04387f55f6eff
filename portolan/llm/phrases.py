"""Exact counts of all frequent phrases in a corpus, using one FM-index per shard.

The texts are read once to build a materialized table of shard indexes. Phrases are then counted one
length at a time. A phrase can be frequent only if its prefix and suffix are both frequent, so each
shard emits only those candidates, and Spark sums their counts. The frequent phrases are broadcast
back to the shards as a Bloom filter of bounded size. The filter only prunes candidates and never
affects the result, because counts are grouped by the phrase bytes.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import cycle
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.arrays import hash_slices, find_run_boundaries, splitmix64
from portolan.llm.bidirectional import (
    BREAK_SYMBOL,
    LEFT,
    RIGHT,
    BidirectionalIndex,
    PhraseIntervals,
)
from portolan.llm.corpus import store
from portolan.llm.sieve import MAX_BLOOM_WORDS, BloomFilter
from portolan.llm.texts import Words, iter_text_chunks, build_word_translation
from portolan.operators.shared import SharedBroadcast

UNKNOWN_LANGUAGE = "und"
SHARD_BYTES = 2 << 20

# Phrases never span these characters.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(_PHRASE_DELIMITERS))
_PHRASE_WORD_TABLE = build_word_translation(f"[^ \t{_PHRASE_DELIMITERS.decode()}]")

_MAX_OPEN_SHARDS = 8
_SHARD_SCHEMA = (
    "lang string, sign bigint, n_words bigint, size bigint, words binary, bits binary"
)


@dataclass(frozen=True)
class PhraseIndex:
    """An index of phrases of up to ``max_words`` words, stored as one row per shard."""

    shards: DataFrame
    max_words: int

    @classmethod
    def build(
        cls, docs: DataFrame, max_words: int, shard_bytes: int = SHARD_BYTES
    ) -> Self:
        """Index the ``text`` of every row without a shuffle. Each shard holds a single ``lang``.

        Words are ASCII-lowercased and split on spaces, tabs, line breaks and ``.,;:!?``. A phrase
        can span only spaces and tabs. ``shard_bytes`` bounds task memory and does not affect counts.
        """

        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, texts in _batch_by_language(batches, shard_bytes):
                for shard in _build_index_shards(
                    texts, max_words, max(shard_bytes // 2, max_words)
                ):
                    yield pa.RecordBatch.from_pylist([{"lang": lang, **shard}])

        lang = F.coalesce(F.col("lang"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
        return cls(
            store(docs.select(lang, "text").mapInArrow(build_shards, _SHARD_SCHEMA)),
            max_words,
        )

    def word_totals(self) -> DataFrame:
        """Return the ``total`` word count for each ``lang``."""
        return self.shards.groupBy("lang").agg(F.expr("sum(sign * n_words) AS total"))

    def frequent_phrases(
        self, min_count: int, max_bloom_words: int = MAX_BLOOM_WORDS
    ) -> DataFrame:
        """Return each ``phrase`` and its ``n_words`` where ``count`` >= ``min_count``, per ``lang``.

        Overlapping occurrences are all counted. At most ``max_bloom_words`` 64-bit words are
        broadcast per phrase length; a smaller filter lets more rare phrases into the shuffle.
        """
        frequent_dfs, bloom_filters = [], []
        for length in range(1, self.max_words + 1):
            if frequent_dfs:
                bloom = BloomFilter.of(
                    frequent_dfs[-1].select("phrase"),
                    _hash_stored_phrases,
                    max_bloom_words,
                )
                bloom_filters.append(SharedBroadcast(self.shards.sparkSession, bloom))
            counts_df = (
                self._list(bloom_filters)
                .groupBy("phrase", "lang")
                .agg(F.expr("sum(count) AS count"))
            )
            frequent_df = counts_df.filter(F.col("count") >= min_count)
            frequent_dfs.append(store(frequent_df).withColumn("n_words", F.lit(length)))
        phrases_df = reduce(DataFrame.union, frequent_dfs)
        return phrases_df.selectExpr(
            "lang", "string(phrase) AS phrase", "n_words", "count"
        )

    def _list(self, bloom_filters: Sequence[SharedBroadcast[BloomFilter]]) -> DataFrame:
        """Return per-shard counts of candidates one word longer than the last filter's phrases."""

        def count_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (row for batch in batches for row in batch.to_pylist()):
                index = BidirectionalIndex.from_bytes(shard["bits"], shard["size"])
                words = pc.split_pattern(pa.array([shard["words"]]), b" ").flatten()
                phrases = _generate_candidates(
                    index, _hash_words(words), [bc.value for bc in bloom_filters]
                )
                lang = pa.repeat(shard["lang"], len(phrases.counts))
                columns = [
                    lang,
                    _decode_phrases(phrases, words),
                    shard["sign"] * phrases.counts,
                ]
                yield pa.record_batch(columns, ["lang", "phrase", "count"])

        return self.shards.mapInArrow(
            count_candidates, "lang string, phrase binary, count bigint"
        )


def _hash_words(words: pa.Array) -> np.ndarray:
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(words) + 1, 8 * words.offset)
    return hash_slices(data.to_pybytes(), bounds[:-1], np.diff(bounds))


def _hash_phrases(word_hashes: np.ndarray) -> np.ndarray:
    """Combine word hashes, indexed by (position, phrase), into one hash per phrase."""
    return reduce(lambda acc, word_hash: splitmix64(acc) + word_hash, word_hashes)


def _hash_stored_phrases(rows: pa.RecordBatch) -> np.ndarray:
    words = pc.split_pattern(rows["phrase"], b" ").flatten()
    return _hash_phrases(_hash_words(words).reshape(len(rows), -1).T)


def _generate_candidates(
    index: BidirectionalIndex, hashes: np.ndarray, filters: list[BloomFilter]
) -> PhraseIntervals:
    """Extend phrases from the middle outwards, keeping those whose subphrases pass the filters."""
    phrases = index.extend(index.empty_phrase(), LEFT)
    for bloom, side in zip(filters, cycle([RIGHT, LEFT])):
        phrases = phrases[bloom.passes(_hash_phrases(hashes[phrases.symbols]))]
        phrases = index.extend(phrases, side)
        new_subphrases = phrases.symbols[:-1] if side == LEFT else phrases.symbols[1:]
        phrases = phrases[bloom.passes(_hash_phrases(hashes[new_subphrases]))]
    return phrases


def _batch_by_language(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[str, list[bytes]]]:
    """Buffer texts by language, flushing the largest buffer at the shard or total size limit."""
    buffers = defaultdict(list)
    buffer_bytes = Counter()
    total_bytes = 0
    for texts, rows in iter_text_chunks(batches):
        for text, lang in zip(texts, rows["lang"].to_pylist()):
            buffers[lang].append(text)
            buffer_bytes[lang] += len(text) + 1
            total_bytes += len(text) + 1
            if (
                buffer_bytes[lang] >= shard_bytes
                or total_bytes >= _MAX_OPEN_SHARDS * shard_bytes
            ):
                largest_lang = max(buffer_bytes, key=buffer_bytes.get)
                total_bytes -= buffer_bytes.pop(largest_lang)
                yield largest_lang, buffers.pop(largest_lang)
    yield from buffers.items()


def _build_index_shards(
    texts: list[bytes], max_words: int, max_symbols: int
) -> Iterator[dict]:
    """Yield one index shard for the texts, or several if a very long text has to be split.

    Shards overlap at each split so that every phrase is fully contained in one of them. The overlap
    is also emitted as its own shard with ``sign`` -1, which cancels the double counting.
    """
    symbols, vocabulary = _encode_words(texts)
    overlap = max_words - 1
    segments = [(1, 0, max_symbols + overlap)] if len(vocabulary) > 1 else []
    for offset in range(max_symbols, len(symbols), max_symbols):
        segments += [
            (1, offset, offset + max_symbols + overlap),
            (-1, offset, offset + overlap),
        ]
    for sign, start, stop in segments:
        segment = np.append(symbols[start:stop], BREAK_SYMBOL)
        is_used = np.bincount(segment, minlength=len(vocabulary)) > 0
        local_symbols = (np.cumsum(is_used, dtype=np.int32) - 1)[segment]
        words = pa.ListArray.from_arrays([0, is_used.sum()], vocabulary.filter(is_used))
        yield {
            "sign": sign,
            "n_words": np.count_nonzero(local_symbols != BREAK_SYMBOL),
            "size": len(local_symbols),
            "words": pc.binary_join(words, b" ")[0].as_py(),
            "bits": BidirectionalIndex.build(local_symbols, max_words).bits.tobytes(),
        }


def _encode_words(texts: list[bytes]) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return the word ids, with `BREAK_SYMBOL` at each phrase boundary, and the vocabulary."""
    words = Words.split(texts, _PHRASE_WORD_TABLE)
    codes, vocabulary = words.encode()
    delimiter_offsets = np.flatnonzero(
        _IS_PHRASE_DELIMITER[np.frombuffer(b"\n".join([b"", *texts]), np.uint8)]
    )
    next_words = np.searchsorted(words.starts, delimiter_offsets)
    symbols = np.insert(
        codes + 1, next_words[find_run_boundaries(next_words)[:-1]], BREAK_SYMBOL
    )
    return symbols, pa.concat_arrays([pa.array([b""]), vocabulary.cast(pa.binary())])


def _decode_phrases(phrases: PhraseIntervals, words: pa.BinaryArray) -> pa.BinaryArray:
    return pc.binary_join_element_wise(*map(words.take, phrases.symbols), b" ")
