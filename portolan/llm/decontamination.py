"""Detect and remove benchmark passages from a corpus, using one FM-index per shard.

The corpus is never shuffled. Each task indexes its documents a few megabytes at a time and searches
the index for the benchmark's phrases, which are broadcast in blocks of controlled size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.arrays import (
    sizes_to_offsets,
    merge_ranges,
    parent_indices,
    concat_ranges,
    build_span_lists,
)
from portolan.llm.corpus import rewrite_texts, store, flatten_structs, remove_spans
from portolan.llm.fm_index import FmIndex
from portolan.llm.texts import (
    ALPHANUMERIC_WORD_TABLE,
    SPANS_TYPE,
    Words,
    annotate_texts,
    to_utf8_bytes,
)
from portolan.operators.batches import element_row_indices
from portolan.operators.bloom import KeyBloomFilter
from portolan.operators.shared import SharedBroadcast

BLOCK_BYTES = 16 << 20
SHARD_BYTES = 4 << 20

_MATCH_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {SPANS_TYPE}"
)
_CARRYOVER_COLUMNS = {"item_ids": "array<string>", "spans": SPANS_TYPE}
_DIGEST_EXPR = "sha2(text, 256) AS digest"
# Word IDs start after two reserved symbols: 0 terminates the shard and this one a document.
_END_OF_TEXT = 1


@dataclass(frozen=True)
class _Phrases:
    """The distinct word n-grams of a benchmark block, each mapped to the items that contain it."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, block: pa.Table, window: int) -> "_Phrases":
        tokenized = Words.split(to_utf8_bytes(block["text"]), ALPHANUMERIC_WORD_TABLE)
        word_ids, vocabulary = tokenized.encode()
        widths = np.minimum(tokenized.counts, window)
        window_counts = np.where(widths > 0, tokenized.counts - widths + 1, 0)
        items = parent_indices(window_counts)
        starts = concat_ranges(tokenized.bounds[:-1], window_counts)
        phrase_ids = np.zeros(len(starts), np.int64)
        for offset in range(window):
            next_words = np.where(
                offset < widths[items],
                word_ids.take(starts + offset, mode="clip") + 1,
                0,
            )
            phrase_ids = np.unique(phrase_ids << 32 | next_words, return_inverse=True)[
                1
            ]
        order = np.argsort(phrase_ids)
        bounds = sizes_to_offsets(np.bincount(phrase_ids))
        first = order[bounds[:-1]]
        columns = (starts[first], widths[items[first]], bounds, items[order])
        int32_columns = (column.astype(np.int32) for column in columns)
        return cls(vocabulary, word_ids, *int32_columns, block["item_id"].to_pylist())

    def items_of(
        self, texts: np.ndarray, phrases: np.ndarray
    ) -> Iterator[tuple[int, str]]:
        """Yield the distinct (text index, item ID) pairs for the given phrase matches."""
        texts, phrases = np.divmod(np.unique(texts << 32 | phrases), 1 << 32)
        counts = self.item_bounds[phrases + 1] - self.item_bounds[phrases]
        items = self.items[concat_ranges(self.item_bounds[phrases], counts)]
        for text_idx, item_idx in zip(
            *np.divmod(np.unique(texts.repeat(counts) << 32 | items), 1 << 32)
        ):
            if self.item_ids[item_idx] is not None:
                yield text_idx, self.item_ids[item_idx]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag words in each ``text`` covered by a ``window``-word n-gram from a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter
    than ``window`` counts as one n-gram; an empty or null item has none. Adds ``n_words``,
    ``n_hit``, the sorted distinct ``item_ids`` as strings, and the merged ``spans`` as UTF-8 byte
    offsets.

    Each row is evaluated independently, regardless of its ID or length, and a null text has no
    words. An item with a null ID still flags words but is omitted from ``item_ids``. An empty
    benchmark flags nothing, empty input gives empty output, and the four result columns replace
    input columns with the same names.

    A benchmark larger than ``block_bytes`` requires one pass over the corpus per block. Only the
    matches are materialized between passes.
    """

    def search_block(rows: DataFrame, block: DataFrame) -> DataFrame:
        phrases = SharedBroadcast(
            docs.sparkSession, _Phrases.of(block.toArrow(), window)
        )
        return annotate_texts(
            rows, partial(_search_shard, phrases), _MATCH_SCHEMA, shard_bytes
        )

    *earlier_blocks, last_block = _blocks(benchmark, block_bytes)
    texts = _join_previous_matches(docs.select("text"), [])
    block_matches = []
    for block in earlier_blocks:
        hits = search_block(texts, block).filter("n_hit > 0")
        block_matches.append(
            store(hits.selectExpr(_DIGEST_EXPR, *_CARRYOVER_COLUMNS).distinct())
        )
    return search_block(_join_previous_matches(docs, block_matches), last_block)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Remove the spans found by `find_contamination` from ``text``, keeping all rows and columns."""

    def remove_matches(rows: DataFrame) -> DataFrame:
        cleaned_text = remove_spans(F.col("text"), F.col("spans")).cast("string")
        return find_contamination(rows, benchmark, **options).withColumn(
            "text", cleaned_text
        )

    return rewrite_texts(docs, remove_matches)


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into one or more blocks of about ``block_bytes`` each."""
    items = (
        benchmark.selectExpr("cast(item_id AS string)", "text")
        .filter("text != ''")
        .distinct()
    )
    total_bytes = items.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), num_blocks) == i)
        for i in range(num_blocks)
    ]


def _join_previous_matches(
    docs: DataFrame, block_matches: list[DataFrame]
) -> DataFrame:
    """Attach matches from earlier blocks, joining only the texts that pass a Bloom filter."""
    empty_matches = F.struct(
        *(
            F.array().cast(dtype).alias(name)
            for name, dtype in _CARRYOVER_COLUMNS.items()
        )
    )
    rows = docs.select(F.struct("*").alias("row"), F.expr(_DIGEST_EXPR))
    if not block_matches:
        return flatten_structs(rows.withColumn("added", empty_matches))
    merged = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in _CARRYOVER_COLUMNS)
    )
    matches = store(
        reduce(DataFrame.union, block_matches)
        .groupBy("digest")
        .agg(merged.alias("added"))
    )
    flagged = KeyBloomFilter.of(matches.select("digest"), matches.count()).mark(
        rows, ["digest"], "suspect"
    )
    joined = flagged.filter("suspect").join(matches, "digest", "left")
    combined = joined.unionByName(
        flagged.filter("NOT suspect"), allowMissingColumns=True
    )
    return flatten_structs(
        combined.withColumn("added", F.coalesce("added", empty_matches))
    )


def _search_shard(
    shared: SharedBroadcast[_Phrases], texts: list[bytes], rows: pa.RecordBatch
) -> dict:
    """Index one shard, search it for a block's phrases, and merge in earlier blocks' matches."""
    phrases = shared.value
    words = Words.split(texts, ALPHANUMERIC_WORD_TABLE)
    word_ids, vocabulary = words.encode()
    text_ends = words.bounds[1:]
    symbols = np.insert(word_ids + _END_OF_TEXT + 1, text_ends, _END_OF_TEXT)
    index = FmIndex(np.append(symbols, np.int32(0)))

    symbol_lookup = pc.add(
        pc.index_in(phrases.vocabulary, value_set=vocabulary), _END_OF_TEXT + 1
    )
    query_symbols = symbol_lookup.fill_null(-1).to_numpy()[phrases.words]
    phrase_ids, positions = index.find(query_symbols, phrases.starts, phrases.sizes)
    # A shard position is the word's index plus one terminator for each preceding text.
    text_index_at = partial(np.searchsorted, text_ends + np.arange(len(text_ends)))

    prev_spans = rows["spans"].flatten()
    prev_text_idx = element_row_indices(rows["spans"])
    prev_starts, prev_stops = (
        words.starts.searchsorted(
            words.offsets[prev_text_idx] + prev_spans.field(field_name).to_numpy()
        )
        for field_name in ("start", "stop")
    )
    starts, stops = merge_ranges(
        np.append(positions, prev_starts + prev_text_idx),
        np.append(positions + phrases.sizes[phrase_ids], prev_stops + prev_text_idx),
    )
    span_text_idx = text_index_at(starts)

    item_ids = [set(ids) for ids in rows["item_ids"].to_pylist()]
    for text_idx, item_id in phrases.items_of(text_index_at(positions), phrase_ids):
        item_ids[text_idx].add(item_id)
    byte_starts = words.starts[starts - span_text_idx]
    byte_stops = words.stops[stops - span_text_idx - 1]
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(span_text_idx, stops - starts, len(texts)).astype(
            np.int64
        ),
        "item_ids": [sorted(ids) for ids in item_ids],
        "spans": build_span_lists(byte_starts, byte_stops, words.offsets),
    }
