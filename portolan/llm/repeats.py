"""Exact substring deduplication using sharded suffix arrays.

A *window* is any substring of the minimum length. Its *anchor* is a minimizer: a substring chosen
from the window's content alone, so equal windows have equal anchors. Adjacent windows usually share
an anchor and are shuffled together as one *segment*.

1. Count the anchors. A window with a unique anchor cannot repeat, so it skips suffix sorting.
2. Deduplicate the remaining segments and shard them by anchor, which co-locates all copies of a
   window. Skewed shards are split by adding progressively more context to the partition key.
3. Find the first occurrence of each window using each shard's suffix array and longest common
   prefix (LCP) array.
4. Merge all other windows of a document into the spans to remove.

Hashes are only used for partitioning. Duplicates are confirmed by comparing the actual bytes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from portolan.llm import arrays
from portolan.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    store,
    join_results,
    remove_spans,
)
from portolan.llm.suffix_array import permuted_lcp, build_suffix_array
from portolan.llm.texts import (
    SPANS_TYPE,
    annotate_texts,
    to_utf8_bytes,
    split_batch_by_size,
    iter_text_chunks,
)
from portolan.operators.batches import element_row_indices
from portolan.operators.sizing import get_parallelism
from portolan.operators.skew import salted_join

SHARD_BYTES = 1 << 20

_RANGE_SCHEMA = "id bigint, variant bigint, start int, stop int"
_RANGE_ARROW_SCHEMA = pa.schema(
    {"id": "int64", "variant": "int64", "start": "int32", "stop": "int32"}
)
_SEGMENT_SCHEMA = "id bigint, variant bigint, start int, anchor_at int, text binary"
_SCAN_BYTES = 1 << 15
_NARROWING_FACTOR = 4
# A run of one repeated byte yields a segment per byte, so split texts into pieces to bound memory.
_PIECE_BYTES = 1 << 18


@dataclass(frozen=True)
class _WindowConfig:
    """Windows of ``length`` bytes whose anchor starts within the first ``reach`` bytes."""

    length: int

    @property
    def reach(self) -> int:
        return math.ceil(0.64 * self.length)

    def segments(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Return each segment's text index, range of window starts, and anchor offset."""
        offsets = _text_offsets(texts)
        byte_ngrams = arrays.sliding_uint64(b" ".join([*texts, b""]))
        # The rank must depend only on bytes inside the anchor.
        multiplier = arrays.GOLDEN_GAMMA << np.uint64(
            8 * max(7 - self.length + self.reach, 0)
        )
        anchors = np.empty(offsets[-1], np.uint32)
        for start in range(0, len(anchors), _SCAN_BYTES):
            ranks = byte_ngrams[start : start + _SCAN_BYTES + self.reach] * multiplier
            ranks = ranks >> 32 << 32 | np.arange(
                start, start + len(ranks), dtype=np.uint64
            )
            covered = 1
            while step := min(covered, self.reach - covered):
                ranks[:-step] = np.minimum(ranks[:-step], ranks[step:])
                covered += step
            block = anchors[start : start + _SCAN_BYTES]
            block[:] = ranks[: len(block)]

        boundaries = np.sort(
            np.append(arrays.find_run_boundaries(anchors), offsets[1:-1])
        )
        starts = boundaries[:-1]
        text_idx = np.searchsorted(offsets, starts, side="right") - 1
        stops = np.minimum(boundaries[1:], offsets[text_idx + 1] - self.length)
        text_idx, starts, stops = (
            column[starts < stops] for column in (text_idx, starts, stops)
        )
        return (
            text_idx,
            starts - offsets[text_idx],
            stops - offsets[text_idx],
            anchors[starts] - offsets[text_idx],
        )

    def gaps(
        self, texts: list[bytes], excluded: pa.ListArray
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, start and stop of each window range not in ``excluded``.

        The excluded ranges must be disjoint.
        """
        offsets = _text_offsets(texts)
        base_offsets = offsets[element_row_indices(excluded)]
        ranges = excluded.flatten()
        ends = np.maximum(offsets[1:] - self.length, offsets[:-1])
        starts = np.sort(
            np.append(offsets[:-1], base_offsets + ranges.field("stop").to_numpy())
        )
        stops = np.sort(
            np.append(ends, base_offsets + ranges.field("start").to_numpy())
        )
        starts, stops = starts[starts < stops], stops[starts < stops]
        text_idx = np.searchsorted(offsets, starts, side="right") - 1
        return text_idx, starts - offsets[text_idx], stops - offsets[text_idx]


def remove_repeats(
    docs: DataFrame, *, min_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also starts earlier in the corpus.

    "Earlier" means in an earlier document or at a lower offset in the same one. Adds ``spans``, the
    maximal UTF-8 byte ranges to remove, and ``kept_bytes``, the remaining bytes. A span may split a
    multi-byte character, so ``kept_bytes`` is not necessarily valid UTF-8.

    A null text has no spans and stays null, and empty input gives empty output. Duplicate rows are
    treated as one document and get the same result, while a copy with a later or null id has its
    entire text removed. Texts of any length are searched in full, in pieces that bound task memory.
    Existing ``spans`` and ``kept_bytes`` columns are overwritten.
    """
    windows = _WindowConfig(min_bytes)
    keyed_docs = docs.select(*document_key(), "text")
    unique_spans = store(
        _collect_document_spans(_find_unique_anchor_ranges(keyed_docs, windows))
    )
    candidates = keyed_docs.join(unique_spans, DOCUMENT_KEY, "left").withColumn(
        "spans", _spans_or_empty("spans")
    )
    segments = store(
        _map_text_chunks(candidates, windows, _deduplicate_segments, _SEGMENT_SCHEMA)
    )

    routed = _route(segments, windows, shard_bytes)
    shards = routed.repartition(get_parallelism(routed), "route").sortWithinPartitions(
        "route"
    )
    first_ranges = shards.mapInArrow(
        partial(_iter_first_occurrences, min_bytes, shard_bytes), _RANGE_SCHEMA
    )
    combined_spans = unique_spans.unionByName(
        store(_collect_document_spans(first_ranges))
    )
    first_spans = combined_spans.groupBy(DOCUMENT_KEY).agg(
        F.expr("flatten(collect_list(spans)) AS spans")
    )

    joined = join_results(docs, first_spans).withColumn(
        "spans", _spans_or_empty("spans")
    )
    annotated = annotate_texts(
        joined, partial(_compute_removal_spans, windows), f"spans {SPANS_TYPE}"
    )
    return annotated.withColumn(
        "kept_bytes", remove_spans(F.col("text"), F.col("spans"))
    )


def _text_offsets(texts: list[bytes]) -> np.ndarray:
    return arrays.sizes_to_offsets([len(text) + 1 for text in texts])


def _spans_or_empty(spans: str) -> Column:
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def _collect_document_spans(ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint ranges into ``spans``, merging adjacent ones."""
    # Repartition first: a task sees few ranges per document, so map-side aggregation would not help.
    by_document = ranges.repartition(*DOCUMENT_KEY).groupBy(DOCUMENT_KEY)
    endpoints = by_document.agg(
        *(F.collect_list(name).alias(f"{name}s") for name in ("start", "stop"))
    )
    start = F.sort_array(F.array_except("starts", "stops")).alias("start")
    stop = F.sort_array(F.array_except("stops", "starts")).alias("stop")
    return endpoints.select(*DOCUMENT_KEY, F.arrays_zip(start, stop).alias("spans"))


def _find_unique_anchor_ranges(
    keyed_docs: DataFrame, windows: _WindowConfig
) -> DataFrame:
    """Return the window ranges whose anchor occurs in exactly one segment of the corpus."""
    unmasked_docs = keyed_docs.withColumn("spans", F.array().cast(SPANS_TYPE))
    anchors = _map_text_chunks(
        unmasked_docs, windows, _compute_anchors, f"{_RANGE_SCHEMA}, anchor bigint"
    )
    range_aggs = (F.min(name).alias(name) for name in anchors.drop("anchor").columns)
    return (
        anchors.groupBy("anchor")
        .agg(F.expr("count(*) = 1 AS alone"), *range_aggs)
        .where("alone")
    )


def _map_text_chunks(
    docs: DataFrame, windows: _WindowConfig, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to the windows outside ``spans``, in chunks of bounded size.

    ``func`` receives text pieces with their ``offset``. Pieces overlap so that each window is
    contained in exactly one piece.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    piece_bytes = _PIECE_BYTES

    def split_into_pieces(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        text_idx, start, stop = windows.gaps(texts, rows["spans"])
        counts = -((start - stop) // piece_bytes)
        text_idx, offset = text_idx.repeat(counts), start.repeat(counts)
        offset += piece_bytes * arrays.concat_ranges(0, counts)
        end = np.minimum(offset + piece_bytes, stop.repeat(counts)) + windows.length - 1
        pieces = pa.array(
            [texts[i][a:b] for i, a, b in zip(text_idx, offset, end)], pa.large_binary()
        )
        key_columns = {name: rows[name].take(text_idx) for name in DOCUMENT_KEY}
        return pa.record_batch(key_columns | {"offset": offset, "text": pieces})

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, rows in iter_text_chunks(
            starmap(split_into_pieces, iter_text_chunks(batches)), piece_bytes
        ):
            yield pa.RecordBatch.from_pydict(func(windows, texts, rows), arrow_schema)

    return docs.mapInArrow(map_batches, schema)


def _compute_anchors(
    windows: _WindowConfig, pieces: list[bytes], rows: pa.RecordBatch
) -> dict:
    """Return each segment's window range and anchor hash."""
    piece_idx, start, stop, anchor_pos = windows.segments(pieces)
    sizes = np.full(len(anchor_pos), windows.length - windows.reach + 1)
    hashes = arrays.hash_slices(
        b" ".join(pieces), _text_offsets(pieces)[piece_idx] + anchor_pos, sizes
    )
    offset = rows["offset"].to_numpy()[piece_idx]
    columns = {
        "start": offset + start,
        "stop": offset + stop,
        "anchor": hashes.view(np.int64),
    }
    return {name: rows[name].take(piece_idx) for name in DOCUMENT_KEY} | columns


def _deduplicate_segments(
    windows: _WindowConfig, pieces: list[bytes], rows: pa.RecordBatch
) -> dict:
    """Return the segments with their bytes, keeping only the first copy within each piece."""
    piece_idx, start, stop, anchor_pos = windows.segments(pieces)
    first_seen, ends = {}, stop + windows.length - 1
    for segment_idx, (i, a, b) in enumerate(
        zip(piece_idx.tolist(), start.tolist(), ends.tolist())
    ):
        first_seen.setdefault((i, pieces[i][a:b]), segment_idx)
    piece_idx, start, anchor_pos = (
        column[list(first_seen.values())] for column in (piece_idx, start, anchor_pos)
    )
    return {name: rows[name].take(piece_idx) for name in DOCUMENT_KEY} | {
        "start": rows["offset"].to_numpy()[piece_idx] + start,
        "anchor_at": anchor_pos - start,
        "text": [text for _, text in first_seen],
    }


def _route(segments: DataFrame, windows: _WindowConfig, shard_bytes: int) -> DataFrame:
    """Assign a ``route`` partition key shared by equal windows, with at most one shard per key.

    A segment holds the windows whose anchor offset falls in one band. They all contain a common
    core around the anchor, whose hash is the key. Oversized routes are split into narrower bands,
    which have longer cores, down to a band of a single window whose core is the entire window.
    """
    length = windows.length
    band_width = windows.reach
    finalized = []
    while True:
        core = (
            f"substring(text, anchor_at % {band_width} + 1, {length - band_width + 1})"
        )
        route = F.expr(f"xxhash64({core}, anchor_at div {band_width}) AS route")
        earliest = F.expr("min(struct(id, variant, start)) AS earliest")
        deduped = segments.groupBy(route, "anchor_at", "text").agg(earliest)
        deduped = store(deduped.select("route", "anchor_at", "text", "earliest.*"))
        route_sizes = deduped.groupBy("route").agg(F.expr("sum(length(text)) AS load"))
        oversized_routes = store(
            route_sizes.where(F.col("load") > max(shard_bytes, length))
        )
        if oversized_routes.isEmpty():
            return reduce(DataFrame.unionByName, finalized, deduped)
        with_load = salted_join(
            deduped, oversized_routes, "route", "load", ["text"], "left"
        )
        finalized.append(with_load.where("load IS NULL").drop("load"))

        band_width = math.ceil(band_width / _NARROWING_FACTOR)
        last_start = f"length(text) - {length}"
        bands = f"sequence((anchor_at - ({last_start})) div {band_width}, anchor_at div {band_width})"
        segments = (
            with_load.where("load IS NOT NULL")
            .selectExpr("*", f"explode({bands}) AS band")
            .withColumn(
                "low",
                F.expr(f"int(greatest(anchor_at - (band + 1) * {band_width} + 1, 0))"),
            )
            .withColumn(
                "high",
                F.expr(f"int(least(anchor_at - band * {band_width}, {last_start}))"),
            )
            .selectExpr(
                *DOCUMENT_KEY,
                "start + low AS start",
                "anchor_at - low AS anchor_at",
                f"substring(text, low + 1, high - low + {length}) AS text",
            )
        )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Group segments that are sorted by route into shards, without splitting a route."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in split_batch_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), _SCAN_BYTES
        ):
            last_route_start = arrays.find_run_boundaries(chunk["route"].to_numpy())[-2]
            if buffered_bytes >= shard_bytes and last_route_start:
                yield pa.Table.from_batches([*buffer, chunk.slice(0, last_route_start)])
                buffer = []
                buffered_bytes = 0
                chunk = chunk.slice(last_route_start)
            buffer.append(chunk)
            buffered_bytes += chunk["text"].nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_first_occurrences(
    length: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of windows that are first occurrences in their shard, and so in the corpus."""
    for shard in _iter_shards(batches, shard_bytes):
        # Windows within a segment are distinct, so a route with a single segment has no duplicates.
        collision_counts = (
            np.diff(arrays.find_run_boundaries(shard["route"].to_numpy())) - 1
        )
        shares_route = np.repeat(collision_counts > 0, collision_counts + 1)
        singletons = shard.filter(~shares_route)
        stops = pc.add(
            singletons["start"],
            pc.subtract(pc.binary_length(singletons["text"]), length - 1),
        )
        singleton_ranges = singletons.select([*DOCUMENT_KEY, "start"]).append_column(
            "stop", stops
        )
        yield from singleton_ranges.cast(
            _RANGE_ARROW_SCHEMA
        ).combine_chunks().to_batches()
        if shares_route.any():
            yield _find_first_occurrences(shard.filter(shares_route), length)


def _find_first_occurrences(segments: pa.Table, length: int) -> pa.RecordBatch:
    """Return first-occurrence ranges: the earliest window per suffix run with LCP >= ``length``."""
    segments = segments.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
    )
    texts = to_utf8_bytes(segments["text"])
    offsets = _text_offsets(texts)
    symbols = np.frombuffer(b" ".join([*texts, b""]), np.uint8) + np.uint16(1)
    symbols[-1] = 0
    suffix_array = build_suffix_array(symbols)
    group_starts = np.flatnonzero(
        permuted_lcp(symbols, suffix_array).take(suffix_array) < length
    )

    # Exclude positions whose window would cross a segment boundary.
    starts = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - length)
    window_pos = np.full(len(symbols), len(symbols), np.int32)
    window_pos[starts] = starts
    is_first = np.zeros(len(symbols) + 1, bool)
    is_first[np.minimum.reduceat(window_pos.take(suffix_array), group_starts)] = True
    edges = np.flatnonzero(np.diff(is_first[:-1], prepend=False))

    segment_idx = np.searchsorted(offsets, edges[::2], side="right") - 1
    shift = segments["start"].to_numpy()[segment_idx] - offsets[segment_idx]
    key_columns = [segments[name].to_numpy()[segment_idx] for name in DOCUMENT_KEY]
    return pa.record_batch(
        [*key_columns, edges[::2] + shift, edges[1::2] + shift], _RANGE_ARROW_SCHEMA
    )


def _compute_removal_spans(
    windows: _WindowConfig, texts: list[bytes], rows: pa.RecordBatch
) -> dict:
    text_idx, start, stop = windows.gaps(texts, rows["spans"])
    offsets = _text_offsets(texts)
    merged = arrays.merge_ranges(
        offsets[text_idx] + start, offsets[text_idx] + stop + windows.length - 1
    )
    return {"spans": arrays.build_span_lists(*merged, offsets)}
