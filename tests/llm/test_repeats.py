"""Test suffix array construction and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portolan.llm import queries, repeats
from portolan.llm.repeats import remove_repeats
from portolan.llm.suffix_array import permuted_lcp, build_suffix_array
from tests.helpers import collect_sorted_rows, table
from tests.llm.helpers import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)


def reference_remove_repeats(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes of each text, in input order."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removed_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(data[start : start + min_bytes])
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"[^x]+", removed_mask)
        )
        results.append(
            ([run.span() for run in re.finditer(b"x+", removed_mask)], kept_bytes)
        )
    return results


def assert_suffix_array_and_lcp(text: list[int]) -> None:
    data = bytes([*text, 0])
    suffix_array = build_suffix_array(np.uint16(list(data)))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert permuted_lcp(np.uint16(list(data)), suffix_array)[suffix_array].tolist() == [
        0,
        *expected_lcp,
    ]


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.integers(1, 4), max_size=40), st.integers(1, 6))
def test_suffix_array_of_short_and_periodic_texts(text, n_repeats):
    assert_suffix_array_and_lcp(text * n_repeats)


@pytest.mark.parametrize("alphabet", [2, 5, 255])
def test_suffix_array_of_texts_long_enough_for_batched_induced_sorting(alphabet):
    text = random.Random(alphabet).choices(range(1, alphabet + 1), k=6000)
    assert_suffix_array_and_lcp(text + text[100:400] + [1] * 200)


@pytest.mark.parametrize(
    ("length", "shard_bytes", "piece_bytes"),
    [(100, 1500, 1 << 18), (7, 1 << 20, 1 << 18), (100, 1 << 20, 45)],
)
def test_remove_repeats_matches_reference_with_shared_passage_in_every_third_text(
    spark, monkeypatch, length, shard_bytes, piece_bytes
):
    monkeypatch.setattr(repeats, "_PIECE_BYTES", piece_bytes)
    passage = generate_text(0, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 400,
        passage[:60],
        passage[60:130],
        "é" * 80,
        "è" + "é" * 70,
    ]
    for seed in range(1, 90):
        shared = passage[seed : 100 + 2 * seed] if seed % 3 == 0 else ""
        texts.append(
            generate_text(seed, seed % 20)
            + shared
            + generate_text(-seed - 100, seed % 7)
        )
    texts += [passage[200:299], "#" + passage[:100] + "#", texts[20]]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts).repartition(5), "spans", "kept_bytes"
    )
    result_df = remove_repeats(
        docs_df, min_bytes=length, shard_bytes=shard_bytes
    ).orderBy("doc_id")
    actual = [
        (list(map(tuple, row.spans)), row.kept_bytes) for row in result_df.collect()
    ]
    assert actual == [([], None), *reference_remove_repeats(texts, length)[1:]]


def test_large_periodic_texts_collapse_to_few_segments(spark, monkeypatch):
    def route_spy(segments_df, *args):
        segment_counts.append(segments_df.count())
        return original_route(segments_df, *args)

    segment_counts = []
    original_route = repeats._route
    monkeypatch.setattr(repeats, "_route", route_spy)
    result_df = remove_repeats(
        make_documents_df(spark, ["=" * 3_000_000, "ab" * 1_500_000 + "c"])
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept_bytes") == [
        (0, b"="),
        (1, b"abc"),
    ]
    assert segment_counts[0] < 100


def test_duplicate_rows_get_same_result_and_null_id_is_ordered_last(spark):
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (5, other_text),
        (-3, "short"),
        (9, text),
    ]
    result_df = remove_repeats(table(spark, DOCS_SCHEMA, rows)).selectExpr(
        "doc_id", "string(kept_bytes)"
    )
    expected = [
        (None, ""),
        (-3, "short"),
        *sorted([(5, text), (5, text), (5, other_text)]),
        (9, ""),
    ]
    assert collect_sorted_rows(result_df) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()


def test_repeated_passages_query_matches_reference_on_stored_corpus(spark, data_root):
    doc_ids, texts = zip(
        *sorted(read_table_rows(data_root / "sf0.001", "documents", "doc_id text"))
    )
    expected = []
    for doc_id, text, (spans, kept_bytes) in zip(
        doc_ids, texts, reference_remove_repeats(texts, 100)
    ):
        n_bytes = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )
    assert (
        collect_sorted_rows(queries.repeated_passages(spark, f"{data_root}/sf0.001"))
        == expected
    )
