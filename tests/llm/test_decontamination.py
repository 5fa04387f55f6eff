"""Test the FM-index and benchmark contamination search against a brute-force scan."""

import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portolan import definitions
from portolan.llm import decontamination, queries
from portolan.llm.decontamination import decontaminate, find_contamination
from portolan.llm.fm_index import FmIndex
from tests.helpers import assert_tables_equal, collect_sorted_rows, table
from tests.llm.helpers import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text(1, 25)
BENCHMARK = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Où, ÇA 42?"),
    (3, "ha " * 12),
]
BENCHMARK += [(None, "nameless item"), (4, None), (5, "?!"), (6, "never seen anywhere")]


def reference_contamination(text: str | None) -> tuple[int, int, list[str]]:
    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK:
        n = min(len(tokenize(item_text)), 10)
        ngrams = [
            tokenize(item_text)[pos : pos + n]
            for pos in range(len(tokenize(item_text)) - n + 1)
        ]
        for pos in range(len(tokens) if n else 0):
            if tokens[pos : pos + n] in ngrams:
                matched_positions |= set(range(pos, pos + n))
                matched_ids.add(item_id)
    return len(tokens), len(matched_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=5), min_size=1, max_size=6
    ),
)
def test_fm_index_finds_all_occurrences(text, phrases):
    lengths = np.array([len(phrase) for phrase in phrases])
    symbols = np.array(
        [symbol if symbol in text else -1 for phrase in phrases for symbol in phrase]
    )
    matches = FmIndex(np.int32([*text, 0]), 4).find(
        symbols, np.cumsum(lengths) - lengths, lengths
    )
    candidates = [(i, pos) for i in range(len(phrases)) for pos in range(len(text))]
    expected = [
        (i, pos) for i, pos in candidates if text[pos : pos + lengths[i]] == phrases[i]
    ]
    assert sorted(zip(*matches)) == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 150, "shard_bytes": 200}], ids=str
)
def test_contamination_matches_reference_regardless_of_block_and_shard_size(
    spark, sizes
):
    words = QUESTION.split()
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(2, 30)} {QUESTION.upper().replace(' ', ' -- ')} {generate_text(3, 5000)}",
        " ".join(words[:9]),
        " ".join(words[9:18]),
        " ".join([*words[:10], "gap", *words[12:23]]),
        "où Ça 42 où ça 42 OÙ Ça 42 nameless item",
        "ha " * 3000,
    ]
    rows = [*enumerate(texts), (None, QUESTION), (7, QUESTION), (7, QUESTION)]
    docs_df = add_conflicting_columns(table(spark, DOCS_SCHEMA, rows), "spans", "N_HIT")
    actual = find_contamination(
        docs_df, table(spark, ITEMS_SCHEMA, BENCHMARK), **sizes
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.n_words, row.n_hit, row.item_ids) == reference_contamination(
            row.text
        )
        assert row["a.b"] == "mine"


def test_multi_block_benchmark_materializes_matches_without_text(spark, monkeypatch):
    def store_spy(df):
        stored_dfs.append(original_store(df))
        return stored_dfs[-1]

    stored_dfs = []
    original_store = decontamination.store
    monkeypatch.setattr(decontamination, "store", store_spy)
    docs_df = make_documents_df(
        spark, [QUESTION, *(generate_text(seed, 30) for seed in range(10, 40))]
    )
    result_df = find_contamination(
        docs_df, table(spark, ITEMS_SCHEMA, BENCHMARK), block_bytes=100
    )
    assert collect_sorted_rows(
        result_df.filter("n_hit > 0"), "n_words", "n_hit", "item_ids"
    ) == [reference_contamination(QUESTION)]
    assert stored_dfs and all(
        "text" not in df.columns and df.count() <= 1 for df in stored_dfs
    )


def test_decontaminate_removes_only_merged_spans(spark):
    texts = [f"Größe: {QUESTION} où Ça 42, the end", "clean  text\n", "", None]
    docs_df = add_conflicting_columns(make_documents_df(spark, texts), "spans")
    cleaned_df = decontaminate(docs_df, table(spark, ITEMS_SCHEMA, BENCHMARK))
    assert cleaned_df.columns == docs_df.columns
    expected = ["Größe: , the end", *texts[1:]]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert find_contamination(
        make_documents_df(spark, []), table(spark, ITEMS_SCHEMA, BENCHMARK)
    ).isEmpty()
    result_df = find_contamination(
        make_documents_df(spark, [QUESTION]), table(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_rows(result_df, "n_words", "n_hit", "item_ids") == [
        (25, 0, [])
    ]


def test_overlap_report_matches_sql_definition(spark, data_root):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_root}/sf0.001/{name}.parquet'"
            )
        expected = pa.table(
            connection.sql(definitions.build_statement("benchmark_overlap")).arrow()
        )
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(
        queries.benchmark_overlap(spark, f"{data_root}/sf0.001"), expected
    )
