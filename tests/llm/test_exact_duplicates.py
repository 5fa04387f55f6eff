"""Test exact deduplication against a dict-based reference, and that prefiltering avoids full hashes."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from portolan.llm import queries
from portolan.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from portolan.operators import bloom
from tests.helpers import assert_tables_equal, collect_sorted_rows, table
from tests.llm.helpers import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    run_sql_definition_on_documents,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    write_table,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
LONG_TEXT = "ab " * 700_000
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One", "one ", "é", "é", "xy"]),
    *[(30, LONG_TEXT + "x"), (31, LONG_TEXT + "y"), (-32, LONG_TEXT + "x")],
    *[(40, "tie"), (40, "tie"), (39, "tie"), (40, "same id, other text")],
    *[(None, "tie"), (None, "no id"), (None, "no id"), (None, None)],
]


def reference_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    results = []
    for ids in ids_by_text.values():
        keep_id = max(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        results += [
            (member_id, keep_id, len(ids), member_id == keep_id) for member_id in ids
        ]
    return sorted(results, key=repr)


@pytest.mark.parametrize("max_blocks", [bloom.MAX_BLOCKS, 1])
def test_groups_match_reference_regardless_of_bloom_filter_size(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    rows = ROWS + [
        (100 + i, generate_text(i % 700, 8) if i % 3 else "hot") for i in range(2000)
    ]
    groups_df = find_exact_duplicates(table(spark, DOCS_SCHEMA, rows).repartition(5))
    assert sorted(
        collect_sorted_rows(groups_df, *RESULT_COLUMNS), key=repr
    ) == reference_exact_duplicates(rows)


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark):
    base_text = generate_text(1, 100)
    texts = [
        base_text,
        f"a{base_text}",
        f"b{base_text}",
        f"{base_text} 1",
        f"{base_text} 2",
        f"{base_text} 2",
    ]
    groups_df = find_exact_duplicates(make_documents_df(spark, texts))
    actual = collect_sorted_rows(groups_df, "doc_id", "hashed", "group_size")
    assert [row[1:] for row in actual] == [(False, 1)] * 3 + [
        (True, 1),
        (True, 2),
        (True, 2),
    ]


def test_existing_columns_can_be_used_as_prefilter_keys(spark):
    rows = [
        (1, "ab", 2),
        (2, "ab", 2),
        (3, "cd", 2),
        (4, "abc", 3),
        (5, None, None),
        (6, "", None),
    ]
    groups_df = find_exact_duplicates(
        table(spark, f"{DOCS_SCHEMA}, n_chars int", rows), [F.col("n_chars")]
    )
    assert sorted(
        collect_sorted_rows(groups_df, *RESULT_COLUMNS), key=repr
    ) == reference_exact_duplicates([row[:2] for row in rows])
    assert collect_sorted_rows(groups_df.filter("NOT hashed"), "doc_id") == [(4,)]


def test_preserves_input_columns_unless_overwritten_by_result_columns(spark):
    docs_df = add_conflicting_columns(
        table(spark, DOCS_SCHEMA, ROWS), "kept", "digest", "probe0", "content", "_block"
    )
    groups_df = find_exact_duplicates(docs_df)
    assert sorted(
        collect_sorted_rows(groups_df, *RESULT_COLUMNS), key=repr
    ) == reference_exact_duplicates(ROWS)
    assert set(collect_sorted_rows(groups_df, "digest", "row", "`a.b`", "_block")) == {
        ("mine",) * 4
    }

    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    deduplicated_rows = collect_sorted_rows(deduplicated_df, "doc_id", "text")
    assert sorted(text or "" for _, text in deduplicated_rows) == sorted(
        {text or "" for _, text in ROWS}
    )
    assert {(40, "tie"), (None, "no id"), (30, LONG_TEXT + "x"), (7, "")} <= set(
        deduplicated_rows
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_sql_definition(spark, medium_dir, tmp_path):
    for data_dir in (
        medium_dir,
        write_table(tmp_path, "documents", "doc_id text", ROWS),
    ):
        expected = run_sql_definition_on_documents("exact_duplicate_groups", data_dir)
        assert_tables_equal(queries.exact_duplicate_groups(spark, data_dir), expected)
