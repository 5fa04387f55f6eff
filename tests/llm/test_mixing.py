"""Tests for source mixing: per-source targets, pivotal rounding and the resampled corpus."""

import math
import random
from collections import Counter

import numpy as np
from pytest import approx

from portolan.llm import mixing, queries
from tests.helpers import collect_sorted_rows, table
from tests.llm.helpers import add_conflicting_columns, write_table

DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_pivotal_rounding_preserves_total_and_is_unbiased():
    fractions = [0.3, 0.0, 0.9, 0.5, 0.0, 0.25, 0.6]
    sizes = [40, 7, 25, 9, 0, 8, 1]
    trials = np.random.default_rng(4).random((6000, len(sizes))).tolist()
    rounded = np.array(
        [mixing.pivotal_rounding(fractions, sizes, draws) for draws in trials]
    )
    assert rounded @ sizes == approx(np.dot(fractions, sizes))
    assert (rounded % 1 != 0).sum(axis=1).max() == 1
    assert rounded.mean(axis=0) == approx(fractions, abs=0.025)


def test_assigns_weights_in_code_point_order_and_redistributes_all_excess(
    spark, tmp_path
):
    sizes = {"B": 10, "a": 70, "b": 500, "é": 0, None: 420}
    rows = [
        (doc_id, "w " * size or None, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    data_dir = write_table(tmp_path, "documents", "doc_id text source", rows)
    actual = collect_sorted_rows(
        queries.source_mix(spark, data_dir), "doc_id", "source_size", "target", "taken"
    )
    targets = [30, 210, approx(760 / 3), 0, approx(2 * 760 / 3)]
    assert actual == list(
        zip(range(5), sizes.values(), targets, [30, 210, 500, 0, 420])
    )


def test_multi_level_rounding_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(5)
    sources = ["hot"] * 6 + ["a", "b", None, "unlisted"]
    rows = [
        (doc_id, "w\n" * rng.randint(0, 40), sources[doc_id % 10])
        for doc_id in range(400)
    ]
    weights_df = table(
        spark, WEIGHTS_SCHEMA, [("hot", 1.0), ("a", 1.0), ("b", 9.0), (None, 0.3)]
    )
    plans = [
        mixing.plan_mix(mixing.measure_sizes(docs_df), weights_df, fan_in=8).toPandas()
        for docs_df in (
            table(spark, DOCS_SCHEMA, rows),
            table(spark, DOCS_SCHEMA, rows[::-1]).repartition(7),
        )
    ]
    baseline, repartitioned = (plan.set_index("doc_id").sort_index() for plan in plans)
    assert list(baseline.index) == list(range(400)) and baseline.copies.equals(
        repartitioned.copies
    )
    by_source = baseline.assign(taken=baseline.copies * baseline["size"]).groupby(
        "source", dropna=False
    )
    assert (by_source.taken.sum() - by_source.target.max()).abs().max() <= 20
    assert by_source.target.max().sum() == approx(baseline["size"].sum())
    assert by_source.copies.max()[["b", "unlisted"]].tolist() == [3, 0]
    non_empty = baseline[baseline["size"] > 0]
    assert (non_empty.copies - non_empty.target / non_empty.source_size).abs().max() < 1


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, capping each source at 3x its size and redistributing the rest."""
    allocations = {
        name: budget * weights[name] / sum(map(weights.get, sizes)) for name in sizes
    }
    for name, size in sizes.items():
        if allocations[name] > 3 * size:
            remaining_sizes = {other: sizes[other] for other in sizes if other != name}
            return {name: 3 * size} | reference_targets(
                remaining_sizes, weights, budget - 3 * size
            )
    return allocations


def test_copy_counts_match_reference_tree_rounding(spark):
    rng = random.Random(6)
    weights = dict(zip("abcdef", [5, 2, 1] * 2))
    sources = rng.choices("abcdef", [1, 2, 30, 9, 3, 5], k=500)
    rows = [
        (doc_id, "w " * rng.randint(1, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    sizes_df = mixing.measure_sizes(table(spark, DOCS_SCHEMA, rows))
    plan_df = mixing.plan_mix(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, [5, 2, 1]), fan_in=8
    )
    docs = sorted(
        plan_df.selectExpr("*", "xxhash64(0, id, variant) AS ticket").collect(),
        key=lambda doc: (-doc["size"], doc.id),
    )
    source_sizes = Counter(doc.source for doc in docs for _ in range(doc["size"]))
    targets = reference_targets(source_sizes, weights, source_sizes.total())
    assert [doc.target for doc in docs] == approx([targets[doc.source] for doc in docs])

    copies = {doc: doc.target / source_sizes[doc.source] for doc in docs}
    for level in range(3):
        docs_by_node = {}
        for doc in (doc for doc in docs if level == 0 or copies[doc] % 1):
            leaf = doc.ticket % math.ceil(sources.count(doc.source) / 8)
            docs_by_node.setdefault((doc.source, leaf // 8**level), []).append(doc)
        for node_docs in docs_by_node.values():
            seed = [0, level, node_docs[0].id, node_docs[0].variant % 2**64]
            integer_parts, fractions = np.divmod([copies[doc] for doc in node_docs], 1)
            draws = np.random.default_rng(seed).random(len(node_docs))
            rounded = mixing.pivotal_rounding(
                fractions, [doc["size"] for doc in node_docs], draws
            )
            copies |= dict(zip(node_docs, integer_parts + rounded))
    assert [doc.copies for doc in docs] == [round(copies[doc]) for doc in docs]


def test_apply_mix_replicates_documents_and_preserves_input_columns(spark):
    long_text = "w " * 30_000
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", "s"),
        (2, "", "s"),
        (1, long_text, None),
    ]
    docs_df = add_conflicting_columns(
        table(spark, DOCS_SCHEMA, rows), "copies", "copy_no", "target"
    )
    sizes_df = mixing.measure_sizes(docs_df)
    mixed_df = mixing.apply_mix(
        docs_df, mixing.plan_mix(sizes_df, mixing.assign_cyclic_weights(sizes_df, [1]))
    )
    assert mixed_df.columns == docs_df.columns
    expected = [(doc_id, "s", copy_no) for doc_id in (None, 1) for copy_no in (1, 2, 3)]
    assert set(collect_sorted_rows(mixed_df, "doc_id", "source", "copy_no")) == {
        *expected,
        (1, None, 1),
    }
    assert collect_sorted_rows(mixed_df, "copies") == [("mine",)] * 7


def test_handles_empty_input(spark, tmp_path):
    data_dir = write_table(tmp_path, "documents", "doc_id text source", [])
    assert queries.source_mix(spark, data_dir).isEmpty()
