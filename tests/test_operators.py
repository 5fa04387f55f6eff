"""Test the general-purpose operators against brute-force reference results."""

import numpy as np
import pyarrow as pa
import pytest

from portolan.operators import graph, keys, matrices, ordering, sizing
from portolan.operators.binning import with_bin
from portolan.operators.bloom import KeyBloomFilter
from portolan.operators.cogroup import cogroup_blocks
from portolan.operators.components import connected_components
from portolan.operators.nearest import nearest_by_cosine
from portolan.operators.runs import build_bitmaps, find_consecutive_runs
from portolan.operators.skew import salted_join
from portolan.operators.together import run_concurrently
from tests.helpers import collect_sorted_rows, table


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("cuts", [[], [5.0], [-9.0, 0.5, 2.0, 5.0, 7.25, 99.0]])
def test_running_totals_with_skewed_value_and_null_group(spark, cuts, descending):
    rng = np.random.default_rng(1)
    rows = [
        (n, [None, "a", "b"][n % 3], 5.0 if n % 2 else float(rng.integers(12)), n % 4)
        for n in range(200)
    ]
    df = table(spark, "n int, name string, value double, weight int", rows)
    weights = {"rows": "1", "mass": "weight"}
    totals_df = ordering.with_running_totals(
        df, ["name"], "value", weights, cuts, descending=descending
    )
    actual = totals_df.collect()
    assert sorted(row.n for row in actual) == list(range(200))
    for row in actual:
        group = [(value, weight) for _, name, value, weight in rows if name == row.name]
        preceding = [
            w for v, w in group if (v > row.value if descending else v < row.value)
        ]
        tied = [w for v, w in group if v == row.value]
        assert row[4:7] == (len(preceding), len(tied), len(group))
        assert row[7:] == (sum(preceding), sum(tied), sum(w for _, w in group))


def test_cut_points_split_only_large_groups_and_bound_slice_size(spark, setting):
    df = spark.range(20_000).selectExpr(
        "id % 2 AS half", "if(id % 3 = 0, 7, id * id) AS value"
    )
    assert ordering.cut_points(df, ["half"], "value") == []
    setting(ordering.SLICE_ROWS_SETTING, 1000)
    cuts = ordering.cut_points(df, ["half"], "value")
    assert 7 in cuts
    values = [n * n for n in range(20_000) if n % 3]
    assert np.bincount(np.searchsorted(cuts, values)).max() < 2000


def test_bin_index_is_odd_on_cut_points_and_even_between_them(spark):
    df = spark.range(7).selectExpr("id", "array(1, 3, 4) AS cuts")
    assert collect_sorted_rows(with_bin(df, "bin", "cuts", "id", 3), "bin") == [
        (n,) for n in (0, 1, 2, 3, 5, 6, 6)
    ]


def test_keep_latest_by_key_returns_whole_row_including_nulls(spark):
    df = table(
        spark, "k int, n int, v string", [(1, 1, "old"), (1, 2, None), (None, 3, "x")]
    )
    assert collect_sorted_rows(keys.keep_latest_by_key(df, ["k"], "n")) == [
        (None, 3, "x"),
        (1, 2, None),
    ]


def test_counts_duplicate_and_orphan_keys(spark):
    df = table(spark, "k int", [(1,), (1,), (2,), (3,)])
    assert collect_sorted_rows(keys.find_duplicate_keys(df, ["k"])) == [(1, 2)]
    reference_df = table(spark, "code int", [(2,), (2,)])
    assert collect_sorted_rows(keys.find_orphan_keys(df, ["k"], reference_df)) == [
        (1, 2),
        (3, 1),
    ]


def test_sample_by_key_is_independent_of_input_order(spark):
    df = spark.range(500)
    sample = collect_sorted_rows(keys.sample_by_key(df, ["id"], 20, seed=1))
    assert len(sample) == 20
    assert sample == collect_sorted_rows(
        keys.sample_by_key(df.repartition(7), ["id"], 20, seed=1)
    )
    assert sample == collect_sorted_rows(
        keys.sample_by_key(df, ["id"], 20, seed=1, population=500)
    )
    assert sample != collect_sorted_rows(keys.sample_by_key(df, ["id"], 20, seed=2))


def test_only_small_tables_are_broadcast_or_collected(spark):
    df = spark.range(10)
    materialized_df, broadcast_df = (
        sizing.broadcast_if_small(df, max_rows) for max_rows in (9, 10)
    )
    assert materialized_df.inputFiles() and not broadcast_df.inputFiles()
    assert (
        collect_sorted_rows(materialized_df)
        == collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(df)
    )
    with pytest.raises(ValueError, match="at most 9 rows"):
        sizing.collect_small(df, 9)


def test_run_concurrently_propagates_job_failure(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.mark.parametrize("fan_in", [2, matrices.FAN_IN])
def test_partial_gram_matrices_sum_to_matrix_product(spark, fan_in):
    rng = np.random.default_rng(2)
    dense = rng.random((60, 9)) * (rng.random((60, 9)) < 0.15)
    entries = [
        (0, 10 * int(m), int(i), dense[i, m]) for i, m in zip(*np.nonzero(dense))
    ]
    df = table(spark, "g int, member bigint, item bigint, value double", entries)
    vectors_df = matrices.build_item_vectors(df, ["g"], "member", "item", "value")
    partials_df = matrices.partial_gram_matrices(vectors_df, ["g"])
    total_df = matrices.sum_matrices(
        partials_df, ["g"], matrices.as_part, matrices.PARTIAL_MATRIX_SCHEMA, fan_in
    )
    (row,) = total_df.collect()
    assert row.members == list(range(0, 90, 10))
    np.testing.assert_allclose(np.reshape(row.cells, (9, 9)), dense.T @ dense)


def test_hop_distances_and_components_of_chain_cycle_and_isolated_node(spark):
    chain = [("g", n + 1, n) for n in range(4)]
    cycle = [("g", 10, 11), ("g", 11, 12), ("g", 12, 10), ("g", 10, 10), ("h", 0, 4)]
    isolated = [("g", 20, 20)]
    edges_df = table(
        spark,
        "name string, origin bigint, destination bigint",
        chain + cycle + isolated,
    )
    adjacency_df = graph.build_neighbourhoods(edges_df, "name")
    hops_df = graph.compute_hop_distances(adjacency_df, "name")
    expected = [("g", a, b, abs(a - b)) for a in range(5) for b in range(5)]
    expected += [("g", a, b, int(a != b)) for a in (10, 11, 12) for b in (10, 11, 12)]
    expected += [("g", 20, 20, 0)] + [
        ("h", a, b, int(a != b)) for a in (0, 4) for b in (0, 4)
    ]
    assert collect_sorted_rows(hops_df) == expected
    components_df = graph.summarize_components(adjacency_df, "name").where(
        "name = 'g' AND code IN (3, 11, 20)"
    )
    assert collect_sorted_rows(components_df) == [
        ("g", 3, 0, 5, 2),
        ("g", 11, 10, 3, 2),
        ("g", 20, 20, 1, 0),
    ]


def test_connected_components_of_long_permuted_chain_and_large_star(spark):
    chain = np.random.default_rng(4).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((1500, n) for n in range(1000, 2000)),
        (7000, 7000),
    ]
    actual = collect_sorted_rows(
        connected_components(table(spark, "a bigint, b bigint", edges))
    )
    assert actual == [(n, 0) for n in range(200)] + [
        (n, 1000) for n in range(1000, 2000)
    ]


def test_salted_join_spreads_skewed_key_across_tasks(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(3000).selectExpr("id", "greatest(id, 2899) AS key")
    key_counts_df = df.groupBy("key").count().where("key < 2999")
    joined_df = salted_join(df, key_counts_df, "key", "count", ["id"], "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(key_counts_df, "key", "left")
    )
    task_sizes_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(collect_sorted_rows(task_sizes_df, "count")) < (1800,)


@pytest.mark.parametrize("block_rows", [5000, 150])
def test_nearest_neighbours_when_one_third_of_vectors_are_parallel(spark, block_rows):
    rng = np.random.default_rng(3)
    dense = rng.lognormal(0, 1.5, (900, 30)) * (rng.random((900, 30)) < 0.25)
    dense[np.arange(900), rng.integers(29, size=900)] += 0.1
    dense[::3] = np.eye(30)[0] * rng.random((300, 1))
    dense[:, 29], dense[1] = 0, np.eye(30)[29]
    rows = [(n, np.flatnonzero(row), row[row > 0]) for n, row in enumerate(dense)]
    vectors_df = table(
        spark, "id bigint, members array<bigint>, values array<double>", rows
    )
    actual = (
        nearest_by_cosine(vectors_df, 5, block_rows=block_rows)
        .orderBy("id", "place")
        .toPandas()
    )

    unit_vectors = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(900)
    np.testing.assert_allclose(actual.similarity, cosines[actual.id, actual.other_id])
    assert 1 not in set(actual.id)
    assert not actual.duplicated(["id", "other_id"]).any()
    fifth_best = np.sort(cosines, axis=1)[:, -5]
    assert (actual.similarity >= fifth_best[actual.id] - 1e-9).sum() >= 0.92 * 5 * 899
    assert list(actual[actual.id == 600].other_id) == [0, 3, 6, 9, 12]


def test_explode_along_axis_repeats_rows_for_each_value(spark):
    exploded_df = sizing.explode_along_axis(
        spark.range(2), spark.range(3).toDF("n"), "n"
    )
    assert collect_sorted_rows(exploded_df) == [
        (row, n) for row in range(2) for n in range(3)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr(
        "id % 1000 AS a", "nullif(id div 1000, 0) AS b", "id"
    )
    bloom_filter = KeyBloomFilter.of(df.where("id < 20000").select("a", "b"), 20_000)
    match_counts = (
        bloom_filter.sift(df, ["a", "b"])
        .selectExpr("count_if(id < 20000)", "count(*)")
        .first()
    )
    assert match_counts[0] == 20_000 and match_counts[1] < 20_400
    flagged_df = bloom_filter.mark(df, ["a", "b"], "passes")
    assert flagged_df.columns == [*df.columns, "passes"]
    assert tuple(flagged_df.selectExpr("count_if(passes)", "count(*)").first()) == (
        match_counts[1],
        200_000,
    )


def test_consecutive_runs_span_bitmap_words_and_end_at_gaps(spark):
    rng = np.random.default_rng(5)
    number_sets = {
        "sparse": set(np.flatnonzero(rng.random(2000) < 0.3).tolist()),
        "dense": set((np.flatnonzero(rng.random(20_000) < 0.99) - 10_000).tolist()),
        "borders": {0, 59, 60, 119, *range(180, 360), 361, 10**17},
        None: {7},
    }
    rows = [
        (name, number)
        for name, numbers in number_sets.items()
        for number in [*numbers, *numbers, None]
    ]
    bitmaps_df = build_bitmaps(
        table(spark, "name string, number bigint", rows), ["name"], "number"
    )
    expected = {
        (name, first, last)
        for name, numbers in number_sets.items()
        for first, last in zip(
            *(sorted(n for n in numbers if n + step not in numbers) for step in (-1, 1))
        )
    }
    actual = collect_sorted_rows(find_consecutive_runs(bitmaps_df, ["name"]))
    assert set(actual) == expected and len(actual) == len(expected)


@pytest.mark.parametrize("values", [[7, 9], [7, 8, 9, 10, 11]])
def test_cogroup_pairs_each_block_with_all_side_rows_for_its_key(
    spark, setting, capsys, values
):
    def add_total(total, batch):
        yield batch.append_column("total", pa.repeat(total, len(batch)))

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    df = table(spark, "k int, n int", [(7 if n else 9, n) for n in range(60)])
    side_df = table(
        spark, "k int, v int", [(k, v) for k in (7, 8) for v in range(k * 2)]
    )
    cogroup_args = (
        lambda side_table: sum(side_table["v"].to_pylist()),
        add_total,
        "k int, n int, total bigint",
    )
    result_df = cogroup_blocks(df, side_df, ("k", values), "n", *cogroup_args)
    assert collect_sorted_rows(result_df) == [(7, n, 91) for n in range(1, 60)]
    assert result_df.selectExpr("spark_partition_id()").distinct().count() == -(
        -4 // len(values)
    )
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
