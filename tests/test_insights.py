"""Tests of complexity, market reach and product similarity against reference implementations."""

from itertools import product

import numpy as np
import pandas as pd
from pytest import approx

from portolan import definitions
from portolan.insights import peers, queries
from portolan.insights.complexity import compute_complexity_scores
from portolan.insights.diversity import estimate_market_reach
from portolan.measures.periods import Periods
from tests.helpers import run_sql_definition, collect_sorted_rows, sql, table


def reference_reflections(links: pd.DataFrame) -> pd.DataFrame:
    """Run the method of reflections for one period, alternating country and product averages."""

    def z_scores(values: pd.Series) -> pd.Series:
        std = values.std(ddof=0)
        return values * 0.0 if std < 1e-12 else (values - values.mean()) / std

    matrix = pd.crosstab(links.origin, links.cmd)
    diversity = matrix.sum(axis=1)
    ubiquity = matrix.sum()
    iterations = [(z_scores(diversity), z_scores(ubiquity))]
    for _ in range(19):
        country_scores, product_scores = iterations[-1]
        means = matrix @ product_scores / diversity, country_scores @ matrix / ubiquity
        iterations.append(tuple(map(z_scores, means)))
    metrics_by_kind = {
        "country": (diversity, iterations[18][0]),
        "product": (ubiquity, iterations[19][1]),
    }
    return pd.concat(
        {kind: pd.concat(metrics, axis=1) for kind, metrics in metrics_by_kind.items()}
    )


def assert_reflections_match(actual, links: pd.DataFrame) -> None:
    expected = pd.concat(
        {yr: reference_reflections(group) for yr, group in links.groupby("end_yr")}
    )
    actual = actual.toPandas().set_index(["end_yr", "kind", "code"]).sort_index()
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(actual.to_numpy(), expected.to_numpy(), atol=1e-8)


def test_complexity_matches_reference_on_medium_dataset(spark, medium_dir):
    statement = f"SELECT end_yr, origin, cmd FROM ({definitions.build_statement('period_advantage')})"
    links = sql(f"{statement} WHERE has_advantage", medium_dir).to_pandas()
    assert_reflections_match(queries.complexity_reflections(spark, medium_dir), links)


def test_complexity_matches_reference_on_symmetric_and_disconnected_graphs(spark):
    cycle_links = [(1, n, (n + step) % 3) for n in range(3) for step in (0, 1)]
    disconnected_links = [(2, 1, 1), (2, 1, 2), (2, 2, 3)]
    rows = [*cycle_links, *disconnected_links, (3, 5, 5)]
    links_df = table(spark, "end_yr int, origin bigint, cmd bigint", rows)
    advantage_df = links_df.selectExpr("*", "true AS has_advantage")
    assert_reflections_match(
        compute_complexity_scores(advantage_df), links_df.toPandas()
    )


def test_market_reach_is_within_tolerance_of_exact_counts(spark, medium_dir):
    count_exprs = "count(*), count(DISTINCT cmd), count(DISTINCT (cmd, destination))"
    flows_sql = definitions.build_statement("period_flows")
    statement = f"SELECT end_yr, origin, {count_exprs} FROM ({flows_sql}) GROUP BY ALL ORDER BY ALL"
    exact = sql(statement, medium_dir).to_pandas()
    actual = np.array(
        collect_sorted_rows(queries.approx_market_reach(spark, medium_dir))
    )
    np.testing.assert_array_equal(actual[:, :3], exact.to_numpy()[:, :3])
    np.testing.assert_allclose(actual[:, 3:], exact.to_numpy()[:, 3:], rtol=0.04)


def test_market_reach_for_large_small_and_negative_value_exporters(spark):
    large_exporter_df = spark.range(120_000).selectExpr(
        "1L", "id % 3", "id div 6", "int(2013 + id % 2)", "5L"
    )
    edge_cases_df = table(
        spark,
        "trade_flows",
        [(2, 2, 7, 2015, 1), (3, 1, 7, 2015, -1), (4, 1, 7, 2012, 1)],
    )
    large_row, small_row = collect_sorted_rows(
        estimate_market_reach(edge_cases_df.union(large_exporter_df), Periods([2015]))
    )
    assert large_row == (
        2015,
        1,
        120_000,
        approx(20_000, rel=0.03),
        approx(60_000, rel=0.03),
    )
    assert small_row == (2015, 2, 1, 1, 1)


def test_similar_products_top_five_recall_is_at_least_90_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rca = (
        run_sql_definition("rca_by_period", data_dir)
        .to_pandas()
        .query("end_yr == 2015")
    )
    vectors = rca.pivot(index="cmd", columns="origin", values="rca").fillna(0)
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    actual = (
        queries.approx_similar_products(spark, data_dir)
        .orderBy("cmd", "place")
        .toPandas()
    )
    hits = 0
    for cmd, cosines in (unit_vectors @ unit_vectors.T).items():
        neighbours = actual[actual.cmd == cmd]
        assert list(neighbours.place) == [1, 2, 3, 4, 5]
        assert neighbours.similarity.round(9).is_monotonic_decreasing
        np.testing.assert_allclose(neighbours.similarity, cosines[neighbours.other_cmd])
        hits += neighbours.other_cmd.isin(cosines.drop(cmd).nlargest(5).index).sum()
    assert hits >= 0.9 * 5 * len(unit_vectors)


def test_peer_income_bounds_are_inclusive_across_bands(spark):
    geometric_incomes = [1.07**n for n in range(60)]
    incomes = dict(
        enumerate([0.0, -1.0, None, *geometric_incomes, 100, 150, 250, 250.1])
    )
    incomes_df = table(spark, "origin int, income_per_head double", incomes.items())
    positive_incomes = {
        code: income for code, income in incomes.items() if income and income > 0
    }
    pairs = product(positive_incomes.items(), repeat=2)
    expected = [
        (a, b)
        for (a, income_a), (b, income_b) in pairs
        if 1.5 * income_a <= income_b <= 2.5 * income_a
    ]
    assert collect_sorted_rows(peers.find_richer_peers(incomes_df)) == expected
