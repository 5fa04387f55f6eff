"""Tests for RCA, shares, proximity and ranks, using flows small enough to verify by hand."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from portolan.measures import proximity, queries, shares
from portolan.measures.advantage import compute_rca
from portolan.measures.neighbours import build_neighbour_lists
from portolan.measures.periods import Periods, PeriodTrade, Years
from portolan.warehouse.countries import COUNTRY_SCHEMA
from tests.helpers import (
    assert_tables_equal,
    run_sql_definition,
    collect_sorted_rows,
    table,
)


def make_period_trade(spark, flows) -> PeriodTrade:
    """Build a single-year PeriodTrade from (origin, destination, product, value) tuples."""
    rows = [
        (origin, destination, cmd, 2015, value)
        for origin, destination, cmd, value in flows
    ]
    return PeriodTrade(table(spark, "trade_flows", rows), Periods([2015], length=1))


def make_countries_df(spark, locations):
    rows = [
        {"code": code, "latitude": lat, "longitude": lon}
        for code, lat, lon in locations
    ]
    return table(spark, COUNTRY_SCHEMA, rows)


def test_periods_span_empty_and_negative_only_years(spark):
    values_by_year = {2000: -5, 2004: 7, 2005: 1}
    flows_df = table(
        spark,
        "trade_flows",
        [(1, 2, 3, yr, value) for yr, value in values_by_year.items()],
    )
    years = Years.of(flows_df)
    assert (years.span, years.rolling().end_years) == (
        range(2000, 2006),
        [2002, 2004, 2005],
    )
    rca_df = compute_rca(PeriodTrade.rolling(flows_df))
    assert collect_sorted_rows(rca_df, "end_yr", "trade_value", "rca") == [
        (2004, 7, 1.0),
        (2005, 8, 1.0),
    ]


def test_has_advantage_is_exact_beyond_double_precision(spark):
    large_value = 3 * 10**18
    equal_flows = [(origin, 9, cmd, large_value) for origin in (1, 2) for cmd in (1, 2)]
    assert (
        collect_sorted_rows(
            compute_rca(make_period_trade(spark, equal_flows)), "has_advantage"
        )
        == [(True,)] * 4
    )
    perturbed_rca_df = compute_rca(
        make_period_trade(spark, [*equal_flows, (1, 8, 1, 1)])
    )
    assert collect_sorted_rows(
        perturbed_rca_df.where("has_advantage"), "origin", "cmd"
    ) == [(1, 1), (2, 2)]


def test_intensity_is_not_symmetric(spark):
    trade = make_period_trade(
        spark, [(1, 2, 0, 5), (1, 3, 0, 5), (2, 1, 0, 7), (3, 4, 0, 2)]
    )
    actual = {
        (o, d): value
        for _, o, d, value in collect_sorted_rows(proximity.compute_intensities(trade))
    }
    expected_nonzero = {
        (1, 2): 12 / 17,
        (1, 3): 0.5,
        (2, 1): 1,
        (3, 1): 5 / 7,
        (3, 4): 1,
        (4, 3): 2 / 7,
    }
    assert actual == approx(
        {(o, d): 0 for o in range(1, 5) for d in range(1, 5)} | expected_nonzero
    )


@pytest.mark.parametrize(
    ("pooled", "expected"), [(False, (1, 1)), (True, (5 / 12, 7 / 12))]
)
def test_import_shares_of_non_exporters(spark, pooled, expected):
    trade = make_period_trade(spark, [(1, 2, 0, 5), (1, 8, 0, 5), (2, 9, 0, 7)])
    actual = collect_sorted_rows(
        shares.compute_product_shares(trade, pool_non_exporters=pooled),
        "country",
        "share",
    )
    assert actual == [(1, None), (2, 1), (8, expected[0]), (9, expected[1])]


def test_country_without_imports_has_no_import_similarity(spark):
    trade = make_period_trade(spark, [(1, 2, 10, 3), (1, 2, 11, 4), (1, 3, 10, 9)])
    pairs = collect_sorted_rows(
        proximity.compute_similarities(trade, ["imports"]).drop("end_yr", "measure")
    )
    assert len(pairs) == 9
    assert [pair for pair in pairs if pair[2]] == [
        (2, 3, approx(0.6)),
        (3, 2, approx(0.6)),
    ]


def test_capital_distances_and_neighbour_order(spark):
    trade = make_period_trade(spark, [(origin, 9, 0, 1) for origin in (1, 2, 3, 4, 5)])
    countries_df = make_countries_df(
        spark, [(1, 0.0, 0.0), (2, 0.0, 90.0), (3, 10.0, None), (4, 0.0, 180.0)]
    )
    distances_km = {
        (o, d): value
        for _, o, d, value in collect_sorted_rows(
            proximity.compute_capital_distances(trade, countries_df)
        )
    }
    assert [distances_km[1, d] for d in (1, 2, 3, 4)] == approx(
        [0, 10018.696, 40000, 20037.392]
    )
    assert len(distances_km) == 16 and distances_km[3, 3] == 40000
    weights_df = proximity.compute_proximities(trade, countries_df).where(
        "measure = 'distance' AND origin = 1"
    )
    assert build_neighbour_lists(weights_df).first().neighbours == [1, 2, 4, 3]
    assert build_neighbour_lists(
        weights_df, heaviest_first=True
    ).first().neighbours == [3, 4, 2, 1]


def _assert_close_and_ordered(ranks) -> None:
    assert (ranks.scaled_rank - ranks.exact).abs().max() <= 0.01
    assert ranks.scaled_rank.between(0, 1).all()
    diffs = (
        ranks.sort_values("rca")
        .groupby(["end_yr", "origin"])[["rca", "scaled_rank"]]
        .diff()
    )
    assert not (diffs.scaled_rank < 0).any()
    assert not diffs.scaled_rank[diffs.rca == 0].any()


def test_advantage_matrix_pivots_latest_period(spark, rough_dir):
    rca = (
        run_sql_definition("rca_by_period", rough_dir)
        .to_pandas()
        .query("end_yr == 2015")
    )
    expected = (
        rca.pivot(index="cmd", columns="origin", values="rca")
        .fillna(0)
        .add_prefix("rca_")
    )
    assert_tables_equal(
        queries.advantage_matrix(spark, rough_dir), pa.table(expected.reset_index())
    )
