"""Test exports and revealed comparative advantage (RCA) derived from yearly totals."""

from portolan.measures.advantage import compute_rca
from portolan.measures.periods import Periods, PeriodTrade, YearlyTotals
from tests.helpers import collect_sorted_rows, measure_job_io


def test_rca_for_additional_periods_does_not_reshuffle_products(spark):
    flows_df = spark.range(0, 6000, 1, 2).selectExpr(
        "id % 3 AS origin",
        "id % 2 AS destination",
        "id div 6 AS cmd",
        "array(2000, 2001, 2002, 2004, 2009)[pmod(hash(id), 5)] AS yr",
        "pmod(xxhash64(id), 500) - 50 AS trade_value",
    )
    totals = YearlyTotals.of(flows_df)
    periods = Periods([2002, 2004, 2008])
    actual = []
    totals.within(totals.years.rolling(1)).exports().count()
    trade = totals.within(periods)
    io_metrics = measure_job_io(
        spark, lambda: actual.extend(collect_sorted_rows(compute_rca(trade)))
    )
    assert io_metrics["shuffled_rows"] < 100
    assert actual == collect_sorted_rows(compute_rca(PeriodTrade(flows_df, periods)))
    many_periods = Periods(range(1990, 2020))
    assert collect_sorted_rows(
        totals.within(many_periods).exporters
    ) == collect_sorted_rows(PeriodTrade(flows_df, many_periods).exporters)
