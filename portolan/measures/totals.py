"""Yearly flow totals in a single additive table that supports incremental updates and retractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.measures.periods import MIN_SHIPMENT, YearlyTotals, Years

# The source columns for ``country`` and ``item`` at each grain.
GRAINS = {
    "exports_by_product": ("origin", "cmd"),
    "imports_by_product": ("destination", "cmd"),
    "exports_by_partner": ("origin", "destination"),
}
TOTAL_KEY = ("yr", "grain", "country", "item")
METRIC_COLUMNS = ("trade_value", "flows", "large_flows")
TOTAL_SCHEMA = "yr int, grain string, country bigint, item bigint, " + ", ".join(
    f"{name} bigint" for name in METRIC_COLUMNS
)


def flows_to_totals(flows: DataFrame) -> DataFrame:
    """Expand each positive-value flow into one row per grain, ready for `aggregate_totals`."""
    stack_args = ", ".join(
        f"'{name}', {country}, {item}" for name, (country, item) in GRAINS.items()
    )
    return flows.filter("trade_value > 0").selectExpr(
        "yr",
        f"stack({len(GRAINS)}, {stack_args}) AS (grain, country, item)",
        "trade_value",
        "1L AS flows",
        f"bigint(trade_value > {MIN_SHIPMENT}) AS large_flows",
    )


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate the metric columns to produce rows that retract ``totals``."""
    return totals.withColumns({name: -F.col(name) for name in METRIC_COLUMNS})


def aggregate_totals(totals: DataFrame) -> DataFrame:
    """Sum the metrics per key, dropping keys with no remaining flows."""
    sum_exprs = (F.sum(name).alias(name) for name in METRIC_COLUMNS)
    return totals.groupBy(*TOTAL_KEY).agg(*sum_exprs).filter("flows > 0")


def split_by_grain(totals: DataFrame, years: Years) -> YearlyTotals:
    """Split the table into the `YearlyTotals` used by the labels and measures.

    ``years`` must cover all flows, regardless of their value.
    """

    def select_grain(grain: str) -> DataFrame:
        column_mapping = dict(zip(("country", "item"), GRAINS[grain]))
        return (
            totals.filter(F.col("grain") == grain)
            .drop("grain")
            .withColumnsRenamed(column_mapping)
        )

    return YearlyTotals(*map(select_grain, GRAINS), years)
