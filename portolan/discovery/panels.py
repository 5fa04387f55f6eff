"""Presence panels: in which years a country exports, imports or has an advantage in a product.

A panel has one row per listed country and product. Its ``history`` is a bit string with one digit
per year, such as '000110111', which is cheap to shuffle and can be searched for runs directly.
"""

from dataclasses import dataclass
from itertools import batched
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.measures.advantage import compute_rca
from portolan.measures.periods import MIN_SHIPMENT, PeriodTrade, YearlyTotals, Years
from portolan.operators.sizing import explode_along_axis

_YEARS_PER_WORD = 63


def filter_significant_flows(flows: DataFrame) -> DataFrame:
    """Keep the flows that are large enough to show that a country trades a product."""
    return flows.filter(f"trade_value > {MIN_SHIPMENT}")


@dataclass(frozen=True)
class PresencePanels:
    """Builds presence panels from a fact table for every listed country and product ``code``.

    Advantages are computed from the table's ``yearly`` totals, if provided.
    """

    flows: DataFrame
    countries: DataFrame
    products: DataFrame
    years: Years
    yearly: YearlyTotals | None = None

    @classmethod
    def of(cls, flows: DataFrame, countries: DataFrame, products: DataFrame) -> Self:
        """Create an instance with the year range inferred from the flows."""
        return cls(flows, countries, products, Years.of(flows))

    def exports(self) -> DataFrame:
        """Build the panel of years in which each ``origin`` exported a product."""
        return self._panel(filter_significant_flows(self.flows), "origin")

    def imports(self) -> DataFrame:
        """Build the panel of years in which each ``destination`` imported a product."""
        return self._panel(filter_significant_flows(self.flows), "destination")

    def advantages(self) -> DataFrame:
        """Build the panel of revealed comparative advantage for each ``origin`` and product."""
        trade = PeriodTrade(self.flows, self.years.rolling(length=1), self.yearly)
        advantages = (
            compute_rca(trade).filter("has_advantage").withColumnRenamed("end_yr", "yr")
        )
        return self._panel(advantages, "origin")

    def as_flags(self, panel: DataFrame) -> DataFrame:
        """Replace a panel's ``history`` with ``first_yr`` and an array of yearly ``flags``."""
        span = self.years.span
        flags_expr = "cast(split(history, '') AS array<int>) AS flags"
        flags_df = panel.selectExpr(
            "* EXCEPT (history)", f"{span.start} AS first_yr", flags_expr
        )
        return flags_df if span else flags_df.limit(0)

    def _panel(self, presence_df: DataFrame, country_col: str) -> DataFrame:
        """Build the ``history`` of every listed country and product from its years of presence.

        Years are aggregated into bitmasks, so any number of flows reduces to one row per pair
        before the shuffle. The listed pairs are unioned into the same aggregation with a null year.
        """
        grid = explode_along_axis(
            self.products.selectExpr("code AS cmd"), self.countries, "code"
        )
        combined = presence_df.select(country_col, "cmd", "yr").union(
            grid.selectExpr("code", "cmd", "NULL")
        )
        bit_strings = []
        for chunk in batched(self.years.span, _YEARS_PER_WORD):
            bit = f"if(yr BETWEEN {chunk[0]} AND {chunk[-1]}, shiftleft(1L, {chunk[-1]} - yr), 0)"
            bit_strings.append(f"lpad(bin(bit_or({bit})), {len(chunk)}, '0')")
        history = F.expr(f"concat({', '.join(bit_strings)}) AS history")
        pairs = combined.groupBy(country_col, "cmd").agg(
            F.expr("any(yr IS NULL) AS listed"), history
        )
        return pairs.filter("listed").drop("listed")


def find_export_spells(flows: DataFrame) -> DataFrame:
    """Find every run of consecutive years in which an origin exports a product."""
    years = Years.of(flows).span
    export_years = (
        filter_significant_flows(flows)
        .groupBy("cmd", "origin")
        .agg(F.expr("collect_set(yr) AS seen"))
    )
    return (
        export_years.selectExpr(
            "origin",
            "cmd",
            "sort_array(filter(seen, yr -> NOT array_contains(seen, yr - 1))) AS starts",
            "sort_array(filter(seen, yr -> NOT array_contains(seen, yr + 1))) AS ends",
            "zip_with(starts, ends, (start, end) -> end - start + 1) AS lengths",
        )
        .selectExpr("*", "posexplode_outer(lengths) AS (spell, years)")
        .selectExpr(
            "origin",
            "cmd",
            "starts[spell] AS first_yr",
            "ends[spell] AS last_yr",
            "years",
            f"first_yr - coalesce(get(ends, spell - 1) + 1, {years.start}) AS gap_before",
            f"last_yr = {years.stop - 1} AS ongoing",
            "spell + 1 = array_position(lengths, array_max(lengths)) AS longest",
        )
    )
