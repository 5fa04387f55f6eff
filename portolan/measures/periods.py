"""Periods of consecutive years, and trade totals aggregated over them.

Single years of trade data are noisy, so the measures pool several. Only flows with a positive value
are included. Totals are stored *folded*: one row per key, with an array holding one value per
period. This computes all periods in one aggregation without duplicating flows across overlapping
periods. `Periods.unfold` explodes the arrays to one row per period, keyed by its last year
``end_yr``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.sizing import collect_axis_values, get_parallelism
from portolan.operators.together import run_concurrently
from portolan.sources.scratch import materialize

PERIOD_YEARS = 3
# A shipment must exceed this value to count as large; the rest are samples or rounding errors.
MIN_SHIPMENT = 100


@dataclass(frozen=True)
class Periods:
    """Possibly overlapping periods of ``length`` years each, in ascending order of end year."""

    end_years: Sequence[int]
    length: int = PERIOD_YEARS

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError(f"a period has at least one year, not {self.length}")

    def each(self, template: str) -> str:
        """Build a SQL array by formatting ``template`` once per period.

        ``{index}`` is replaced with the period's array index and ``{years}`` with its year filter.
        """
        elements = (
            template.format(
                index=index, years=f"yr > {end - self.length} AND yr <= {end}"
            )
            for index, end in enumerate(self._ends)
        )
        return f"array({', '.join(elements)})"

    def totals(self, flows: DataFrame, *key: str, **extra_aggs: str) -> DataFrame:
        """Sum ``trade_value`` per key into a folded array, with null for periods without flows.

        ``extra_aggs`` maps additional output columns to SQL aggregate functions applied to
        ``trade_value``, such as ``largest="max"``.
        """
        # Explicit not-null key filters give all consumers the same plan, so they share one scan.
        predicates = [f"{column} IS NOT NULL" for column in key] + [
            f"yr BETWEEN {self._ends[0] - self.length + 1} AND {self._ends[-1]}",
            "trade_value > 0",
        ]
        agg_exprs = (
            F.expr(
                self.each(function + "(CASE WHEN {years} THEN trade_value END)")
                + f" AS {name}"
            )
            for name, function in {"trade_value": "sum", **extra_aggs}.items()
        )
        return flows.filter(" AND ".join(predicates)).groupBy(*key).agg(*agg_exprs)

    def pooled(self, column: str, years: Sequence[int]) -> str:
        """Build SQL that sums an array of yearly values (positive or null) into folded totals."""
        year_indices = (
            ", ".join(
                str(i) for i, yr in enumerate(years) if end - self.length < yr <= end
            )
            for end in self._ends
        )
        index_arrays = f"array({', '.join(f'array({indices})' for indices in year_indices)})::array<array<int>>"
        # Use higher-order functions: a separate sum per period would be slow to plan and compile.
        merge_fn = f"(total, place) -> coalesce(total + {column}[place], total, {column}[place])"
        return f"transform({index_arrays}, own -> aggregate(own, bigint(NULL), {merge_fn}))"

    def unfold(self, folded: DataFrame, present: str = "trade_value") -> DataFrame:
        """Explode folded arrays to one row per period, dropping rows where ``present`` is null."""
        columns = (
            f"{name}[period] AS {name}" if dtype.startswith("array") else name
            for name, dtype in folded.dtypes
        )
        end_years = ", ".join(map(str, self._ends))
        return (
            folded.selectExpr(
                "*", f"posexplode(array({end_years})) AS (period, end_yr)"
            )
            .selectExpr("end_yr", *columns)
            .filter(f"{present} IS NOT NULL")
        )

    @property
    def _ends(self) -> Sequence[int]:
        # Fall back to a placeholder period that matches no year, so empty results keep their schema.
        return self.end_years or [0]


@dataclass(frozen=True)
class Years:
    """The sorted years in which a table has flows, regardless of their value."""

    with_flows: Sequence[int]

    @classmethod
    def of(cls, flows: DataFrame) -> Self:
        """Collect the distinct years from ``flows``."""
        return cls(collect_axis_values(flows, "yr"))

    @property
    def span(self) -> range:
        """All years from the first to the last, whether or not they have flows."""
        return (
            range(self.with_flows[0], self.with_flows[-1] + 1)
            if self.with_flows
            else range(0)
        )

    def rolling(self, length: int = PERIOD_YEARS) -> Periods:
        """Return every period that lies entirely within the span and has flows."""
        candidate_ends = {
            yr + offset for yr in self.with_flows for offset in range(length)
        }
        return Periods(
            [end for end in self.span[length - 1 :] if end in candidate_ends], length
        )

    def latest(self) -> Periods:
        """Return the most recent `rolling` period."""
        return Periods(self.rolling().end_years[-1:])


@dataclass(frozen=True)
class PeriodTrade:
    """The folded totals that all measures derive from.

    If ``yearly`` is set, totals are aggregated from those `YearlyTotals`, and ``flows`` holds their
    exports instead of the raw flows.
    """

    flows: DataFrame
    periods: Periods
    yearly: "YearlyTotals | None" = None
    stored_shares: DataFrame | None = None

    @classmethod
    def rolling(cls, flows: DataFrame, length: int = PERIOD_YEARS) -> Self:
        """Build trade totals for all rolling periods within the years covered by ``flows``."""
        return cls(flows, Years.of(flows).rolling(length))

    @classmethod
    def latest(cls, flows: DataFrame) -> Self:
        """Build trade totals for the period ending in the last year of ``flows``."""
        return cls(flows, Years.of(flows).latest())

    def exports(self, **extra_aggs: str) -> DataFrame:
        """Return `Periods.totals` per origin and product, plus ``product_total`` over all origins.

        A product has at most one row per country here, so the window cannot have a hot partition.
        """
        if self.yearly and not extra_aggs:
            return self.yearly.pooled_exports(self.periods)
        total = self.periods.each("sum(trade_value[{index}]) OVER (PARTITION BY cmd)")
        by_product = self._export_totals(**extra_aggs).repartition(
            get_parallelism(self.flows), "cmd"
        )
        return by_product.selectExpr("*", f"{total} AS product_total")

    @cached_property
    def exporters(self) -> DataFrame:
        """Totals per origin, rolled up from the `exports` totals so that both share one scan."""
        total = self.periods.each("sum(trade_value[{index}])")
        exports = self.exports() if self.yearly else self._export_totals()
        return exports.groupBy("origin").agg(F.expr(f"{total} AS trade_value"))

    @cached_property
    def market_shares(self) -> DataFrame:
        """Each origin's ``share`` of a product's exports."""
        if self.stored_shares is not None:
            return self.stored_shares
        shares = self.periods.each("trade_value[{index}] / product_total[{index}]")
        return self.exports().selectExpr("origin", "cmd", f"{shares} AS share")

    @cached_property
    def imports(self) -> DataFrame:
        """Totals per destination and product."""
        flows = self.yearly.imports if self.yearly else self.flows
        return self.periods.totals(flows, "destination", "cmd")

    @cached_property
    def bilateral(self) -> DataFrame:
        """Totals per origin and destination."""
        flows = self.yearly.bilateral if self.yearly else self.flows
        return self.periods.totals(flows, "origin", "destination")

    def with_stored_shares(self) -> Self:
        """Return a copy with the market shares materialized for reuse across jobs."""
        return replace(self, stored_shares=materialize(self.market_shares))

    def long_form(self) -> DataFrame:
        """Return all totals in long format, keyed by period, ``grain``, ``country`` and ``item``."""
        by_partner = """
            stack(2, 'exports_by_partner', origin, destination,
                     'imports_by_partner', destination, origin) AS (grain, country, item)
        """
        return self.periods.unfold(
            self.bilateral.selectExpr(by_partner, "trade_value")
            .union(self._export_totals().selectExpr("'exports_by_product'", "*"))
            .union(self.imports.selectExpr("'imports_by_product'", "*"))
        )

    def _export_totals(self, **extra_aggs: str) -> DataFrame:
        return self.periods.totals(self.flows, "origin", "cmd", **extra_aggs)


@dataclass(frozen=True)
class YearlyTotals:
    """Positive flows pre-aggregated by year, for jobs that would otherwise scan them repeatedly.

    ``exports`` is grouped by origin and product and includes a ``large_flows`` count. ``imports`` is
    at destination and product grain or finer. ``bilateral`` is grouped by origin and destination.
    """

    exports: DataFrame
    imports: DataFrame
    bilateral: DataFrame
    years: Years

    @classmethod
    def of(cls, flows: DataFrame) -> Self:
        """Aggregate the flows in two scans. Imports are read only once, so they stay unaggregated."""
        total = F.expr(
            "sum(CASE WHEN trade_value > 0 THEN trade_value END) AS trade_value"
        )
        large_flows = F.expr(f"count_if(trade_value > {MIN_SHIPMENT}) AS large_flows")
        exports, bilateral = run_concurrently(
            flows.sparkSession,
            lambda: materialize(
                flows.groupBy("cmd", "origin", "yr").agg(large_flows, total)
            ),
            lambda: materialize(
                flows.groupBy("origin", "destination", "yr").agg(total)
            ),
        )
        return cls(exports, flows, bilateral, Years.of(bilateral))

    def within(self, periods: Periods) -> PeriodTrade:
        """Return the trade totals for the given periods."""
        return PeriodTrade(self.exports, periods, self)

    def pooled_exports(self, periods: Periods) -> DataFrame:
        """Compute `PeriodTrade.exports` for ``periods``. All calls share one shuffle by product."""
        sum_exprs = (
            f"{periods.pooled(name, self.years.with_flows)} AS {name}"
            for name in ("trade_value", "product_total")
        )
        pooled = self._folded_exports.selectExpr("origin", "cmd", *sum_exprs)
        return pooled.filter("array_max(trade_value) IS NOT NULL")

    @cached_property
    def _folded_exports(self) -> DataFrame:
        by_product = self.exports.repartition(get_parallelism(self.exports), "cmd")
        return materialize(PeriodTrade(by_product, self.years.rolling(1)).exports())
