"""Flag discoveries that may be artifacts of missing data.

A discovery must be preceded by a run of quiet years. A quiet year is not valid evidence if the
country did not exist that year, or if the country or the product has no recorded exports at all.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.discovery.labels import (
    TARGETS,
    DiscoveryRule,
    label_panel,
    build_panel_from_totals,
)
from portolan.measures.periods import YearlyTotals

# Checks in evaluation order, each mapped to the predicate a quiet year must satisfy to pass.
_AUDIT_CHECKS = {
    "country_absent": "year BETWEEN ifnull(start_yr, year) AND ifnull(end_yr, year)",
    "country_silent": "array_contains(origin_years, year)",
    "product_silent": "array_contains(cmd_years, year)",
}


def audit_labels(
    totals: YearlyTotals,
    countries: DataFrame,
    products: DataFrame,
    targets: Sequence[int] = TARGETS,
    rule: DiscoveryRule = DiscoveryRule(),
) -> DataFrame:
    """Return each discovery with its ``quiet_years`` and the ``observed_years`` passing all checks.

    ``verdict`` is the first check that leaves too few consecutive quiet years for the rule, or
    'sound'. ``countries`` must include validity periods; a null bound is treated as open-ended.
    """
    span = totals.years.span

    def find_discoveries(target_no: int) -> DataFrame:
        panel = build_panel_from_totals(totals, countries, products, target_no)
        target_panel = panel.selectExpr(
            "*", f"{target_no} AS target_no", "history AS flags"
        )
        return label_panel(target_panel, span, rule).outcomes.filter("discovered")

    discoveries = reduce(DataFrame.union, map(find_discoveries, targets))
    discoveries = discoveries.join(
        countries.selectExpr("code AS origin", "start_yr", "end_yr"), "origin"
    )
    for column, flows in {"origin": totals.bilateral, "cmd": totals.exports}.items():
        active_years = F.collect_set("yr").alias(f"{column}_years")
        discoveries = discoveries.join(
            flows.filter("trade_value > 0").groupBy(column).agg(active_years), column
        )

    is_quiet = f"substring(flags, year - {span.start - 1}, 1) = '0'"
    years_col = "quiet"
    filter_exprs = [
        f"filter(sequence({span.start}, last_yr), year -> {is_quiet}) AS quiet"
    ]
    for name, predicate in _AUDIT_CHECKS.items():
        filter_exprs.append(f"filter({years_col}, year -> {predicate}) AS {name}")
        years_col = name
    when_clauses = (
        f"WHEN NOT {_has_consecutive_years_sql(name, rule.quiet_years)} THEN '{name}'"
        for name in _AUDIT_CHECKS
    )
    return discoveries.selectExpr("*", *filter_exprs).selectExpr(
        *("target_no", "origin", "cmd", "last_yr AS yr"),
        "size(quiet) AS quiet_years",
        f"size({years_col}) AS observed_years",
        f"CASE {' '.join(when_clauses)} ELSE 'sound' END AS verdict",
    )


def _has_consecutive_years_sql(years_col: str, length: int) -> str:
    """Build a SQL predicate for whether an ascending array has ``length`` consecutive years."""
    spans = f"transform({years_col}, (year, place) -> get({years_col}, place + {length - 1}) - year)"
    return f"ifnull(array_contains({spans}, {length - 1}), false)"
