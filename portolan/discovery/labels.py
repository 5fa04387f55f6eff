"""Discovery labels: the year in which a country starts trading a product on a sustained basis.

A country-product pair's labels are always 0 from the first label year up to a final year, which is
the only one that can be 1. They are therefore stored as one *outcome* row per pair, with
``last_yr`` and ``discovered``, and exploded to one row per year only where needed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.discovery.panels import PresencePanels
from portolan.measures.periods import YearlyTotals
from portolan.sources.scratch import materialize

NEW_EXPORT, NEW_ADVANTAGE = TARGETS = (1, 2)


@dataclass(frozen=True)
class DiscoveryRule:
    """A discovery is the first run of ``lasting_years`` present, after ``quiet_years`` absent.

    A pair that became active and stopped again before the last label year is ambiguous and gets no
    labels, unless ``keep_failed_attempts`` keeps it as a negative example.
    """

    quiet_years: int = 3
    lasting_years: int = 3
    keep_failed_attempts: bool = False

    def __post_init__(self) -> None:
        if min(self.quiet_years, self.lasting_years) < 1:
            raise ValueError("quiet_years and lasting_years must be at least 1")

    def label_years(self, years: range) -> range:
        """Return the years with enough data before and after them to be labelled."""
        return range(
            years.start + self.quiet_years, years.stop - self.lasting_years + 1
        )


@dataclass(frozen=True)
class Labels:
    """The ``outcomes`` of all labelled pairs within the label ``years``."""

    outcomes: DataFrame
    years: range

    def stored(self) -> "Labels":
        """Materialize the outcomes, for query plans that read them several times."""
        return Labels(materialize(self.outcomes), self.years)

    def by_year(self, label_col: str = "new_export") -> DataFrame:
        """Explode to one row per pair and ``yr``, adding the 0/1 label as ``label_col``."""
        return self.outcomes.selectExpr(
            "*", f"explode(sequence({self.years.start}, last_yr)) AS yr"
        ).selectExpr("*", f"int(discovered AND yr = last_yr) AS {label_col}")

    def long_form(self, label_col: str = "new_export") -> DataFrame:
        """Return `by_year` without the ``last_yr`` and ``discovered`` columns."""
        return self.by_year(label_col).drop("last_yr", "discovered")

    def by_product(self) -> DataFrame:
        """Collect each product's ``discoveries`` and the origins that ``never`` discovered it."""
        return self.outcomes.groupBy("cmd").agg(
            F.expr("collect_list(origin) FILTER (WHERE NOT discovered) AS never"),
            F.expr(
                "collect_list((origin, last_yr AS yr)) FILTER (WHERE discovered) discoveries"
            ),
        )

    def rates(self, *group_cols: str) -> DataFrame:
        """Compute ``candidates``, ``discoveries`` and the discovery ``rate`` per group and year."""
        outcome_counts = self.outcomes.groupBy(
            *group_cols, "last_yr", "discovered"
        ).count()
        return (
            Labels(outcome_counts, self.years)
            .by_year()
            .groupBy(*group_cols, "yr")
            .agg(
                F.expr("sum(count) AS candidates"),
                F.expr("sum(count * new_export) AS discoveries"),
            )
            .selectExpr("*", "discoveries / candidates AS rate")
        )

    def with_past_rates(self) -> DataFrame:
        """Return `long_form` with the previous year's country and product rates, or 0 if missing.

        The rates are joined as maps keyed by year, before the pairs are exploded.
        """
        pairs, lagged_rate_exprs = self.outcomes, []
        for column in ("origin", "cmd"):
            rate_map = F.expr(
                f"map_from_entries(collect_list((yr, rate))) AS {column}_rates"
            )
            pairs = pairs.join(self.rates(column).groupBy(column).agg(rate_map), column)
            lagged_rate_exprs.append(
                f"coalesce({column}_rates[yr - 1], 0) AS {column}_average"
            )
        yearly_labels = Labels(pairs, self.years).by_year()
        return yearly_labels.selectExpr(
            "origin", "cmd", "yr", "new_export", *lagged_rate_exprs
        )


def label_panel(
    panel: DataFrame, years: range, rule: DiscoveryRule = DiscoveryRule()
) -> Labels:
    """Derive each pair's outcome from its history, dropping pairs that were never candidates."""
    label_years = rule.label_years(years)
    # Positions in the history are 1-based; instr returns 0 if the run does not occur.
    last_pos = label_years.stop - years.start
    quiet_start = f"instr(history, '{'0' * rule.quiet_years}')"
    lasting_start = f"instr(history, '{'1' * rule.lasting_years}')"
    eligible_start = f"({quiet_start} + {rule.quiet_years})"
    after_quiet = (
        f"substring(history, {eligible_start}, {last_pos} - {eligible_start} + 1)"
    )
    never_active = f"{after_quiet} NOT LIKE '%1%'"
    still_active = f"{after_quiet} LIKE '%1%1'"
    is_unambiguous = (
        "true" if rule.keep_failed_attempts else f"({never_active} OR {still_active})"
    )
    is_candidate = f"""
        {quiet_start} > 0 AND if({lasting_start} > 0,
                                {lasting_start} > {quiet_start},
                                {eligible_start} <= {last_pos} AND {is_unambiguous})
    """
    outcomes = panel.filter(is_candidate).selectExpr(
        "* EXCEPT (history)",
        f"{lasting_start} > 0 AS discovered",
        f"{years.start - 1} + if(discovered, {lasting_start}, {last_pos}) AS last_yr",
    )
    return Labels(outcomes, label_years)


def build_target_panel(presence: PresencePanels, target_no: int) -> DataFrame:
    """The panel of a target: 1 for new exports, 2 for newly gained comparative advantage."""
    if target_no not in TARGETS:
        raise ValueError(f"target_no must be one of {TARGETS}, not {target_no!r}")
    return presence.exports() if target_no == NEW_EXPORT else presence.advantages()


def build_panel_from_totals(
    totals: YearlyTotals,
    countries: DataFrame,
    products: DataFrame,
    target_no: int,
    *,
    pooled: bool = False,
) -> DataFrame:
    """Build a target's panel from pre-aggregated yearly totals (see `build_target_panel`).

    With ``pooled``, advantages come from the totals' `pooled_exports`, for jobs that need them too.
    """
    exports = totals.exports.filter(
        "large_flows > 0" if target_no == NEW_EXPORT else "true"
    )
    presence = PresencePanels(
        exports, countries, products, totals.years, totals if pooled else None
    )
    return build_target_panel(presence, target_no)


def build_target_labels(
    presence: PresencePanels, target_no: int, rule: DiscoveryRule = DiscoveryRule()
) -> Labels:
    """Label the panel returned by `build_target_panel`."""
    return label_panel(
        build_target_panel(presence, target_no), presence.years.span, rule
    )
