"""Build the model input: labels, six neighbour signals and two historical discovery rates.

A discovery in year y is only confirmed at the end of y + 2, so its row is stored under that ``yr``.
Its neighbour signals aggregate the years y - 1 to y + 1, the latest period that ends before then.
Their discriminants and the two rates use the labels of y - 1, so a row's own label never leaks into
its features. Pairs still undiscovered in the last label year form one extra year of unlabelled rows
for prediction. If the rule uses a different number of lasting years, the period spans that many
years starting at y - 1, and the row is still stored under the year after the period ends.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.discovery.discriminant import Discriminants
from portolan.discovery.labels import Labels
from portolan.measures.periods import PERIOD_YEARS, Periods
from portolan.measures.proximity import MEASURES
from portolan.measures.vectors import Neighbourhood
from portolan.operators.sizing import broadcast_if_small
from portolan.operators.together import run_concurrently
from portolan.sources.scratch import materialize

FEATURES = (
    "rca",
    "export_destination",
    "intensity",
    "imports",
    "import_origin",
    "distance",
    "origin_average",
    "cmd_average",
)
FEATURE_KEY = ("origin", "cmd", "yr")
FEATURE_SCHEMA = "origin bigint, cmd bigint, yr int, new_export int, " + ", ".join(
    f"{name} double" for name in FEATURES
)


def get_signal_periods(
    stored_years: Sequence[int], lasting_years: int = PERIOD_YEARS
) -> Periods:
    """Return the periods used to compute the neighbour signals for the given stored years."""
    return Periods([yr - 1 for yr in stored_years], lasting_years)


@dataclass(frozen=True)
class FeatureSet:
    """Feature rows derived from one target's stored labels.

    With ``fit_on_own_year``, labelled rows use discriminants fitted on their own labels. This
    causes target leakage and is only meant for comparison with studies that did the same.
    """

    labels: Labels
    fit_on_own_year: bool = False
    lasting_years: int = PERIOD_YEARS

    @property
    def stored_years(self) -> range:
        """The years in the complete feature table; the last holds the rows to predict."""
        years = self.labels.years
        return range(years.start + self.lasting_years, years.stop + self.lasting_years)

    def keys(self, flows: DataFrame, stored_years: Sequence[int]) -> DataFrame:
        """Return the keys of `rows` for the given years, without the cost of computing features."""
        periods = get_signal_periods(stored_years, self.lasting_years)
        rows = self.labels.long_form().filter("new_export = 0")
        rows = rows.selectExpr(
            "origin", "cmd", f"yr + {self.lasting_years - 1} AS end_yr"
        )
        for column in ("origin", "cmd"):
            period_totals = periods.unfold(periods.totals(flows, column))
            rows = rows.join(period_totals, ["end_yr", column], "left_semi")
        return rows.selectExpr("origin", "cmd", "end_yr + 1 AS yr")

    def rows(
        self, neighbourhood: Neighbourhood, stored_years: Sequence[int]
    ) -> DataFrame:
        """Build the feature rows for the given stored years.

        ``neighbourhood`` must cover the periods that `get_signal_periods` returns for them.
        """
        return self.fit(neighbourhood, stored_years)(stored_years)

    def fit(
        self, neighbourhood: Neighbourhood, stored_years: Sequence[int]
    ) -> Callable[[Sequence[int]], DataFrame]:
        """Fit the discriminants for all given years in one job.

        Returns a function that builds the `rows` for any subset of those years.
        """
        common_neighbourhood = neighbourhood.common().within(
            get_signal_periods(stored_years).end_years
        )
        cases = materialize(self._cases(common_neighbourhood.profiles))
        is_labelled = f"end_yr + 1 < {self.stored_years.stop - 1}"
        fit_cases = cases
        if self.fit_on_own_year:
            own_year_exprs = {
                "negatives": "array_except(negatives, next_positives)",
                "positives": "next_positives",
            }
            fit_cases = cases.withColumns(
                {
                    name: F.expr(f"if({is_labelled}, {expr}, {name})")
                    for name, expr in own_year_exprs.items()
                }
            )
        origin_rates = self.labels.rates("origin").selectExpr(
            "origin", f"yr + {self.lasting_years} AS yr", "rate AS origin_average"
        )
        discriminants, origin_rates = run_concurrently(
            cases.sparkSession,
            partial(Discriminants.fit, fit_cases, common_neighbourhood),
            partial(broadcast_if_small, origin_rates),
        )
        label_expr = f"CASE WHEN {is_labelled} THEN int(array_contains(next_positives, origin)) END"

        def build_rows(years: Sequence[int]) -> DataFrame:
            batch_neighbourhood = common_neighbourhood.within(
                get_signal_periods(years).end_years
            )
            candidates = cases.filter(
                cases.end_yr.isin(list(batch_neighbourhood.end_years))
            ).selectExpr(
                *batch_neighbourhood.profiles.columns,
                "negatives AS origins",
                "next_positives",
                "try_divide(size(positives), size(positives) + size(negatives)) AS cmd_average",
            )
            return (
                discriminants.project(candidates, batch_neighbourhood)
                .selectExpr("*", "end_yr + 1 AS yr", f"{label_expr} AS new_export")
                .join(origin_rates, ["origin", "yr"])
                .select(*FEATURE_KEY, "new_export", *FEATURES)
            )

        return build_rows

    def past_projections(self, neighbourhood: Neighbourhood) -> DataFrame:
        """Return the ``projection`` of each example used in the fit, per period and measure."""
        cases = self._cases(neighbourhood.profiles)
        labelled = cases.selectExpr(
            *neighbourhood.profiles.columns,
            "concat(negatives, positives) AS origins",
            "positives",
        )
        return (
            Discriminants.fit(cases, neighbourhood)
            .project(labelled, neighbourhood)
            .selectExpr("*", "int(array_contains(positives, origin)) AS new_export")
            .unpivot(
                ["end_yr", "origin", "cmd", "new_export"],
                MEASURES,
                "measure",
                "projection",
            )
            .join(
                neighbourhood.listed_origins(),
                ["end_yr", "measure", "origin"],
                "left_semi",
            )
        )

    def _cases(self, profiles: DataFrame) -> DataFrame:
        """Add to each profile the origins labelled 0 (``negatives``) and 1 (``positives``) in the
        first year of its period, and those labelled 1 in the following year (``next_positives``).
        """

        def discovery_origins_sql(comparison: str) -> str:
            return f"coalesce(filter(discoveries, one -> one.yr {comparison}).origin, array())"

        return (
            profiles.join(self.labels.by_product(), "cmd", "left")
            .selectExpr("*", f"end_yr - {self.lasting_years - 1} AS past_yr")
            .selectExpr(
                *profiles.columns,
                f"concat(coalesce(never, array()), {discovery_origins_sql('> past_yr')}) AS negatives",
                f"{discovery_origins_sql('= past_yr')} AS positives",
                f"{discovery_origins_sql('= past_yr + 1')} AS next_positives",
            )
        )
