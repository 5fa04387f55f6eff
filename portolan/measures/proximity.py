"""Six measures of proximity between countries.

Countries tend to start exporting what their neighbours already export. Neighbours can be defined
by similar exports ('rca'), similar imports ('imports'), shared markets ('export_destination'),
shared suppliers ('import_origin'), bilateral trade ('intensity') or geography ('distance'). Each
measure assigns a weight to every ordered pair of its countries, so its output size depends only on
the number of countries.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions.geo import great_circle_km
from portolan.measures.periods import PeriodTrade
from portolan.operators.matrices import (
    partial_gram_matrices,
    build_item_vectors,
    sum_matrices,
)
from portolan.operators.sizing import get_parallelism

SIMILARITIES = ("rca", "imports", "export_destination", "import_origin")
MEASURES = (*SIMILARITIES, "intensity", "distance")
DEFAULT_DISTANCE_KM = 40_000.0

_PAIR_KEY = ["end_yr", "origin", "destination"]
_INTENSITY = """
    coalesce(
        try_divide(partners[destination].sold + partners[destination].bought,
                   if(partners[destination].sold > 0, exports + other.to_suppliers, one_way)),
        0)
"""


def compute_similarities(
    trade: PeriodTrade, measures: Sequence[str] = SIMILARITIES
) -> DataFrame:
    """Compute the cosine ``similarity`` of all country pairs per ``measure``; 0 for self pairs."""
    if not measures or set(measures) - set(SIMILARITIES):
        raise ValueError(f"measures must be among {SIMILARITIES}, not {measures!r}")
    vectors = build_item_vectors(
        _similarity_entries(trade, measures), ["measure"], "country", "item", "value"
    )
    partial_grams = partial_gram_matrices(
        vectors, ["measure"], ("end_yr", trade.periods.end_years)
    )
    schema = "origin bigint, destination bigint, similarity double"
    return sum_matrices(
        partial_grams, ["end_yr", "measure"], _cosine_similarities, schema
    )


def compute_intensities(trade: PeriodTrade) -> DataFrame:
    """Compute each pair's two-way trade relative to their overall trade; 0 if they do not trade.

    If the origin exports to the destination, the denominator is the origin's exports plus the
    destination's exports to its own suppliers. Otherwise it is the period's total one-way trade.
    The ``intensity`` is therefore not symmetric.
    """
    pairs = _expand_country_pairs(_trade_by_partner(trade), "to_suppliers")
    return pairs.selectExpr(*_PAIR_KEY, f"{_INTENSITY} AS intensity")


def compute_capital_distances(trade: PeriodTrade, countries: DataFrame) -> DataFrame:
    """Compute the distance in ``km`` between the capitals of each period's exporters.

    Pairs with missing coordinates get `DEFAULT_DISTANCE_KM`.
    """
    exporters = trade.periods.unfold(trade.periods.totals(trade.flows, "origin"))
    pairs = _expand_country_pairs(
        exporters.join(_select_capitals(countries), "origin"), "capital"
    )
    return pairs.select(*_PAIR_KEY, _capital_distance_km().alias("km"))


def compute_proximities(trade: PeriodTrade, countries: DataFrame) -> DataFrame:
    """Compute the ``weight`` of every country pair for all six measures."""
    trading_countries = (
        _trade_by_partner(trade)
        .join(_select_capitals(countries), "origin", "left")
        .withColumn("capital", F.expr("CASE WHEN exports > 0 THEN capital END"))
    )
    pair_weights = (
        _expand_country_pairs(trading_countries, "to_suppliers", "capital")
        .withColumn("km", _capital_distance_km())
        .withColumn("intensity", F.expr(_INTENSITY))
        .selectExpr(
            *_PAIR_KEY,
            "stack(2, 'intensity', intensity, 'distance', km) AS (measure, weight)",
        )
        .filter("weight IS NOT NULL")
    )
    return pair_weights.unionByName(
        compute_similarities(trade).withColumnRenamed("similarity", "weight")
    )


def _trade_by_partner(trade: PeriodTrade) -> DataFrame:
    """Aggregate each country's exports and imports into a ``partners`` map per period."""
    both_directions = """
        stack(2, origin, destination, trade_value, NULL, destination, origin, NULL, trade_value)
        AS (origin, partner, sold, bought)
    """
    pairs = (
        trade.bilateral.selectExpr(both_directions)
        .repartition(get_parallelism(trade.flows), "origin")
        .groupBy("origin", "partner")
        .agg(F.expr("max(sold) AS sold"), F.expr("max(bought) AS bought"))
    )
    return (
        trade.periods.unfold(pairs, present="coalesce(sold, bought)")
        .selectExpr(
            "* EXCEPT (sold, bought)",
            "ifnull(sold, 0d) sold",
            "ifnull(bought, 0d) bought",
        )
        .groupBy("end_yr", "origin")
        .agg(
            F.expr(
                "map_from_entries(collect_list((partner, (sold, bought)))) AS partners"
            ),
            F.expr("sum(sold) AS exports"),
            F.expr("sum(if(bought > 0, sold, 0)) AS to_suppliers"),
            F.expr("sum(if(bought = 0, sold, 0)) AS to_others"),
        )
        .selectExpr("*", "sum(to_others) OVER (PARTITION BY end_yr) AS one_way")
    )


def _select_capitals(countries: DataFrame) -> DataFrame:
    return countries.selectExpr(
        "code AS origin", "struct(latitude, longitude) AS capital"
    )


def _capital_distance_km() -> Column:
    km = F.coalesce(
        great_circle_km("capital", "other.capital"), F.lit(DEFAULT_DISTANCE_KM)
    )
    return F.when(F.expr("capital IS NOT NULL AND other.capital IS NOT NULL"), km)


def _expand_country_pairs(countries: DataFrame, *columns: str) -> DataFrame:
    """Pair each country with every ``destination`` in the same period, including itself.

    The ``other`` struct holds the destination's code and its values for ``columns``.
    """
    other_struct = f"struct(origin AS code, {', '.join(columns)})"
    return (
        countries.selectExpr(
            "*", f"collect_list({other_struct}) OVER (PARTITION BY end_yr) AS others"
        )
        .selectExpr("*", "explode_outer(others) AS other")
        .selectExpr("*", "other.code AS destination")
    )


def _similarity_entries(trade: PeriodTrade, measures: Sequence[str]) -> DataFrame:
    """Return the folded ``value`` per similarity ``measure``, ``country`` and ``item``.

    Cosine similarity is scale-invariant, so raw values can replace shares and market shares can
    replace comparative advantage, which avoids a join with country totals. The import measures add
    a zero-valued placeholder item so that export-only countries are included.
    """
    zeros = "transform(trade_value, value -> value * 0)"
    by_partner = f"""
        stack(4, 'export_destination', origin, destination, trade_value,
                 'import_origin', destination, origin, trade_value,
                 'import_origin', origin, NULL, {zeros},
                 'imports', origin, NULL, {zeros}) AS (measure, country, item, value)
    """
    entries = []
    if "rca" in measures:
        entries.append(trade.market_shares.selectExpr("'rca'", "*"))
    if "imports" in measures:
        entries.append(trade.imports.selectExpr("'imports'", "*"))
    if set(measures) != {"rca"}:
        partner_entries = trade.bilateral.selectExpr(by_partner)
        entries.append(partner_entries.filter(partner_entries.measure.isin(*measures)))
    return reduce(DataFrame.union, entries).toDF("measure", "country", "item", "value")


def _cosine_similarities(
    countries: np.ndarray, inner_products: np.ndarray
) -> dict[str, np.ndarray]:
    norms = np.sqrt(np.diag(inner_products))
    norms[norms == 0] = 1
    cosines = np.minimum(inner_products / np.outer(norms, norms), 1)
    np.fill_diagonal(cosines, 0)
    origin, destination = np.meshgrid(countries, countries, indexing="ij")
    return {
        "origin": origin.ravel(),
        "destination": destination.ravel(),
        "similarity": cosines.ravel(),
    }
