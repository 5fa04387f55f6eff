"""Revealed comparative advantage (Balassa, 1965).

A country's ``rca`` in a product is the product's share of the country's exports divided by its
share of world trade. The country has an advantage when ``rca >= 1``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.measures.periods import PeriodTrade
from portolan.operators.sizing import collect_axis_values, broadcast_if_small

# Compare in floating point, except near 1: there, cross-multiply exactly as 38-digit decimals.
_HAS_ADVANTAGE = """
    if(abs(rca - 1) > 1e-9, rca > 1,
       trade_value * world_total >= cast(product_total AS decimal(19, 0)) * origin_total)
"""


def compute_origin_totals(trade: PeriodTrade) -> DataFrame:
    """Compute ``origin_total`` and ``world_total`` per period and origin.

    The world total is summed as a decimal to avoid 64-bit overflow.
    """
    world_total = "sum(cast(trade_value AS decimal(19, 0))) OVER (PARTITION BY end_yr)"
    return trade.periods.unfold(trade.exporters).selectExpr(
        "end_yr",
        "origin",
        "trade_value AS origin_total",
        f"{world_total} AS world_total",
    )


def compute_rca(trade: PeriodTrade, **extra_aggs: str) -> DataFrame:
    """Compute totals, ``rca`` and exact ``has_advantage`` per period, origin and exported product.

    A country may export any number of products, so its totals are joined from a small table rather
    than computed with a window partitioned by country. ``extra_aggs`` is passed to `Periods.totals`.
    """
    totals = compute_origin_totals(trade).selectExpr(
        "*", "double(world_total) / origin_total AS smallness"
    )
    if trade.yearly:
        # Materialized totals are cheap to read eagerly; broadcasting them avoids shuffling the
        # unfolded rows.
        totals = broadcast_if_small(totals)
    return (
        trade.periods.unfold(trade.exports(**extra_aggs))
        .join(totals, ["end_yr", "origin"], "left")
        .selectExpr("*", "trade_value / product_total * smallness AS rca")
        .selectExpr("* EXCEPT (smallness)", f"{_HAS_ADVANTAGE} AS has_advantage")
    )


def collect_advantaged_origins(advantage: DataFrame) -> DataFrame:
    """Collect the origins with an advantage into a ``members`` array per period and product."""
    members = F.expr("collect_list(origin) AS members")
    return advantage.filter("has_advantage").groupBy("cmd", "end_yr").agg(members)


def pivot_rca_matrix(trade: PeriodTrade) -> DataFrame:
    """Pivot RCA to one row per period and product, with an ``rca_<origin>`` column per exporter.

    The value is 0 where the origin does not export the product.
    """
    origins = collect_axis_values(compute_origin_totals(trade), "origin")
    matrix = (
        compute_rca(trade).groupBy("end_yr", "cmd").pivot("origin", origins).max("rca")
    )
    return matrix.fillna(0.0).toDF(
        "end_yr", "cmd", *(f"rca_{origin}" for origin in origins)
    )
