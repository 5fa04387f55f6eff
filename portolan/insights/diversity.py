"""Export diversification metrics by country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.measures.advantage import compute_rca
from portolan.measures.periods import MIN_SHIPMENT, Periods, PeriodTrade

# 2^14 HyperLogLog registers give a standard error below 1% at 8 to 16 KB per sketch.
SKETCH_BITS = 14


def get_income_per_capita(indicators: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the highest reported ``income_per_head`` per country (``origin``) and year."""
    return (
        indicators.filter("series = 'income_per_head'")
        .join(countries.selectExpr("code AS origin", "iso"), "iso")
        .groupBy("origin", "yr")
        .agg(F.expr("max(obs_value) AS income_per_head"))
    )


def compute_diversification(flows: DataFrame) -> DataFrame:
    """Compute product and advantage counts and Herfindahl ``concentration`` per origin and year."""
    return (
        compute_rca(PeriodTrade.rolling(flows, length=1), largest_flow="max")
        .withColumnRenamed("end_yr", "yr")
        .groupBy("origin", "yr")
        .agg(
            F.expr("sum(trade_value) AS export_value"),
            F.expr(f"count_if(largest_flow > {MIN_SHIPMENT}) AS products"),
            F.expr("count_if(has_advantage) AS advantages"),
            F.expr(
                "sum(pow(trade_value, 2)) / pow(sum(trade_value), 2) AS concentration"
            ),
        )
    )


def estimate_market_reach(flows: DataFrame, periods: Periods) -> DataFrame:
    """Estimate distinct counts of products and product-market pairs per period and origin.

    HyperLogLog sketches are built once per year and merged per period, so the shuffle size does
    not grow with the number of products.
    """
    distinct_exprs = {
        "products": "cmd",
        "product_markets": "xxhash64(cmd, destination)",
    }
    sketches = (
        f"hll_sketch_agg({expr}, {SKETCH_BITS}) {name}"
        for name, expr in distinct_exprs.items()
    )
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
        for name in distinct_exprs
    )
    yearly_sketches = (
        flows.filter("trade_value > 0")
        .groupBy("yr", "origin")
        .agg(F.expr("count(*) AS flows"), *map(F.expr, sketches))
    )
    return (
        yearly_sketches.selectExpr(
            "*", f"explode(sequence(yr, yr + {periods.length - 1})) AS end_yr"
        )
        .filter(F.col("end_yr").isin(*periods.end_years))
        .groupBy("end_yr", "origin")
        .agg(F.expr("sum(flows) AS flows"), *map(F.expr, estimates))
    )
