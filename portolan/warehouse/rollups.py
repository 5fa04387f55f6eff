"""Rollups of the flows: from month to year, and by heading, chapter and region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.codes import validate_code_level
from portolan.operators.sizing import collect_axis_values, broadcast_if_small
from portolan.warehouse.mirror import FLOW_KEY, is_from_trade_files, orient_reports


def roll_up_monthly_to_annual(
    reports: DataFrame, flows: DataFrame, code_level: int = 6
) -> DataFrame:
    """Sum each side's latest monthly reports by year and compare with the stored annual value."""
    monthly = (
        orient_reports(
            reports.filter(is_from_trade_files("monthly", code_level)), "monthly"
        )
        .dropna(subset=["origin", "destination", "cmd", "trade_value"])
        .filter(
            "period_code BETWEEN 100000 AND 999999 AND period_code % 100 BETWEEN 1 AND 12"
        )
        .withColumn("yr", F.expr("int(period_code div 100)"))
    )
    yearly = (
        monthly.groupBy("is_import", *FLOW_KEY, "period_code")
        .agg(F.expr("max_by(trade_value, report_id) AS value"))
        .groupBy("is_import", *FLOW_KEY)
        .agg(F.expr("int(count(*)) AS months"), F.expr("sum(value) AS monthly_total"))
    )
    stored_flows = flows.filter(flows.yr.isin(collect_axis_values(monthly, "yr")))
    return yearly.join(stored_flows, list(FLOW_KEY), "left").selectExpr(
        "if(is_import, 'imports', 'exports') AS side",
        *FLOW_KEY,
        "months",
        "monthly_total",
        "trade_value AS stored_value",
        "monthly_total - trade_value AS difference",
    )


def roll_up_code_levels(flows: DataFrame) -> DataFrame:
    """Roll up six-digit flows to headings (level 4) and chapters (level 2).

    The flow key is unique, so the row count equals the number of distinct products.
    """
    heading, chapter = (
        f"(cmd - pmod(cmd, {divisor})) div {divisor}" for divisor in (100, 10_000)
    )
    return (
        flows.filter("trade_value > 0")
        .selectExpr("*", f"stack(2, 4, {heading}, 2, {chapter}) AS (code_level, code)")
        .groupBy("code_level", "code", "origin", "destination", "yr")
        .agg(F.expr("sum(trade_value) AS trade_value"), F.expr("count(*) AS products"))
    )


def flows_at_level(flows: DataFrame, code_level: int) -> DataFrame:
    """Roll up six-digit flows to the fact table of one level, with its code as ``cmd``."""
    validate_code_level(code_level)
    if code_level == 6:
        return flows
    rolled_up = roll_up_code_levels(flows).filter(f"code_level = {code_level}")
    return rolled_up.selectExpr(
        "origin", "destination", "code AS cmd", "yr", "trade_value"
    )


def aggregate_regional_trade(
    flows: DataFrame, countries: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate yearly trade by region pair and product section, with an 'all' subtotal."""
    regions = broadcast_if_small(countries.select("code", "world_region"))
    sections = broadcast_if_small(
        products.selectExpr("code AS cmd", "name_1dg AS section")
    )
    group_key = ["yr", "origin_region", "destination_region"]
    by_section = (
        flows.filter("trade_value > 0")
        .join(regions.toDF("origin", "origin_region"), "origin", "left")
        .join(regions.toDF("destination", "destination_region"), "destination", "left")
        .join(sections, "cmd", "left")
        .fillna("unknown")
        .groupBy(*group_key, "section")
        .agg(F.expr("sum(trade_value) AS trade_value"), F.expr("count(*) AS flows"))
        .selectExpr(
            "*", "sum(double(trade_value)) OVER (PARTITION BY yr) AS world_value"
        )
    )
    return (
        by_section.withColumn("section", F.expr("explode(array(section, 'all'))"))
        .groupBy(*group_key, "section")
        .agg(
            F.expr("sum(trade_value) AS trade_value"),
            F.expr("sum(flows) AS flows"),
            F.expr("sum(trade_value) / max(world_value) AS world_share"),
        )
    )
