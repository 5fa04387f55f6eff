"""Shares of a country's trade by product and by partner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.measures.periods import PeriodTrade


def compute_destination_shares(trade: PeriodTrade) -> DataFrame:
    """Compute each destination's ``share`` of an origin's exports."""
    share_template = (
        "trade_value[{index}] / sum(trade_value[{index}]) OVER (PARTITION BY origin)"
    )
    shares = trade.bilateral.selectExpr(
        "*", f"{trade.periods.each(share_template)} AS share"
    )
    return trade.periods.unfold(shares)


def compute_supplier_shares(trade: PeriodTrade) -> DataFrame:
    """Compute each ``partner``'s share of a ``country``'s imports.

    An export-only country gets one row per period with a null partner and share.
    """
    imports = trade.periods.unfold(trade.bilateral).withColumnRenamed(
        "origin", "partner"
    )
    return _compute_import_shares(imports, "partner", _importer_totals(trade))


def compute_product_shares(
    trade: PeriodTrade, *, pool_non_exporters: bool = False
) -> DataFrame:
    """Compute each product's share of a ``country``'s imports.

    An export-only country gets one row per period with a null product and share. With
    ``pool_non_exporters``, non-exporting countries use their combined imports as the denominator.
    """
    importers = _importer_totals(trade)
    if pool_non_exporters:
        pooled_total = "sum(imported) OVER (PARTITION BY end_yr, exports)"
        importers = importers.withColumn(
            "imported", F.expr(f"if(exports, imported, {pooled_total})")
        )
    return _compute_import_shares(trade.periods.unfold(trade.imports), "cmd", importers)


def _importer_totals(trade: PeriodTrade) -> DataFrame:
    """Return the ``imported`` total (null if none) and ``exports`` flag per period and country."""
    unpivot_roles = """
        stack(2, destination, trade_value, false, origin, NULL, true)
        AS (country, imported, exports)
    """
    return (
        trade.periods.unfold(trade.bilateral)
        .selectExpr("end_yr", unpivot_roles)
        .groupBy("end_yr", "country")
        .agg(F.expr("sum(imported) AS imported"), F.expr("bool_or(exports) AS exports"))
    )


def _compute_import_shares(
    imports: DataFrame, item_column: str, importers: DataFrame
) -> DataFrame:
    shares = (
        imports.withColumnRenamed("destination", "country")
        .join(importers, ["end_yr", "country"], "left")
        .selectExpr("end_yr", "country", item_column, "trade_value / imported AS share")
    )
    export_only = importers.filter("imported IS NULL").select("end_yr", "country")
    return shares.unionByName(export_only, allowMissingColumns=True)
