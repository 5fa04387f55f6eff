"""Reconcile importer and exporter (mirror) reports into one value per flow.

Importers record trade more carefully because they levy duties on it, so the importer's latest
report takes precedence and the exporter's is only a fallback. Both sides are combined in one
aggregation instead of a join, which also collapses duplicate reports before the shuffle.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions.codes import (
    validate_code_level,
    is_mineral_fuel,
    is_excluded_territory,
)
from portolan.functions.text import try_cast_digits

FLOW_KEY = ("origin", "destination", "cmd", "yr")
FLOW_COLUMNS = (*FLOW_KEY, "trade_value")
COUNTRY_COLUMNS = ("rt_code", "rt_iso", "pt_code", "pt_iso")
REPORT_COLUMNS = (
    "report_id",
    "file_name",
    *COUNTRY_COLUMNS,
    "cmd_code",
    "yr",
    "trade_value",
)
RATIO_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


@dataclass(frozen=True)
class LoadScope:
    """Filters that determine which reports a load includes.

    ``drop_fuels`` excludes mineral fuels, whose trade reflects geology rather than know-how.
    ``importer_only`` disables the fallback to the exporter's value.
    """

    code_level: int = 6
    first_yr: int = 1996
    last_yr: int = 2015
    drop_fuels: bool = False
    importer_only: bool = False

    def __post_init__(self) -> None:
        validate_code_level(self.code_level)
        if self.first_yr > self.last_yr:
            raise ValueError(
                f"first_yr {self.first_yr} lies after last_yr {self.last_yr}"
            )


def is_from_trade_files(freq: str, code_level: int) -> Column:
    """Check that a report comes from an import or export file of this frequency and code level."""
    prefix_checks = (
        f"startswith(file_name, '{freq}_{side}_')" for side in ("imports", "exports")
    )
    return F.expr(
        f"({' OR '.join(prefix_checks)}) AND endswith(file_name, '_{code_level}dg.tsv')"
    )


def orient_reports(reports: DataFrame, freq: str) -> DataFrame:
    """Map reporter and partner to ``origin`` and ``destination``; add ``cmd`` and ``is_import``."""
    flagged = reports.withColumn(
        "is_import", F.expr(f"startswith(file_name, '{freq}_imports_')")
    )
    return flagged.select(
        "*",
        F.expr("if(is_import, pt_code, rt_code) AS origin"),
        F.expr("if(is_import, rt_code, pt_code) AS destination"),
        try_cast_digits("cmd_code", "bigint").alias("cmd"),
    )


def build_validation_rules(scope: LoadScope) -> dict[str, Column]:
    """Return the ordered conditions an oriented report must meet, keyed by rejection reason."""
    rules = {
        "other_file": is_from_trade_files("annual", scope.code_level),
        "bad_product": F.expr("cmd IS NOT NULL"),
        "bad_year": F.expr(
            f"yr IS NOT NULL AND yr >= {scope.first_yr} AND yr <= {scope.last_yr}"
        ),
        "no_country": F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in COUNTRY_COLUMNS)
        ),
        "no_value": F.expr("trade_value IS NOT NULL"),
        "territory": ~(
            is_excluded_territory("rt_iso") | is_excluded_territory("pt_iso")
        ),
    }
    if scope.drop_fuels:
        rules["fuel"] = ~is_mineral_fuel("cmd", scope.code_level)
    if scope.importer_only:
        rules["exporter"] = F.col("is_import")
    return rules


def filter_usable_reports(reports: DataFrame, scope: LoadScope) -> DataFrame:
    """Return the oriented annual reports that pass every rule from `build_validation_rules`."""
    return orient_reports(reports, "annual").filter(
        reduce(and_, build_validation_rules(scope).values())
    )


def latest_by_side(
    reports: DataFrame, order_by: str = "report_id", **extra_exprs: str
) -> DataFrame:
    """Return each flow's latest ``importer_value`` and ``exporter_value`` by ``order_by``.

    Expects the output of `filter_usable_reports`. Each of ``extra_exprs`` is taken from the same
    latest reports, as ``importer_<name>`` and ``exporter_<name>``. Also supports streaming input.
    """
    side_conditions = {"importer": "is_import", "exporter": "NOT is_import"}
    return reports.groupBy(*FLOW_KEY).agg(
        *(
            F.expr(
                f"max_by({expr}, CASE WHEN {condition} THEN {order_by} END) AS {side}_{name}"
            )
            for name, expr in {"value": "trade_value", **extra_exprs}.items()
            for side, condition in side_conditions.items()
        )
    )


def settle(sides: DataFrame) -> DataFrame:
    """Add the reconciled ``trade_value`` and its source ``reported_by``; drop zero-value flows."""
    return sides.selectExpr(
        "*",
        "coalesce(importer_value, exporter_value) AS trade_value",
        "if(importer_value IS NULL, 'Export', 'Import') AS reported_by",
    ).filter("trade_value != 0")


def reconcile(
    reports: DataFrame, scope: LoadScope = LoadScope(), order_by: str = "report_id"
) -> DataFrame:
    """Return one row per flow with each side's latest value and the reconciled value."""
    return settle(latest_by_side(filter_usable_reports(reports, scope), order_by))


def select_winning_reports(
    reports: DataFrame, scope: LoadScope = LoadScope()
) -> DataFrame:
    """Return the ``report_id`` that supplies the reconciled value of each flow."""
    sides = latest_by_side(filter_usable_reports(reports, scope), id="report_id")
    return sides.selectExpr(
        *FLOW_KEY, "coalesce(importer_id, exporter_id) AS report_id"
    )


def reconcile_with_iso(reports: DataFrame, scope: LoadScope = LoadScope()) -> DataFrame:
    """Return the reconciled flows with the ISO codes from the report that supplied the value."""
    winning_report = (
        "max(struct(is_import, report_id, trade_value, rt_iso, pt_iso)) AS report"
    )
    return (
        filter_usable_reports(reports, scope)
        .groupBy("cmd", "origin", "destination", "yr")
        .agg(F.expr(winning_report))
        .filter("report.trade_value != 0")
        .selectExpr(
            "origin",
            "if(report.is_import, report.pt_iso, report.rt_iso) AS origin_iso",
            "destination",
            "if(report.is_import, report.rt_iso, report.pt_iso) AS destination_iso",
            "yr",
            "report.trade_value",
            "cmd",
        )
    )


def outcomes_by_file(reports: DataFrame, scope: LoadScope = LoadScope()) -> DataFrame:
    """Count reports and sum their value per file and outcome (kept, or the reason for dropping).

    All valid reports are first labelled 'superseded'. Adjustment rows then move each side's latest
    report to its actual outcome, so no step needs all reports of a flow at once. Intermediate steps
    identify files by a hash of the name, because Spark aggregates numbers much faster than strings.
    """
    file_hash = "xxhash64(file_name)"
    rejections = [
        F.when(~rule, reason) for reason, rule in build_validation_rules(scope).items()
    ]
    labelled = orient_reports(reports, "annual").select(
        "file_name",
        F.expr(f"{file_hash} AS file"),
        F.coalesce(*rejections, F.lit("superseded")).alias("outcome"),
        F.expr("1 AS reports"),
        F.expr("coalesce(trade_value, 0) AS value"),
    )
    adjustment_expr = """
        stack(4,
            importer_file, 'superseded', -1, importer_value,
            exporter_file, 'superseded', -1, exporter_value,
            importer_file, if(importer_value = 0, 'zero', 'kept'), 1, importer_value,
            exporter_file, CASE WHEN importer_file IS NOT NULL THEN 'mirrored'
                                WHEN exporter_value = 0 THEN 'zero'
                                ELSE 'kept' END, 1, exporter_value
        ) AS (file, outcome, reports, value)
    """
    adjustments = latest_by_side(
        filter_usable_reports(reports, scope), file=file_hash
    ).selectExpr(adjustment_expr)
    return (
        labelled.unionByName(
            adjustments.filter("file IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy("file", "file_name", "outcome")
        .agg(F.expr("sum(reports) AS reports"), F.expr("sum(reports * value) AS value"))
        .withColumn("file_name", F.expr("max(file_name) OVER (PARTITION BY file)"))
        .groupBy("file", "file_name", "outcome")
        .agg(F.expr("sum(reports) AS reports"), F.expr("sum(value) AS total_value"))
        .filter("reports > 0")
        .drop("file")
    )


def discrepancies_by_pair(flows: DataFrame) -> DataFrame:
    """Summarize mirror discrepancies and exporter fallback value per country pair and year."""
    has_both = "importer_value IS NOT NULL AND exporter_value IS NOT NULL"
    abs_gap = f"sum(if({has_both}, abs(importer_value - exporter_value), 0))"
    importer_total = f"sum(if({has_both}, importer_value, 0))"
    return flows.groupBy("origin", "destination", "yr").agg(
        F.expr(f"count_if({has_both}) AS both_sides"),
        F.expr("count_if(exporter_value IS NULL) AS importer_only"),
        F.expr("count_if(importer_value IS NULL) AS exporter_only"),
        F.expr(f"{importer_total} AS importer_total"),
        F.expr(f"sum(if({has_both}, exporter_value, 0)) AS exporter_total"),
        F.expr(f"{abs_gap} AS abs_gap"),
        F.expr(f"try_divide({abs_gap}, greatest({importer_total}, 0)) AS gap_ratio"),
        F.expr("sum(if(importer_value IS NULL, trade_value, 0)) AS fallback_value"),
    )


def compute_ratio_quantiles(flows: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quantiles of the importer-to-exporter value ratio for each importer.

    The relative rank error is at most ``1 / accuracy``.
    """
    probs = ", ".join(map(str, RATIO_QUANTILES.values()))
    sketch = f"percentile_approx(importer_value / exporter_value, array({probs}), {accuracy})"
    quantile_columns = (
        f"quantiles[{i}] AS {name}" for i, name in enumerate(RATIO_QUANTILES)
    )
    return (
        flows.filter("importer_value > 0 AND exporter_value > 0")
        .groupBy("destination")
        .agg(F.expr("count(*) AS flows"), F.expr(f"{sketch} AS quantiles"))
        .selectExpr("destination", "flows", *quantile_columns)
    )
