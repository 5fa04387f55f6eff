"""Live table definitions. Each applies the logic of its batch counterpart to a stream.

Trade data is revised years later and a download can resume after weeks, so late data is never
dropped: there are no watermarks, and the state holds only a few numbers per key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.discovery.labels import DiscoveryRule
from portolan.download import audit, retry
from portolan.functions.hashing import FINGERPRINT_COLUMNS
from portolan.functions.stamps import parse_timestamp_hour
from portolan.measures.advantage import compute_rca
from portolan.measures.periods import MIN_SHIPMENT, PeriodTrade
from portolan.model.classifier import Classifier
from portolan.model.training import CASE_KEY
from portolan.sources.folders import Folder
from portolan.sources.records import FIELD_NAMES
from portolan.sources.scratch import materialize
from portolan.streaming.tables import AppendOnlyTable, UpsertTable
from portolan.warehouse import mirror

# Files are downloaded sequentially, so a micro-batch touches only a few of these buckets.
_FILE_BUCKET_EXPR = "pmod(xxhash64(file_name), 16)"


def mirror_flows(
    folder: Folder, reports: DataFrame, scope: mirror.LoadScope = mirror.LoadScope()
) -> UpsertTable:
    """Maintain the reconciled flows. Both sides are stored, so a zeroed flow can reappear."""
    sides = mirror.latest_by_side(mirror.filter_usable_reports(reports, scope))
    return UpsertTable(folder, sides, mirror.FLOW_KEY, "yr", mirror.settle)


def distinct_reports(folder: Folder, reports: DataFrame) -> AppendOnlyTable:
    """Deduplicate non-empty reports, no matter how far apart the duplicates arrive."""
    non_empty = audit.with_fingerprint(reports.dropna(how="all", subset=FIELD_NAMES))
    return AppendOnlyTable(
        folder, non_empty.dropDuplicates(FINGERPRINT_COLUMNS).select(reports.columns)
    )


def failed_requests(folder: Folder, calls: DataFrame) -> UpsertTable:
    """Track the requests that have not returned any rows yet."""
    totals = retry.aggregate_request_totals(calls)
    return UpsertTable(
        folder, totals, retry.REQUEST_KEY, _FILE_BUCKET_EXPR, retry.failed_only
    )


def hourly_calls(folder: Folder, calls: DataFrame) -> UpsertTable:
    """Count calls, failures and rows per hour; unparseable timestamps fall under a null hour."""
    hourly_totals = calls.groupBy(
        parse_timestamp_hour("time_stamp").alias("hour_start")
    ).agg(
        F.expr("count(*) AS calls"),
        F.expr("count_if(coalesce(row_count, 0) = 0) AS failed_calls"),
        F.expr("coalesce(sum(row_count), 0) AS rows_received"),
    )
    return UpsertTable(
        folder, hourly_totals, ["hour_start"], "coalesce(month(hour_start), 0)"
    )


def manifest(folder: Folder, calls: DataFrame, reports: DataFrame) -> UpsertTable:
    """Reconcile logged and landed row counts per file; either stream may lag behind the other."""
    return UpsertTable(
        folder,
        audit.reconcile_row_counts(calls, reports),
        ["file_name"],
        _FILE_BUCKET_EXPR,
    )


def yearly_advantage(folder: Folder, flows: DataFrame) -> UpsertTable:
    """Yearly comparative advantage.

    One flow moves the advantage of every row of its year. Only the totals are therefore stored,
    and the ratios are taken on reading.
    """
    key = ["yr", "origin", "cmd"]

    def with_rca(totals: DataFrame) -> DataFrame:
        rca = compute_rca(PeriodTrade.rolling(materialize(totals), length=1))
        return rca.withColumnRenamed("end_yr", "yr").select(*key, "trade_value", "rca")

    totals = (
        flows.filter("trade_value > 0")
        .groupBy(key)
        .agg(F.expr("sum(trade_value) trade_value"))
    )
    return UpsertTable(folder, totals, key, "yr", with_rca)


def export_discoveries(
    folder: Folder, flows: DataFrame, rule: DiscoveryRule = DiscoveryRule()
) -> UpsertTable:
    """Track each origin-product pair's first sustained export run, if inactive years precede it.

    Whether early years were inactive or simply predate the data depends on the first year of the
    whole stream. Each pair therefore stores the start of its last inactive window, which is
    compared with that year on read.
    """
    min_run = rule.lasting_years
    min_gap = rule.quiet_years
    export_years = (
        f"sort_array(collect_set(CASE WHEN trade_value > {MIN_SHIPMENT} THEN yr END))"
    )
    starts_run = f"(yr, i) -> get(seen, i + {min_run - 1}) = yr + {min_run - 1}"
    follows_gap = f"(yr, i) -> yr <= discovery_yr AND (i = 0 OR yr - get(seen, i - 1) > {min_gap})"
    pairs = (
        flows.groupBy("cmd", "origin")
        .agg(F.expr("min(yr) AS first_seen"), F.expr(f"{export_years} AS seen"))
        .selectExpr("*", f"get(filter(seen, {starts_run}), 0) AS discovery_yr")
        .selectExpr(
            *("origin", "cmd", "first_seen", "discovery_yr"),
            f"discovery_yr + {min_run - 1} AS confirmed_yr",
            "size(filter(seen, yr -> yr < discovery_yr)) AS earlier_export_years",
            f"array_max(filter(seen, {follows_gap})) - {min_gap} AS quiet_from",
        )
    )

    def filter_discoveries(df: DataFrame) -> DataFrame:
        first_yr = df.select(F.min("first_seen")).scalar()
        return df.filter(F.col("quiet_from") >= first_yr).drop(
            "first_seen", "quiet_from"
        )

    return UpsertTable(
        folder,
        pairs,
        ["origin", "cmd"],
        "pmod(xxhash64(origin), 32)",
        filter_discoveries,
    )


def candidate_scores(
    folder: Folder, rows: DataFrame, model_path: str
) -> AppendOnlyTable:
    """Score each unlabelled row with the classifier saved at ``model_path``."""
    scored = Classifier.load(folder.spark, model_path).score(
        rows.filter("new_export IS NULL")
    )
    return AppendOnlyTable(folder, scored.select(*CASE_KEY, "proba_pred"))
