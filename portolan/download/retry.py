"""Backfill the gaps that failed requests left in a download."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.download.audit import LANDED_FILE_NAME_EXPR, with_fingerprint
from portolan.functions.hashing import FINGERPRINT_COLUMNS
from portolan.functions.stamps import format_log_timestamp
from portolan.operators.ordering import cut_points, with_running_totals
from portolan.operators.together import run_concurrently
from portolan.sources.folders import Folder, list_complete_batches, new_batch
from portolan.sources.payloads import explode_records, count_payload_records
from portolan.sources.scratch import materialize
from portolan.sources.stored import read_batches
from portolan.sources.tables import SCHEMAS, conform_to_schema

REQUEST_KEY = ("api_string", "hs_codes", "file_name")


@dataclass(frozen=True)
class DownloadArchive:
    """An append-only store of a download's landed reports and call log, committed together."""

    folder: Folder

    def reports(self) -> DataFrame:
        """Read all landed reports."""
        return read_batches(self.folder, "trade_reports", SCHEMAS["trade_reports"])

    def calls(self) -> DataFrame:
        """Read the full call log."""
        return read_batches(self.folder, "api_calls", SCHEMAS["api_calls"])

    def start_from(self, reports: DataFrame, calls: DataFrame) -> None:
        """Seed the archive with an existing download, unless it already contains one."""
        if not list_complete_batches(self.folder):
            self.add(reports, calls)

    def add(self, reports: DataFrame, calls: DataFrame) -> None:
        """Append reports and their log entries atomically; an interrupted run commits neither."""
        with new_batch(self.folder) as batch:
            write_tasks = (
                partial(
                    conform_to_schema(df, SCHEMAS[name]).write.parquet,
                    f"{batch.path}/{name}",
                )
                for name, df in {"trade_reports": reports, "api_calls": calls}.items()
            )
            run_concurrently(self.folder.spark, *write_tasks)


def aggregate_request_totals(calls: DataFrame) -> DataFrame:
    """Count the attempts and returned rows per request. Also supports streaming DataFrames."""
    return calls.groupBy(*REQUEST_KEY).agg(
        F.expr("count(*) AS attempts"),
        F.expr("min(call_id) AS first_call_id"),
        F.expr("max(call_id) AS last_call_id"),
        F.expr("coalesce(sum(row_count), 0) AS delivered"),
    )


def failed_only(totals: DataFrame) -> DataFrame:
    """Filter the output of `aggregate_request_totals` to requests that returned no rows."""
    return totals.filter("delivered = 0").drop("delivered")


def retry_failed(archive: DownloadArchive, responses: DataFrame) -> DataFrame:
    """Append the first non-empty response for each failed request, and return their statuses.

    A response is skipped entirely ('already_present') if its file contains any of its records: the
    call did land, and only its log entry is wrong. An 'appended' response is logged, so its request
    no longer counts as failed. Requests without a non-empty response are reported as 'no_data'.
    """
    failed = failed_only(aggregate_request_totals(archive.calls())).select(
        *REQUEST_KEY, "first_call_id"
    )
    retries = materialize(
        failed.join(_get_first_nonempty_responses(responses), "api_string", "left")
    )
    records = explode_records(
        retries.selectExpr("first_call_id", LANDED_FILE_NAME_EXPR, "response_id").join(
            responses.select("response_id", "fetched_at", "payload"), "response_id"
        )
    )
    records = materialize(with_fingerprint(records))
    status_expr = """
        CASE WHEN response_id IS NULL THEN 'no_data'
             WHEN landed THEN 'already_present'
             ELSE 'appended' END AS status
    """
    flagged = retries.join(
        _find_already_landed_requests(records, archive.reports()),
        "first_call_id",
        "left",
    )
    results = materialize(
        flagged.selectExpr(
            "*", status_expr, "if(status = 'appended', answer_rows, 0) AS rows_added"
        )
    )
    _append_responses(archive, results.filter("status = 'appended'"), records)
    return results.select(*REQUEST_KEY, "status", "response_id", "rows_added")


def _get_first_nonempty_responses(responses: DataFrame) -> DataFrame:
    """Return the earliest response with records for each URL, without shuffling the payloads."""
    nonempty_id = "CASE WHEN answer_rows > 0 THEN response_id END"
    columns = ("response_id", "fetched_at", "answer_rows")
    agg_exprs = (f"min_by({name}, {nonempty_id}) AS {name}" for name in columns)
    with_counts = responses.withColumn("answer_rows", count_payload_records("payload"))
    return with_counts.groupBy("api_string").agg(*map(F.expr, agg_exprs))


def _find_already_landed_requests(records: DataFrame, reports: DataFrame) -> DataFrame:
    """Find the requests with at least one record that already exists in their file."""
    join_keys = list(FINGERPRINT_COLUMNS)
    existing = (
        with_fingerprint(reports)
        .select(join_keys)
        .join(records, join_keys, "left_semi")
        .distinct()
    )
    incoming = records.select("first_call_id", *join_keys).distinct()
    landed = (
        incoming.join(existing, join_keys, "left_semi")
        .select("first_call_id")
        .distinct()
    )
    return landed.withColumn("landed", F.lit(True))


def _append_responses(
    archive: DownloadArchive, accepted: DataFrame, records: DataFrame
) -> None:
    """Append the accepted responses and their log rows, with sequential IDs in arrival order."""
    boundaries, (next_report_id,), (next_call_id,) = run_concurrently(
        archive.folder.spark,
        lambda: cut_points(accepted, ["status"], "response_id"),
        archive.reports().selectExpr("coalesce(max(report_id) + 1, 0)").first,
        archive.calls().selectExpr("coalesce(max(call_id) + 1, 0)").first,
    )
    weights = {"calls": "1", "rows": "rows_added"}
    # Requests logged under the same URL share a response, so offset them to keep the IDs unique.
    tie_index = (
        "(row_number() OVER (PARTITION BY response_id ORDER BY first_call_id) - 1)"
    )
    offsets = with_running_totals(
        accepted, ["status"], "response_id", weights, boundaries
    ).withColumns(
        {
            f"{name}_before": F.expr(f"{name}_before + {tie_index} * {weight}")
            for name, weight in weights.items()
        }
    )
    new_reports = records.join(
        offsets.select("first_call_id", "rows_before"), "first_call_id"
    )
    new_calls = offsets.withColumn("time_stamp", format_log_timestamp("fetched_at"))
    archive.add(
        new_reports.selectExpr(
            "*", f"{next_report_id} + rows_before + record_no AS report_id"
        ),
        new_calls.selectExpr(
            "*", f"{next_call_id} + calls_before AS call_id", "rows_added row_count"
        ),
    )
