"""Live table backfills. Each replays tables from a data directory and returns the final state."""

from pyspark.sql import DataFrame, SparkSession

from portolan.dataset import Dataset
from portolan.model.training import with_year_range
from portolan.sources.scratch import new_scratch_folder, new_scratch_path
from portolan.streaming import live
from portolan.streaming.feeds import replay_table
from portolan.warehouse.mirror import REPORT_COLUMNS


def stream_mirror_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciled flows after replaying all reports."""
    reports = replay_table(spark, data_dir, "trade_reports", REPORT_COLUMNS)
    return live.mirror_flows(new_scratch_folder(spark, "live"), reports).catch_up()


def stream_dedupe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landed reports that were redelivered by restarts and retries."""
    reports = replay_table(spark, data_dir, "trade_reports")
    deduplicated = live.distinct_reports(
        new_scratch_folder(spark, "live"), reports
    ).catch_up()
    output_columns = [
        "file_name",
        "rt_code",
        "pt_code",
        "cmd_code",
        "period_code",
        "trade_value",
    ]
    return deduplicated.select(output_columns)


def stream_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that have received no rows by the end of the call log."""
    calls = replay_table(spark, data_dir, "api_calls")
    return live.failed_requests(new_scratch_folder(spark, "live"), calls).catch_up()


def stream_hourly_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, failures and rows per hour to monitor the API's hourly rate limit."""
    calls = replay_table(spark, data_dir, "api_calls")
    return live.hourly_calls(new_scratch_folder(spark, "live"), calls).catch_up()


def stream_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged and landed row counts per file after replaying both streams."""
    calls = replay_table(spark, data_dir, "api_calls", ["file_name", "row_count"])
    reports = replay_table(
        spark, data_dir, "trade_reports", ["file_name", "fetched_at"]
    )
    return live.manifest(new_scratch_folder(spark, "live"), calls, reports).catch_up()


def stream_yearly_rca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly RCA after replaying all flows, including late-arriving ones."""
    flows = replay_table(spark, data_dir, "trade_flows")
    return live.yearly_advantage(new_scratch_folder(spark, "live"), flows).catch_up()


def stream_export_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export discoveries that remain valid after replaying all flows."""
    flows = replay_table(spark, data_dir, "trade_flows")
    return live.export_discoveries(new_scratch_folder(spark, "live"), flows).catch_up()
