"""Queries on the state of a download over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from portolan.dataset import Dataset
from portolan.download import audit, planning
from portolan.download.landing import LandingArea
from portolan.download.retry import DownloadArchive, retry_failed
from portolan.sources.lines import parse_lines
from portolan.sources.payloads import explode_records
from portolan.sources.records import FLOW_FIELDS
from portolan.sources.scratch import new_scratch_folder


def partners_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries that exist throughout each download period, grouped as in the files."""
    download = planning.DownloadSpec()
    periods = [*download.periods, (download.first_yr, download.last_yr)]
    return planning.build_partner_groups(
        Dataset(spark, data_dir).listed_countries, periods
    )


def product_codes_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each level's numeric product codes with their names, indexes and request batches."""
    return planning.assign_code_batches(Dataset(spark, data_dir).classification)


def plan_pending_requests(
    spark: SparkSession,
    data_dir: str,
    download: planning.DownloadSpec = planning.DownloadSpec(),
) -> DataFrame:
    """Plan the remaining requests of an interrupted or incomplete download, up to 20 codes each."""
    dataset = Dataset(spark, data_dir)
    files = planning.plan_download_files(dataset.listed_countries, download)
    calls = dataset.calls if dataset.has("api_calls") else None
    return planning.find_pending_requests(
        files, dataset.classification, download.code_level, calls
    )


def pending_request_addresses(
    spark: SparkSession,
    data_dir: str,
    download: planning.DownloadSpec = planning.DownloadSpec(),
    endpoint: str = "",
) -> DataFrame:
    """Return the pending requests as URLs that a client can call."""
    files = planning.plan_download_files(
        Dataset(spark, data_dir).listed_countries, download
    )
    requests = plan_pending_requests(spark, data_dir, download)
    return planning.with_request_urls(requests, files, endpoint)


def download_resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each download's resume point from the call log."""
    dataset = Dataset(spark, data_dir)
    return planning.find_resume_points(dataset.calls, dataset.classification)


def response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw JSON responses into typed report rows."""
    responses = Dataset(spark, data_dir).responses
    return explode_records(responses.select("response_id", "payload"), FLOW_FIELDS)


def land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw responses as trade files in a scratch folder, and return the call log."""
    landing_area = LandingArea(new_scratch_folder(spark, "landing"))
    landing_area.land(Dataset(spark, data_dir).responses)
    return landing_area.log()


def retry_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a scratch copy of the download with retry responses; one row per failed request."""
    dataset = Dataset(spark, data_dir)
    archive = DownloadArchive(new_scratch_folder(spark, "download"))
    archive.add(dataset.reports, dataset.calls)
    return retry_failed(archive, dataset.responses)


def parse_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw lines of trade files into typed columns, flagging malformed lines."""
    return parse_lines(Dataset(spark, data_dir).table("landed_lines")).drop("line_text")


def landed_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files with their parsed names, flagging those that the annual load reads."""
    return audit.build_file_catalog(Dataset(spark, data_dir).reports)


def missing_code_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of expected product codes that are missing from each landed file."""
    dataset = Dataset(spark, data_dir)
    return audit.find_missing_code_runs(dataset.reports, dataset.classification)


def duplicate_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every landed row that duplicates an earlier row in the same file."""
    return audit.find_duplicate_reports(Dataset(spark, data_dir).reports)


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for row count mismatches with the log, product code gaps and duplicates."""
    dataset = Dataset(spark, data_dir)
    return audit.audit_files(dataset.calls, dataset.reports, dataset.classification)
