"""Data quality checks on landed files: file names, row counts, code gaps and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.download.planning import CODES_PER_REQUEST, DownloadSpec
from portolan.functions.hashing import FINGERPRINT_COLUMNS, compute_fingerprint
from portolan.functions.text import try_cast_digits
from portolan.operators.ordering import cut_points, with_position
from portolan.operators.runs import build_bitmaps, find_consecutive_runs
from portolan.operators.sizing import get_parallelism
from portolan.sources.records import FIELD_NAMES
from portolan.sources.scratch import materialize

# The call log and the responses store file names without the extension.
LANDED_FILE_NAME_EXPR = "concat(file_name, '.tsv') AS file_name"
RESERVED_CHAPTER = "77"

_FILE_NAME_PATTERN = (
    r"^(annual|monthly)_(imports|exports)__?([0-9]{4})_([0-9]{4})"
    r"_([^_]+)_to_([^_]+)_([0-9])dg\.tsv\z"
)
_FILE_NAME_FIELDS = {
    "freq": "string",
    "side": "string",
    "first_yr": "int",
    "last_yr": "int",
    "first_partner": "string",
    "last_partner": "string",
    "code_level": "int",
}


def with_fingerprint(reports: DataFrame) -> DataFrame:
    """Add fingerprint columns that identify duplicate reports within a file."""
    return reports.select("*", *compute_fingerprint(["file_name", *FIELD_NAMES]))


def build_file_catalog(
    reports: DataFrame, download: DownloadSpec = DownloadSpec()
) -> DataFrame:
    """Return one row per file with its parsed name; ``selected`` marks the download's files."""
    field_exprs = (
        f"cast(get(regexp_extract_all(file_name, r'{_FILE_NAME_PATTERN}', {group_index}), 0) AS {data_type}) AS {name}"
        for group_index, (name, data_type) in enumerate(
            _FILE_NAME_FIELDS.items(), start=1
        )
    )
    start_years = ", ".join(str(first_yr) for first_yr, _ in download.periods)
    is_selected = f"freq = 'annual' AND code_level = {download.code_level} AND first_yr IN ({start_years})"
    return (
        reports.groupBy("file_name")
        .agg(F.expr("count(*) AS row_count"))
        .selectExpr("*", "startswith(file_name, '.') AS hidden", *field_exprs)
        .selectExpr("*", f"coalesce({is_selected}, false) AS selected")
    )


def reconcile_row_counts(
    calls: DataFrame, reports: DataFrame, row_count_expr: str = "1"
) -> DataFrame:
    """Compare logged and landed row counts per file. Also supports streaming DataFrames.

    ``row_count_expr`` gives the number of landed rows that each row of ``reports`` represents.
    """
    logged = calls.selectExpr(LANDED_FILE_NAME_EXPR, "true AS is_call", "row_count")
    landed = reports.selectExpr(
        "file_name", "false AS is_call", "fetched_at", f"{row_count_expr} AS rows"
    )
    status_expr = """
        CASE WHEN calls = 0 THEN 'not_logged'
             WHEN stored_rows = 0 THEN 'not_found'
             WHEN logged_rows != stored_rows THEN 'mismatch'
             ELSE 'ok' END AS status
    """
    return (
        logged.unionByName(landed, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.expr("count_if(is_call) AS calls"),
            F.expr("coalesce(sum(row_count), 0) AS logged_rows"),
            F.expr("coalesce(sum(rows), 0) AS stored_rows"),
            F.expr("max(fetched_at) AS last_fetched_at"),
        )
        .selectExpr("*", status_expr)
    )


def find_missing_code_runs(reports: DataFrame, classification: DataFrame) -> DataFrame:
    """Find each file's runs of consecutive product codes that are expected at its level but absent.

    A run longer than one request suggests a lost API call. Codes are compared as bitmaps, so a
    file's rows are never sorted and a very large file is distributed across tasks.
    """
    code_level = F.expr(r"int(regexp_substr(file_name, r'[246](?=dg\.tsv\z)'))")
    codes = reports.select(
        "file_name", try_cast_digits("cmd_code", "bigint").alias("code")
    )
    found = build_bitmaps(codes, ["file_name"], "code").withColumnRenamed(
        "bits", "found"
    )
    valid_codes = classification.filter(f"id != '{RESERVED_CHAPTER}'")
    # Codes of up to six digits need fewer than 17,000 bitmap words, small enough to broadcast.
    expected = build_bitmaps(
        valid_codes.withColumn("code", try_cast_digits("id", "bigint")),
        ["code_level"],
        "code",
    )
    missing = (
        found.select("file_name", code_level.alias("code_level"))
        .distinct()
        .repartition(get_parallelism(reports), "file_name")
        .join(F.broadcast(expected), "code_level")
        .join(found, ["file_name", "word"], "left")
        .selectExpr("file_name", "word", "bits & ~ifnull(found, 0) AS bits")
    )
    return find_consecutive_runs(missing, ["file_name"]).selectExpr(
        "file_name",
        "first AS first_code",
        "last AS last_code",
        "last - first + 1 AS run_length",
        f"run_length > {CODES_PER_REQUEST} AS too_long",
    )


def find_duplicate_reports(reports: DataFrame) -> DataFrame:
    """Find reports that duplicate an earlier one in the same file, with line and copy numbers."""
    boundaries = cut_points(reports, ["file_name"], "report_id")
    fingerprints = with_fingerprint(reports).select(
        "report_id", "file_name", *FINGERPRINT_COLUMNS
    )
    lines = materialize(
        with_position(fingerprints, ["file_name"], "report_id", "line_no", boundaries)
    )
    # Spark can split a skewed group of duplicates only if both join inputs are materialized.
    first_occurrences = materialize(
        lines.groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.expr("min(report_id) AS first_report_id"), F.expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    duplicates = lines.join(first_occurrences, list(FINGERPRINT_COLUMNS)).filter(
        "report_id > first_report_id"
    )
    if boundaries:
        boundaries = cut_points(duplicates, ["first_report_id"], "report_id")
    return with_position(
        duplicates, ["first_report_id"], "report_id", "repeat_no", boundaries
    ).selectExpr(
        "report_id",
        "file_name",
        "line_no",
        "first_report_id",
        "repeat_no + 2 AS copy_no",
    )


def audit_files(
    calls: DataFrame, reports: DataFrame, classification: DataFrame
) -> DataFrame:
    """Run the row count, code gap and duplicate checks, returning one row per file.

    Missing or unexpected files are reported in the result instead of raising an error. The reports
    are scanned once and aggregated to one row per file and code, which feeds every check.
    """
    code_stats = materialize(
        with_fingerprint(reports)
        .groupBy("file_name", "cmd_code")
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(
                f"count(*) - count(DISTINCT {', '.join(FINGERPRINT_COLUMNS)}) AS repeats"
            ),
            F.expr("max(fetched_at) AS fetched_at"),
        )
    )
    duplicate_counts = code_stats.groupBy("file_name").agg(
        F.expr("sum(repeats) AS repeats")
    )
    longest_gap = "max_by((first_code, last_code, run_length, too_long), (run_length, -first_code))"
    gaps = (
        find_missing_code_runs(code_stats, classification)
        .groupBy("file_name")
        .agg(F.expr(f"{longest_gap} AS gap"))
    )
    return (
        reconcile_row_counts(calls, code_stats, "rows")
        .join(duplicate_counts, "file_name", "left")
        .join(gaps, "file_name", "left")
        .selectExpr(
            "file_name",
            "CASE WHEN calls > 0 THEN logged_rows END AS logged_rows",
            "stored_rows",
            "status",
            "coalesce(repeats, 0) AS duplicate_rows",
            "gap.first_code AS gap_first",
            "gap.last_code AS gap_last",
            "coalesce(gap.run_length, 0) AS gap_length",
            "coalesce(gap.too_long, false) AS gap_warning",
        )
    )
