"""Plan the requests of a download and track its progress.

The API accepts at most five years, five partners and twenty product codes per request. A download
therefore has one file per side, five-year period and group of partners, and fills each file with
one request per batch of codes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.codes import validate_code_level
from portolan.functions.requests import (
    LIST_SEPARATOR,
    extract_query_parameter,
    extract_requested_codes,
)
from portolan.operators.ordering import cut_points, with_position
from portolan.operators.sizing import broadcast_if_small, explode_along_axis
from portolan.warehouse.countries import exists_throughout

YEARS_PER_FILE = 5
PARTNERS_PER_FILE = 5
CODES_PER_REQUEST = 20

# The API code for each side, and the query string template for a request.
SIDE_CODES = {"imports": 1, "exports": 2}
QUERY_FORMAT = (
    "?type=C&freq=%s&px=HS&ps=%s&r=all&p=%s&rg=%s&cc=%s&fmt=json&max=50000&head=M"
)


@dataclass(frozen=True)
class DownloadSpec:
    """The scope of a download. Files of a monthly download cover one year instead of five."""

    code_level: int = 6
    first_yr: int = 1996
    last_yr: int = 2015
    sides: Sequence[str] = tuple(SIDE_CODES)
    monthly: bool = False

    def __post_init__(self) -> None:
        validate_code_level(self.code_level)
        if self.first_yr > self.last_yr:
            raise ValueError(
                f"first_yr {self.first_yr} lies after last_yr {self.last_yr}"
            )
        if not self.sides or set(self.sides) - set(SIDE_CODES):
            raise ValueError(
                f"sides must be among {tuple(SIDE_CODES)}, not {self.sides!r}"
            )

    @property
    def periods(self) -> list[tuple[int, int]]:
        """The first and last year of each file."""
        length = 1 if self.monthly else YEARS_PER_FILE
        starts = range(self.first_yr, self.last_yr + 1, length)
        return [(start, min(start + length - 1, self.last_yr)) for start in starts]


def build_partner_groups(
    countries: DataFrame, periods: Sequence[tuple[int, int]]
) -> DataFrame:
    """Split the countries that exist throughout each period into groups of five, in name order."""
    period_structs = ", ".join(
        f"struct({first_yr}, {last_yr})" for first_yr, last_yr in periods
    )
    period_cols = "first_yr, last_yr"
    order_by = "ORDER BY ascii_name, code"
    group_window = f"OVER (PARTITION BY {period_cols}, group_no)"
    return (
        countries.selectExpr("*", f"inline(array({period_structs})) AS ({period_cols})")
        .filter(exists_throughout("first_yr", "last_yr"))
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {period_cols} {order_by}) - 1 AS list_index",
        )
        .selectExpr("*", f"int(list_index div {PARTNERS_PER_FILE}) AS group_no")
        .selectExpr(
            "first_yr",
            "last_yr",
            "code",
            "list_index",
            "group_no",
            f"concat(min(ascii_name) {group_window}, '_to_', max(ascii_name) {group_window}) AS group_label",
        )
    )


def find_partner(groups: DataFrame, countries: DataFrame, name: str) -> DataFrame:
    """Filter `build_partner_groups` rows by a country's listed name or its ASCII file name form."""
    matching_countries = countries.filter(
        F.lit(name).isin(countries.ctry_name, countries.ascii_name)
    )
    return groups.join(matching_countries, "code", "left_semi").select(groups.columns)


def assign_code_batches(classification: DataFrame) -> DataFrame:
    """Add each code's lexicographic index within its level and its request batch number."""
    boundaries = cut_points(classification, ["code_level"], "id")
    indexed = with_position(
        classification, ["code_level"], "id", "list_index", boundaries
    )
    return indexed.selectExpr("*", f"list_index div {CODES_PER_REQUEST} AS batch_no")


def plan_download_files(countries: DataFrame, download: DownloadSpec) -> DataFrame:
    """List every file of a download, with the request parameters shared by all its calls."""
    partners_expr = f"array_join(array_sort(collect_list((list_index, code))).code, '{LIST_SEPARATOR}')"
    groups = (
        build_partner_groups(countries, [(download.first_yr, download.last_yr)])
        .groupBy("group_label")
        .agg(F.expr(f"{partners_expr} AS partners"))
    )
    freq = "monthly" if download.monthly else "annual"
    # Monthly import file names have a legacy second underscore, which the call logs rely on.
    prefixes = {side: f"{freq}_{side}_" for side in download.sides}
    if download.monthly and "imports" in prefixes:
        prefixes["imports"] += "_"
    file_specs = []
    for first_yr, last_yr in download.periods:
        months = range(first_yr * 100 + 1, first_yr * 100 + 13)
        years = range(first_yr, last_yr + 1)
        times = LIST_SEPARATOR.join(map(str, months if download.monthly else years))
        file_specs += [
            (f"{prefix}{first_yr}_{last_yr}_", times, SIDE_CODES[s])
            for s, prefix in prefixes.items()
        ]
    spec_structs = ", ".join(f"struct{spec}" for spec in file_specs)
    return groups.selectExpr(
        "*", f"inline(array({spec_structs})) AS (prefix, times, side)"
    ).selectExpr(
        f"concat(prefix, group_label, '_{download.code_level}dg') AS file_name",
        f"'{freq[0].upper()}' AS freq",
        "times",
        "partners",
        "side",
    )


def find_pending_requests(
    files: DataFrame,
    classification: DataFrame,
    code_level: int,
    calls: DataFrame | None = None,
) -> DataFrame:
    """Find the outstanding requests for the files from `plan_download_files`.

    A code is complete for a file once a call that requested it has returned rows. Without a call
    log, all requests are pending.
    """
    codes = classification.filter(f"code_level = {code_level}")
    pending = explode_along_axis(codes.select("id"), files, "file_name")
    if calls is not None:
        completed = calls.filter("row_count > 0").select(
            "file_name", F.explode(extract_requested_codes("api_string")).alias("id")
        )
        # Force a sort-merge join, or Spark sizes `completed` by the compressed log and broadcasts it.
        pending = pending.join(
            completed.hint("merge"), ["file_name", "id"], "left_anti"
        )
    boundaries = cut_points(codes, ["code_level"], "id")
    return (
        with_position(pending, ["file_name"], "id", "place", boundaries)
        .groupBy(
            "file_name", F.expr(f"place div {CODES_PER_REQUEST}").alias("request_no")
        )
        .agg(F.expr("sort_array(collect_list(id)) AS codes"))
    )


def with_request_urls(
    requests: DataFrame, files: DataFrame, endpoint: str = ""
) -> DataFrame:
    """Format `find_pending_requests` rows as the call log's ``hs_codes`` and ``api_string``."""
    codes = F.array_join("codes", LIST_SEPARATOR)
    query = F.format_string(QUERY_FORMAT, "freq", "times", "partners", "side", codes)
    # `files` is small, but Spark can misestimate `requests` as the smaller side of the join.
    return requests.join(broadcast_if_small(files), "file_name").select(
        "file_name",
        "request_no",
        F.expr("concat(codes[0], ' to ', element_at(codes, -1)) AS hs_codes"),
        F.concat(F.lit(endpoint), query).alias("api_string"),
    )


def find_resume_points(calls: DataFrame, classification: DataFrame) -> DataFrame:
    """Find the resume point of each download from its successful calls.

    A download is keyed by side ``rg``, periods ``ps`` and code level. Files are fetched
    sequentially, so all but the most recently started one are complete.
    """
    download_key = ["rg", "ps", "code_level"]
    files = (
        calls.filter("row_count != 0")
        .select(
            extract_query_parameter("api_string", "rg").alias("rg"),
            extract_query_parameter("api_string", "ps").alias("ps"),
            F.expr(r"int(regexp_substr(file_name, r'[0-9](?=dg\z)')) AS code_level"),
            "file_name",
            "call_id",
        )
        .dropna(subset=download_key)
        .groupBy(*download_key, "file_name")
        .agg(F.expr("min(call_id) AS begun"), F.expr("count(*) AS calls"))
    )
    recency_window = f"PARTITION BY {', '.join(download_key)} ORDER BY begun DESC"
    progress = (
        files.selectExpr("*", f"row_number() OVER ({recency_window}) AS age")
        .groupBy(download_key)
        .agg(
            F.expr("count(*) AS files_seen"),
            F.expr("max(file_name) FILTER (WHERE age = 1) AS current_file"),
            F.expr("max(file_name) FILTER (WHERE age = 2) AS completed_file"),
            F.expr("max(calls) FILTER (WHERE age = 1) AS calls_on_current"),
        )
    )
    code_counts = classification.groupBy("code_level").agg(F.expr("count(*) AS codes"))
    fetched_count = f"{CODES_PER_REQUEST} * calls_on_current"
    return progress.join(code_counts, "code_level", "left").selectExpr(
        *download_key,
        "files_seen",
        "current_file",
        "completed_file",
        r"get(regexp_extract_all(completed_file, r'_([^_]*)_[^_]*\z'), 0) AS last_partner",
        "calls_on_current",
        f"files_seen > 1 AND {fetched_count} >= coalesce(codes, 0) AS file_finished",
        f"if(files_seen > 1 AND {fetched_count} < codes, {fetched_count}, 0) AS next_code_index",
    )
