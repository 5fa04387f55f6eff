"""Tests for download planning, landing, retries and audits. All URLs are fictitious."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from portolan.dataset import Dataset
from portolan.download import audit, planning, queries
from portolan.download.landing import LandingArea
from portolan.download.retry import DownloadArchive, retry_failed
from portolan.sources.folders import Folder
from portolan.sources.records import FIELDS
from portolan.warehouse.countries import clean_countries
from portolan.warehouse.products import parse_numeric_codes
from tests.helpers import make_report, collect_sorted_rows, table

FILE_NAME = "annual_imports_2011_2015_A_to_B_6dg"
RESPONSE_TIMESTAMP = datetime(2017, 3, 1, 12)


def make_response(response_id: int, url: str, reports: list[dict] | None) -> tuple:
    records = [
        {f.source_name: report.get(f.name) for f in FIELDS} for report in reports or []
    ]
    payload = None if reports is None else json.dumps({"dataset": records})
    return response_id, FILE_NAME, url, RESPONSE_TIMESTAMP, payload


def classification(spark, ids):
    codes_df = table(spark, "product_codes", [{"id": code} for code in ids])
    return parse_numeric_codes(codes_df, table(spark, "product_chapters", []))


@pytest.fixture(scope="module")
def countries(spark):
    names = ["Éa", "Ab", "Cc", "Dd", "Bb", "Zz", "Gone"]
    rows = [
        {
            "code": n + 1,
            "ctry_name": name,
            "iso": f"X{n}",
            "start_yr": "1990",
            "end_yr": "2020",
        }
        for n, name in enumerate(names)
    ]
    rows[-1]["end_yr"] = "2012"
    return clean_countries(table(spark, "country_list", rows))


def test_all_requests_are_pending_without_call_log(spark, countries):
    spec = planning.DownloadSpec(
        code_level=4, first_yr=2010, last_yr=2015, sides=["exports"]
    )
    files_df = planning.plan_download_files(countries, spec)
    codes_df = classification(spark, [f"{n:04}" for n in range(21)] + ["010101"])
    requests_df = planning.find_pending_requests(files_df, codes_df, spec.code_level)
    assert [
        (name, request_no, len(ids))
        for name, request_no, ids in collect_sorted_rows(requests_df)
    ] == [
        (f"annual_exports_{period}_{label}_4dg", request_no, size)
        for period in ("2010_2014", "2015_2015")
        for label in ("Ab_to_Ea", "Zz_to_Zz")
        for request_no, size in ((0, 20), (1, 1))
    ]


def test_monthly_plan_matches_logged_import_and_export_files(spark, medium_dir):
    dataset = Dataset(spark, medium_dir)
    spec = planning.DownloadSpec(6, 2014, 2014, monthly=True)
    logged_df = dataset.calls.filter(
        "startswith(file_name, 'monthly_') AND row_count > 0"
    )
    file_names = set(collect_sorted_rows(logged_df, "file_name"))
    assert {name.split("_")[1] for (name,) in file_names} == {"imports", "exports"}
    files_df = planning.plan_download_files(dataset.listed_countries, spec)
    assert file_names <= set(collect_sorted_rows(files_df, "file_name"))
    pending_df = queries.pending_request_addresses(spark, medium_dir, spec)
    assert pending_df.join(logged_df, ["file_name", "hs_codes"]).isEmpty()


def test_monthly_request_url_covers_twelve_months(spark, countries):
    spec = planning.DownloadSpec(2, 2014, 2014, ["imports"], monthly=True)
    files_df = planning.plan_download_files(countries.filter("code <= 2"), spec)
    requests_df = planning.find_pending_requests(
        files_df, classification(spark, ["01", "02"]), 2
    )
    months = "%2C".join(f"2014{month:02}" for month in range(1, 13))
    assert collect_sorted_rows(
        planning.with_request_urls(requests_df, files_df, "http://trade.example/get")
    ) == [
        (
            "monthly_imports__2014_2014_Ab_to_Ea_2dg",
            0,
            "01 to 02",
            f"http://trade.example/get?type=C&freq=M&px=HS&ps={months}&r=all&p=2%2C1&rg=1"
            "&cc=01%2C02&fmt=json&max=50000&head=M",
        )
    ]


def test_find_partner_matches_accented_and_ascii_names(countries):
    groups_df = planning.build_partner_groups(countries, [(2011, 2015)])
    for name in ("Éa", "Ea"):
        assert collect_sorted_rows(
            planning.find_partner(groups_df, countries, name), "list_index"
        ) == [(4,)]


@pytest.mark.parametrize(
    "wrong", [{"code_level": 5}, {"first_yr": 2016}, {"sides": ["both"]}]
)
def test_download_spec_rejects_invalid_arguments(wrong):
    with pytest.raises(ValueError):
        planning.DownloadSpec(**wrong)


def test_landing_is_idempotent_across_reruns_and_failures(spark, folder, monkeypatch):
    special_char_report = make_report(
        0, "imports", 1, 2, 5, cmd_desc=' "x"\ty\n', pt_title=""
    )
    responses = [
        make_response(1, "?cc=01%2C02", [special_char_report, special_char_report]),
        make_response(2, "?cc=", None),
    ]
    landing_area = LandingArea(folder)
    landing_area.land(table(spark, "api_responses", responses[:1]))
    all_responses_df = table(
        spark, "api_responses", [*responses, make_response(3, "?acc=9", [{}])]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "touch", lambda *_: 1 / 0)
        landing_area.land(all_responses_df)
    for _ in range(2):
        landing_area.land(all_responses_df)
    log_rows = collect_sorted_rows(
        landing_area.log(), "response_id", "first_code", "last_code", "row_count"
    )
    assert log_rows == [(1, "01", "02", 2), (2, None, None, 0), (3, None, None, 1)]
    landed_rows = collect_sorted_rows(
        landing_area.records(), "file_name", "cmd_desc", "pt_title"
    )
    assert (
        landed_rows
        == [(f"{FILE_NAME}.tsv", None, None)]
        + [(f"{FILE_NAME}.tsv", special_char_report["cmd_desc"], "")] * 2
    )
    for part_file in Path(landing_area.landing_folders()[0].path).glob("*/part-*"):
        assert part_file.read_text().startswith("AltQuantity\tCIFValue\t")


def test_retry_appends_each_missing_response_once(spark, folder):
    existing_report = make_report(7, "imports", 1, 2, 5, net_weight=9.0)
    new_report = make_report(0, "imports", 1, 3, 6)
    row_counts = [
        ("fine", 0),
        ("fine", 1),
        ("landed", 0),
        ("lost", None),
        ("lost", 0),
        ("silent", 0),
    ]
    calls = [
        (n, FILE_NAME, "1 to 2", url, None, count)
        for n, (url, count) in enumerate(row_counts)
    ]
    responses = [
        make_response(1, "lost", []),
        make_response(2, "lost", [new_report, new_report]),
        make_response(3, "lost", [new_report]),
        make_response(4, "landed", [new_report, existing_report | {"net_weight": 9}]),
        make_response(5, "silent", None),
        make_response(6, "fine", [new_report]),
    ]
    archive = DownloadArchive(folder)
    archive.add(
        table(spark, "trade_reports", [existing_report]),
        table(spark, "api_calls", calls),
    )
    responses_df = table(spark, "api_responses", responses)
    columns = "api_string", "status", "response_id", "rows_added"
    remaining = [("landed", "already_present", 4, 0), ("silent", "no_data", None, 0)]

    first_retry = collect_sorted_rows(retry_failed(archive, responses_df), *columns)
    assert first_retry == sorted([*remaining, ("lost", "appended", 2, 2)])
    assert (
        collect_sorted_rows(retry_failed(archive, responses_df), *columns) == remaining
    )
    assert collect_sorted_rows(archive.reports(), "report_id", "trade_value") == [
        (7, 5),
        (8, 6),
        (9, 6),
    ]
    assert collect_sorted_rows(archive.calls())[6:] == [
        (6, FILE_NAME, "1 to 2", "lost", RESPONSE_TIMESTAMP.ctime(), 2)
    ]


def test_missing_code_runs_split_at_gaps_in_expected_codes(spark):
    expected_codes = [f"{n:06}" for n in (*range(1, 31), 40, 41)] + [
        "00041",
        "76",
        "77",
        "78",
    ]
    rows = [("a_6dg.tsv", code) for code in ("3", "000025", "35", "x", None)]
    rows += [("b_2dg.tsv", None), ("notes.txt", "1")]
    reports_df = table(spark, "file_name string, cmd_code string", rows)
    assert collect_sorted_rows(
        audit.find_missing_code_runs(reports_df, classification(spark, expected_codes))
    ) == [
        ("a_6dg.tsv", 1, 2, 2, False),
        ("a_6dg.tsv", 4, 24, 21, True),
        ("a_6dg.tsv", 26, 30, 5, False),
        ("a_6dg.tsv", 40, 41, 2, False),
        ("b_2dg.tsv", 76, 76, 1, False),
        ("b_2dg.tsv", 78, 78, 1, False),
    ]


def test_missing_code_runs_of_large_file_are_spread_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    codes_df = spark.range(100_000, 1_000_000)
    landed_df = codes_df.filter("id % 1001 > 2 AND id NOT BETWEEN 300303 AND 700699")
    reports_df = landed_df.selectExpr(
        "'huge_6dg.tsv' AS file_name", "string(id) AS cmd_code"
    )
    runs_df = audit.find_missing_code_runs(
        reports_df, codes_df.selectExpr("string(id) AS id", "6 AS code_level")
    )
    short_runs = [
        (n, n + 2) for n in range(100_100, 999_999, 1001) if not 300_300 <= n <= 700_700
    ]
    expected = sorted([*short_runs, (300_300, 700_702), (999_999, 999_999)])
    assert collect_sorted_rows(runs_df, "first_code", "last_code") == expected
    rows_per_partition = Counter(
        collect_sorted_rows(runs_df.selectExpr("spark_partition_id()"))
    )
    assert max(rows_per_partition.values()) < len(expected) / 3


def test_same_value_in_different_column_or_file_is_not_a_duplicate(spark):
    overrides = [{"cst_code": "x"}, {"cst_desc": "x"}, {"cst_code": ""}]
    overrides += [{}, {}, {"file_name": "b"}, {}]
    rows = [
        {"report_id": 10 * n, "file_name": "a"} | fields
        for n, fields in enumerate(overrides)
    ]
    duplicates_df = audit.find_duplicate_reports(table(spark, "trade_reports", rows))
    assert collect_sorted_rows(duplicates_df) == [
        (40, "a", 4, 30, 2),
        (60, "a", 5, 30, 3),
    ]
