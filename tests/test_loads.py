"""Tests for report reconciliation and the jobs that load, revise and export flows."""

import json
from collections import Counter
from pathlib import Path

import pytest

from portolan.catalog import QUERIES
from portolan.plans import export
from portolan.warehouse import constraints, mirror
from portolan.warehouse.countries import country_dimension, countries_to_json
from portolan.warehouse.products import product_dimension
from tests.helpers import (
    assert_tables_equal,
    run_sql_definition,
    make_report,
    collect_sorted_rows,
    table,
)

CLASSIFICATION = [
    ("01", "TOTAL", "01 - Animals"),
    ("0101", "01", "0101 - Horses - live"),
    ("010101", "0101", "Ponies"),
    ("270001", "2700", None),
]


@pytest.fixture(scope="module")
def dimensions(spark):
    country_rows = [
        {"code": n, "ctry_name": f"Land {n}", "iso": f"X{n:02}"} for n in (1, 2)
    ]
    product_codes_df = table(spark, "product_codes", CLASSIFICATION)
    profiles_df = table(spark, "country_profiles", [])
    countries_df = country_dimension(
        table(spark, "country_list", country_rows), profiles_df
    )
    return countries_df, product_dimension(product_codes_df, product_codes_df)


def test_reconcile_prefers_importer_and_falls_back_to_exporter(spark):
    rows = [
        make_report(1, "imports", 1, 2, 10),
        make_report(2, "imports", 1, 2, 11, cmd_code="10101", rt_title="renamed"),
        make_report(3, "imports", 1, 2, None),
        make_report(4, "exports", 1, 2, 12),
        make_report(5, "exports", 2, 1, -3),
        make_report(6, "exports", 3, 1, 8),
        make_report(7, "imports", 3, 1, 0),
        make_report(8, "imports", 4, 1, 9, pt_iso="VAT"),
        make_report(9, "imports", 5, 1, 9, cmd_code="010101\n"),
    ]
    reports_df = table(spark, "trade_reports", rows)
    assert collect_sorted_rows(mirror.reconcile(reports_df)) == [
        (1, 2, 10101, 2014, 11, 12, 11, "Import"),
        (2, 1, 10101, 2014, None, -3, -3, "Export"),
    ]
    importer_only_df = mirror.reconcile(
        reports_df, mirror.LoadScope(importer_only=True)
    )
    assert collect_sorted_rows(importer_only_df, "origin", "trade_value") == [(1, 11)]


def test_ratio_quantiles_are_within_rank_error(spark):
    flows_df = spark.range(1, 30_001).selectExpr(
        "1 AS destination", "id * 7919 % 30011", "100L"
    )
    edge_cases = [(2, 3, 2), (2, None, 5), (2, -4, 2), (3, 5, 0)]
    schema = "destination int, importer_value bigint, exporter_value bigint"
    multi_flow_row, single_flow_row = collect_sorted_rows(
        mirror.compute_ratio_quantiles(table(spark, schema, edge_cases).union(flows_df))
    )
    assert single_flow_row == (2, 1, 1.5, 1.5, 1.5)
    exact_ratios = sorted(n * 7919 % 30011 / 100 for n in range(1, 30_001))
    assert multi_flow_row[1] == len(exact_ratios)
    for quantile, estimate in zip((0.05, 0.5, 0.95), multi_flow_row[2:]):
        assert abs(exact_ratios.index(estimate) / len(exact_ratios) - quantile) < 0.002


def test_fuel_filter_respects_code_level(spark):
    file_name = "annual_imports_2011_2015_A_to_B_4dg.tsv"
    rows = [
        make_report(0, "imports", 1, 2, 5, file_name=file_name, cmd_code=c)
        for c in ("2701", "0270")
    ]
    scope = mirror.LoadScope(code_level=4, drop_fuels=True)
    assert collect_sorted_rows(
        mirror.reconcile(table(spark, "trade_reports", rows), scope), "cmd"
    ) == [(270,)]


def test_export_limits_rows_per_file_and_overwrites_previous_export(
    rough, rough_dir, folder
):
    assert_tables_equal(
        export.export_flows(folder, rough.reports, max_rows=100),
        run_sql_definition("export_flow_files", rough_dir),
    )
    for part_file in Path(folder.path, "flows").glob("part-*"):
        header, *rows = part_file.read_text().splitlines()
        assert header.startswith("origin\torigin_iso\t") and len(rows) <= 100
    second_export_df = export.export_flows(
        folder, rough.reports, mirror.LoadScope(6, 2014, 2014)
    )
    assert set(collect_sorted_rows(second_export_df, "yr")) == {(2014,)}
    remaining_files = {
        path.name for path in Path(folder.path).rglob("*") if path.is_file()
    }
    expected_files = {
        "_FILES",
        *(Path(path).name for path in second_export_df.inputFiles()),
    }
    assert remaining_files == expected_files | {
        f".{name}.crc" for name in expected_files
    }


def test_sample_is_uniform_deterministic_and_limited_to_first_files(spark, folder):
    rows = [
        make_report(n, "imports", n, 1, n + 1, yr=2011 + n % 5)
        | {"file_name": f"annual_imports_2011_2015_P{n % 12:02}_to_Q_6dg.tsv"}
        for n in range(3000)
    ]
    reports_df = table(spark, "trade_reports", rows)
    sample = collect_sorted_rows(export.export_sample(folder, reports_df, size=500))
    assert sample == collect_sorted_rows(
        export.export_sample(folder, reports_df.repartition(5), size=500)
    )
    assert len(set(sample)) == 500
    assert all(origin % 12 < 10 and value == origin + 1 for origin, *_, value in sample)
    assert all(60 < count < 140 for count in Counter(row[3] for row in sample).values())
    assert export.export_sample(folder, reports_df, size=5000).count() == 2500


def test_duplicate_keys_fail_uniqueness_check(spark, dimensions):
    flows_df = table(
        spark, "trade_flows", [(1, 2, 10101, 2014, value) for value in (5, 6, 7)]
    )
    checks_df = constraints.check_keys(
        flows_df, table(spark, "training_rows", []), *dimensions
    )
    assert checks_df.count() == 8
    assert collect_sorted_rows(checks_df.where("NOT passed")) == [
        ("flows_key", 3, 1, False)
    ]


def test_sample_query_returns_distinct_reconciled_flows(spark, medium_dir):
    sample_df = QUERIES["export_flow_sample"](spark, medium_dir)
    assert sample_df.columns == list(mirror.FLOW_COLUMNS)
    assert (
        len(set(collect_sorted_rows(sample_df, *mirror.FLOW_KEY)))
        == sample_df.count()
        == export.SAMPLE_ROWS
    )


def test_every_country_has_one_json_record(spark, rough):
    records = collect_sorted_rows(
        QUERIES["country_json_records"](spark, rough.data_dir), "code", "document"
    )
    assert [(code,) for code, _ in records] == collect_sorted_rows(
        rough.countries, "code"
    )
    assert all(json.loads(document)["code"] == code for code, document in records)


def test_quantile_query_is_within_tolerance_of_exact_ranks(spark, medium_dir):
    flows = run_sql_definition("mirror_flows", medium_dir).to_pandas()
    mirrored_flows = flows.query("importer_value > 0 and exporter_value > 0")
    actual = QUERIES["approx_mirror_ratio_quantiles"](spark, medium_dir).toPandas()
    assert sorted(actual.destination) == sorted(set(mirrored_flows.destination))
    for row in actual.itertuples():
        ratios = mirrored_flows[mirrored_flows.destination == row.destination].eval(
            "importer_value / exporter_value"
        )
        assert row.flows == len(ratios)
        for column, quantile in mirror.RATIO_QUANTILES.items():
            estimate = getattr(row, column)
            assert (
                (ratios < estimate).mean() - 0.01
                <= quantile
                <= (ratios <= estimate).mean() + 0.01
            )
