"""End-to-end tests for the refresh jobs and the CLI."""

import json
from dataclasses import replace

import pytest

from portolan import cli
from portolan.catalog import QUERIES
from portolan.dataset import Dataset
from tests.helpers import (
    make_report,
    collect_sorted_rows,
    table,
    make_trade_line,
    training_rows,
)


def test_forecast_and_explain_use_tuned_hyperparameters(spark, store, tmp_path):
    def run_job(job: str, *options: str):
        output_path = f"{tmp_path}/{job}{len(options)}"
        cli.main(
            [job, "--store", store.folder.path, *options, "--output", output_path],
            spark,
        )
        return spark.read.parquet(output_path)

    store.features(1).append(training_rows(spark).filter("target_no = 1"))
    with pytest.raises(SystemExit, match="needs the settings"):
        run_job("forecast", "--tuned")
    trials_df = run_job(
        "tune", "--depth", "1", "--trees", "1", "2", "--validation-years", "1"
    )
    assert collect_sorted_rows(trials_df, "trees", "validation_rows") == [
        (1, 300),
        (2, 300),
    ]
    assert collect_sorted_rows(store.settings.read()) == collect_sorted_rows(
        trials_df.filter("chosen"), *trials_df.columns[:8]
    )

    scores = collect_sorted_rows(run_job("forecast", "--tuned"), "cmd", "proba_pred")
    # Six decision stumps cannot produce more distinct scores than this on these rows.
    assert 1 < len({score for _, score in scores}) <= 16
    explained_scores = collect_sorted_rows(
        run_job("explain", "--tuned").filter("feature = 'rca'"), "cmd", "proba_pred"
    )
    assert explained_scores == [pytest.approx(row) for row in scores]
    assert len(store.forecast.log.history()) == 1
    assert run_job("curve", "--tuned").filter("test_auc_mean > 0.6").count() == 10
    assert set(collect_sorted_rows(run_job("drift"), "yr")) == {
        (2003,),
        (2004,),
        (2005,),
    }


def test_cli_lists_reads_undoes_and_restores_versions(spark, store, capsys):
    def run_cli(*args: str) -> str:
        cli.main([*args, "--store", store.folder.path], spark)
        return capsys.readouterr().out

    for name, value in {"good": 1111, "bad": 2222}.items():
        store.flows.append(table(spark, "trade_flows", [(1, value, 3, 2014, 5)]), name)
    run_cli("undo", "bad")
    assert "undo bad" in run_cli("versions")
    assert "2222" not in run_cli("flows") and "2222" in run_cli(
        "flows", "--version", "1"
    )
    assert run_cli("outdated", "--keep", "1").endswith("/yr=2014\n") and not run_cli(
        "outdated"
    )
    run_cli("restore", "1")
    run_cli("compact")
    assert "compact" in run_cli("versions") and len(store.flows.version.parts) == 1
    run_cli("totals")
    assert collect_sorted_rows(
        store.totals.read().filter("grain = 'exports_by_product'"), "flows"
    ) == [(2,)]


def test_list_prints_every_query_name(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"usage: portolan {name}" in capsys.readouterr().out


def test_cli_options_are_passed_to_jobs(spark, rough_dir, store, tmp_path):
    common_args = ["--data", rough_dir, "--first-yr", "2011", "--last-yr", "2012"]
    cli.main(
        ["plan", *common_args, "--side", "exports", "--output", str(tmp_path / "plan")],
        spark,
    )
    file_names = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "plan")), "file_name"
    )
    assert file_names and all(
        name.startswith("annual_exports_2011_2012_") for (name,) in file_names
    )

    cli.main(
        ["load", *common_args, "--code-level", "4", "--store", store.folder.path], spark
    )
    loaded_rows = collect_sorted_rows(store.at_level(4).flows.read(), "yr", "cmd")
    assert loaded_rows and all(
        2011 <= yr <= 2012 and cmd < 10_000 for yr, cmd in loaded_rows
    )
    assert store.flows.is_empty() and store.products.is_empty()


def test_import_converts_raw_files_to_queryable_dataset(spark, tmp_path):
    file_name = "annual_imports_2011_2015_A_to_B_6dg"
    region = {"id": "R", "value": "Rim "}
    weights = {9: 1.5, 7: "n/a"}
    lines = [
        make_trade_line(**make_report(0, "imports", 1, 2, v, net_weight=w))
        for v, w in weights.items()
    ]
    product_codes = [("01", "TOTAL"), ("0101", "01"), ("010101", "0101")]
    profile = {
        "id": "X01",
        "name": "Isle",
        "latitude": "1.5",
        "longitude": "",
        "region": region,
    }
    observation = {
        "indicator": {"id": "population"},
        "country": {"value": "Isle"},
        "date": "2001",
    }
    raw_files = {
        f"landing/{file_name}.tsv": "\n".join(
            ["AltQuantity", *lines, "a line made up to be bad"]
        ),
        "call-log": f"file_name,hs_codes,api_string,time_stamp,row_count\n{file_name},1 to 1,?,,2",
        "country-list": "code,name,a,b,c,iso2,iso,from,to\n1,Isle,,,,NA,X01,1990,2020",
        "classification": json.dumps(
            {
                "results": [
                    {"id": code, "parent": parent, "text": f"{code} - x"}
                    for code, parent in product_codes
                ]
            }
        ),
        "profiles": json.dumps([profile]),
        "indicators": json.dumps(
            [observation | {"value": value} for value in (5, "6.5", None)]
        ),
    }
    (tmp_path / "landing").mkdir()
    options = ["--data", str(tmp_path / "data")]
    for path, text in raw_files.items():
        (tmp_path / path).write_text(text)
        source_name = path.split("/")[0]
        options += [f"--{source_name}", str(tmp_path / source_name)]
    cli.main(["import", *options], spark)

    dataset = Dataset(spark, str(tmp_path / "data"))
    assert dataset.table("landed_lines").count() == 4
    assert collect_sorted_rows(dataset.reports, "trade_value", "net_weight") == [
        (7, None),
        (9, 1.5),
    ]
    assert collect_sorted_rows(
        QUERIES["mirror_flows"](spark, dataset.data_dir), "trade_value"
    ) == [(7,)]
    assert collect_sorted_rows(
        QUERIES["audit_landed_files"](spark, dataset.data_dir), "status"
    ) == [("ok",)]
    assert collect_sorted_rows(dataset.countries) == [
        (1, "Isle", "NA", "X01", 1.5, None, "Rim ", None)
    ]
    assert collect_sorted_rows(dataset.products, "code", "code_2dg", "name_2dg") == [
        (10101, 1, "x")
    ]
    assert collect_sorted_rows(dataset.indicators, "yr", "obs_value") == [
        (2001, None),
        (2001, 5),
        (2001, 6.5),
    ]


def test_browse_filters_forecast_by_country(spark, store, capsys):
    rows = [
        (1, "004", 7, 0.5, name, f"of {name}", None, None) for name in ("Isle", "Rim")
    ]
    store.forecast.publish(table(spark, "published_forecasts", rows), [1])
    cli.main(["browse", "1", "--store", store.folder.path, "--country", "Isle"], spark)
    stdout = capsys.readouterr().out
    assert "of Isle" in stdout and "Rim" not in stdout
