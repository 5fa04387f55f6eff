"""Test query plan properties that matter on large tables, and behaviour on empty tables."""

import re

import pyarrow.parquet as pq
import pytest

from portolan.catalog import QUERIES
from portolan.measures.periods import Periods

INEFFICIENT_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition"
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    ["rca_by_period", "ranked_neighbours", "new_advantage_labels", "audit_discoveries"],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, rough_dir, capsys, setting, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_query_plan(QUERIES[name](spark, rough_dir), capsys)
    assert not re.search(f"{INEFFICIENT_PLAN_PATTERN}|BroadcastExchange", plan)


def test_file_audit_broadcasts_only_code_bitmaps(spark, rough_dir, capsys, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_query_plan(QUERIES["audit_landed_files"](spark, rough_dir), capsys)
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan
    )
    assert {re.sub(r"#\w+", "", columns) for columns in broadcast_inputs} == {
        "code_level, word, bits"
    }
    assert not re.search(INEFFICIENT_PLAN_PATTERN, plan)


def test_reconciliation_uses_one_pruned_scan_and_one_shuffle(spark, rough_dir, capsys):
    plan = get_query_plan(QUERIES["mirror_flows"](spark, rough_dir), capsys)
    assert plan.count("ReadSchema") == plan.count("hashpartitioning") == 1
    assert "cmd_desc" not in plan and "GreaterThanOrEqual(yr,1996)" in plan


def test_single_period_query_prunes_year_partitions(rough, store, capsys):
    store.flows.append(rough.flows)
    plan = get_query_plan(Periods([2015]).totals(store.flows.read(), "origin"), capsys)
    assert re.search(r"PartitionFilters: .*>= 2013", plan)


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("ranked_neighbours", "trade_flows", 3),
        ("rca_by_period", "trade_flows", 1),
        ("audit_landed_files", "trade_reports", 1),
        ("treemap_sizes", "published_forecasts", 1),
    ],
)
def test_scan_count_across_jobs_excluding_year_only_scans(
    spark, rough_dir, setting, name, table, scans
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executed_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            status_store.executionsList()
        )
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    earlier_plans = get_executed_plans()
    QUERIES[name](spark, rough_dir).collect()
    final_plans = [
        plan.split("Initial Plan")[0]
        for plan_id, plan in get_executed_plans().items()
        if plan_id not in earlier_plans
    ]
    columns_per_scan = re.findall(
        rf"FileScan parquet \[(.*?)\].*/{table}\.parquet", "\n".join(final_plans)
    )
    assert (
        sum(not re.fullmatch(r"yr#\d+", columns) for columns in columns_per_scan)
        == scans
    )
