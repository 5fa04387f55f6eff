"""Helpers for building small test DataFrames and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from itertools import product
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from portolan import definitions
from portolan.discovery.features import FEATURES
from portolan.sources.records import FIELD_NAMES
from portolan.sources.scratch import materialize
from portolan.sources.tables import SCHEMAS, local_dataframe


def table(
    spark: SparkSession, name_or_ddl: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, given an input table name or a DDL schema.

    Columns missing from a dict are set to null.
    """
    schema = SCHEMAS.get(name_or_ddl, name_or_ddl)
    columns = StructType.fromDDL(schema).names
    records = (
        [row.get(c) for c in columns] if isinstance(row, Mapping) else row
        for row in rows
    )
    return local_dataframe(spark, records, schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(statement).arrow())


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB."""
    return sql(definitions.build_statement(name), data_dir)


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles must match to nine digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_column_equal(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_column_equal(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name} differ"
    if pa.types.is_list(actual.type):
        _assert_column_equal(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_column_equal(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    actual_values, expected_values = (
        a.drop_null().to_numpy(zero_copy_only=False) for a in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-11, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)


def make_report(
    report_id: int,
    trade_flow: str,
    origin: int,
    destination: int,
    value: int,
    **overrides,
) -> dict:
    """Build a valid annual report from an 'imports' or 'exports' file, with optional field overrides."""
    reporter, partner = (
        (destination, origin) if trade_flow == "imports" else (origin, destination)
    )
    return {
        "report_id": report_id,
        "file_name": f"annual_{trade_flow}_2011_2015_A_to_B_6dg.tsv",
        "fetched_at": datetime(2017, 3, 1),
        "rt_code": reporter,
        "rt_iso": f"X{reporter:02}",
        "pt_code": partner,
        "pt_iso": f"X{partner:02}",
        "cmd_code": "010101",
        "yr": 2014,
        "trade_value": value,
    } | overrides


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs; ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    )


def make_trade_line(**values: object) -> str:
    """Build a tab-separated trade file line with the given fields, leaving the rest empty."""
    return "\t".join(str(values.get(name, "")) for name in FIELD_NAMES)


def training_rows(spark: SparkSession) -> DataFrame:
    """Generate 300 rows per target and year from 2001; rca predicts the label, and 2005 is unlabelled."""
    rng, rows = np.random.default_rng(8), []
    for target_no, yr, cmd in product((1, 2), range(2001, 2006), range(300)):
        features = dict(zip(FEATURES, rng.normal(size=8).tolist())) | {
            "cmd_average": 0.1
        }
        label = int(2 * features["rca"] + features["imports"] + rng.logistic() > 2)
        key = {"target_no": target_no, "origin": 842, "cmd": cmd, "yr": yr}
        rows.append(key | features | {"new_export": label if yr < 2005 else None})
    return materialize(table(spark, "training_rows", rows))


def measure_job_io(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run an action and return the total shuffle write and output metrics of its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setJobGroup(job_group, "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        metrics["written_rows"] += stage.outputRecords()
    return metrics
