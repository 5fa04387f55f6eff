"""Shared pytest fixtures: the Spark session and the test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from portolan.dataset import Dataset
from portolan.plans.store import Store
from portolan.session import build_session, changed_settings
from portolan.sources.folders import Folder
from portolan.sources.tables import SCHEMAS

pytest.register_assert_rewrite("tests.helpers")

# Tables that may contain nulls, mapped to their non-nullable columns.
NON_NULL_COLUMNS = {
    "trade_reports": "report_id file_name fetched_at",
    "api_calls": "call_id file_name hs_codes api_string",
    "api_responses": "response_id file_name api_string fetched_at",
    "product_codes": "id",
    "product_chapters": "id",
    "country_list": "code ctry_name",
    "country_profiles": "entry_no",
    "indicator_values": "series ctry_name obs_date",
    "training_rows": (
        "origin cmd yr target_no rca export_destination intensity imports import_origin distance "
        "origin_average cmd_average"
    ),
    "published_forecasts": "target_no origin cmd proba_pred",
}
TABLES_ALLOWING_DUPLICATES = ("indicator_values", "published_forecasts")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "60",
            # On tables this small, JIT-optimizing the generated code costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            "spark.broadcast.blockSize": "128k",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the sf0.001 tables in random row order, injecting nulls and duplicates where allowed."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        arrow_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        num_rows = len(arrow_table)
        for column in sorted(
            set(arrow_table.column_names) - set(NON_NULL_COLUMNS.get(name, "").split())
        ):
            if name in NON_NULL_COLUMNS:
                null_mask = rng.random(num_rows) < 0.03
                masked_values = arrow_table[column].take(
                    pa.array(np.arange(num_rows), mask=null_mask)
                )
                arrow_table = arrow_table.set_column(
                    arrow_table.column_names.index(column), column, masked_values
                )
        duplicate_indices = rng.choice(
            num_rows, num_rows // 10 if name in TABLES_ALLOWING_DUPLICATES else 0
        )
        row_order = rng.permutation(np.append(np.arange(num_rows), duplicate_indices))
        pq.write_table(arrow_table.take(row_order), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def rough(spark: SparkSession, rough_dir: str) -> Dataset:
    return Dataset(spark, rough_dir)


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def store(folder: Folder) -> Store:
    return Store(folder / "store")


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            changed_settings(spark, {name: value})
        )
