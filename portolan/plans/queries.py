"""Dry runs of the jobs: each reads a data folder, writes to a scratch store and reads the output.

The data folder is never modified. To persist a job's output, call it with your own `Store`.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.dataset import Dataset
from portolan.discovery.labels import NEW_ADVANTAGE, NEW_EXPORT, DiscoveryRule
from portolan.download.retry import DownloadArchive
from portolan.forecast.release import prepare_for_publication
from portolan.measures.periods import Years
from portolan.model import training, tuning
from portolan.plans import export
from portolan.plans.history import flows_by_version
from portolan.plans.repair import repair_and_load
from portolan.plans.store import Store
from portolan.sources.lines import write_landing_folder
from portolan.sources.scratch import new_scratch_folder
from portolan.warehouse.mirror import (
    FLOW_COLUMNS,
    FLOW_KEY,
    LoadScope,
    select_winning_reports,
)


def export_flow_files(
    spark: SparkSession, data_dir: str, max_rows: int = export.MAX_ROWS_PER_FILE
) -> DataFrame:
    """Export the reconciled flows, excluding mineral fuels, and read the export back."""
    reports = Dataset(spark, data_dir).reports
    return export.export_flows(
        create_scratch_store(spark).exports, reports, max_rows=max_rows
    )


def export_flow_sample(
    spark: SparkSession, data_dir: str, size: int = export.SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Export a random sample of reconciled flows and read the export back."""
    reports = Dataset(spark, data_dir).reports
    return export.export_sample(
        create_scratch_store(spark).exports, reports, size=size, seed=seed
    )


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty temporary store that is deleted when the application exits."""
    return Store(new_scratch_folder(spark, "store"))
