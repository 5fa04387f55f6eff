"""Export reconciled flows as TSV, in full or as a sample.

Each export replaces the previous one and lists its files in a hidden ``_FILES`` manifest. A
previous export from the same run is deleted; one from an earlier run is moved to ``_replaced``.
"""

from pyspark.sql import DataFrame

from portolan.download.audit import build_file_catalog
from portolan.download.planning import DownloadSpec
from portolan.operators.keys import sample_by_key
from portolan.operators.sizing import broadcast_if_small
from portolan.sources.folders import Folder, overwriting, read_manifest_paths
from portolan.sources.tsv import tsv_reader, tsv_writer
from portolan.warehouse.mirror import (
    FLOW_COLUMNS,
    FLOW_KEY,
    LoadScope,
    reconcile,
    reconcile_with_iso,
)

MAX_ROWS_PER_FILE = 50_000_000
SAMPLE_ROWS = 1000
SAMPLE_FILES = 10

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def export_flows(
    folder: Folder,
    reports_df: DataFrame,
    scope: LoadScope = LoadScope(drop_fuels=True),
    max_rows: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite ``<folder>/flows`` with at most ``max_rows`` flows per file and read them back."""
    return _replace_export(
        folder, "flows", reconcile_with_iso(reports_df, scope), max_rows
    )


def export_sample(
    folder: Folder,
    reports_df: DataFrame,
    scope: LoadScope = LoadScope(),
    size: int = SAMPLE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Overwrite ``<folder>/sample`` with ``size`` random flows and read them back.

    As this is a quick preview, only the first ten files per side and download period are
    reconciled.
    """
    download_spec = DownloadSpec(scope.code_level, scope.first_yr, scope.last_yr)
    files_df = (
        build_file_catalog(reports_df, download_spec)
        .filter("selected")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY side, first_yr ORDER BY file_name) place",
        )
        .filter(f"place <= {SAMPLE_FILES}")
        .select("file_name")
    )
    flows_df = reconcile(
        reports_df.join(broadcast_if_small(files_df), "file_name", "left_semi"), scope
    )
    sample_df = sample_by_key(flows_df.select(*FLOW_COLUMNS), FLOW_KEY, size, seed)
    return _replace_export(folder, "sample", sample_df, MAX_ROWS_PER_FILE)


def _replace_export(
    folder: Folder, name: str, df: DataFrame, max_rows: int
) -> DataFrame:
    if max_rows < 1:
        raise ValueError(f"max_rows must be positive, not {max_rows}")
    with overwriting(folder, name) as staging_folder:
        options = {"maxRecordsPerFile": max_rows, _SUCCESS_MARKER_SETTING: "false"}
        tsv_writer(df).options(**options).save(staging_folder.path)
    return tsv_reader(folder.spark, df.schema.toDDL()).load(
        read_manifest_paths(folder, name)
    )
