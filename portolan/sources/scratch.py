"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from portolan.session import is_local
from portolan.sources.folders import Folder, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class _ScratchRegistry:
    """Tracks the folder of each scratch table and the tables created by the current step."""

    def __init__(self):
        self.folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
        self.step: ContextVar[list[DataFrame]] = ContextVar("step")

    def __reduce__(self) -> tuple:
        # Pickle as empty: task closures can reference this module, but do not need the entries.
        return _ScratchRegistry, ()


_owned_folders: dict[tuple[str, str], str] = {}
_scratch_registry = _ScratchRegistry()


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="portolan-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a unique folder on shared storage that is deleted when the application exits."""
    root = get_shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _owned_folders:
        app_folder = OwnedFolder(Folder(spark, root), "portolan-")
        app_folder.remove_at_exit()
        _owned_folders[cache_key] = app_folder.path
    return OwnedFolder(Folder(spark, _owned_folders[cache_key]), f"{prefix}-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return the path of a folder from `new_scratch_folder`."""
    return new_scratch_folder(spark, prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch table.

    Unlike a checkpoint, the table gives Spark accurate size statistics and allows column pruning.
    """
    folder = new_scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder.path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _scratch_registry.folders[table] = folder
    _scratch_registry.step.get([]).append(table)
    return table


def release_tables(*tables: DataFrame) -> None:
    """Delete `materialize` results that will not be read again; other DataFrames are ignored."""
    for table in tables:
        if folder := _scratch_registry.folders.pop(table, None):
            folder.remove()


def run_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Run a step, release its intermediate scratch tables and return its materialized result."""
    step_tables: list[DataFrame] = []
    token = _scratch_registry.step.set(step_tables)
    try:
        result = step()
        result = result if result in _scratch_registry.folders else materialize(result)
    finally:
        _scratch_registry.step.reset(token)
    release_tables(*(table for table in step_tables if table is not result))
    _scratch_registry.step.get([]).extend(
        table for table in step_tables if table is result
    )
    return result
