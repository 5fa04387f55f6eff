"""Version history of the fact table: the contents of each version and the action that wrote it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.sources.stored import StoredTable
from portolan.sources.tables import local_dataframe
from portolan.sources.versions import Version, part_value


def list_versions(table: StoredTable) -> DataFrame:
    """Return each version's ``action``, ``load_id`` and ``changed`` partitions."""
    history, rows = table.log.history(), []
    for previous, version in zip([Version(), *history], history):
        changed_partitions = sorted(
            set(map(part_value, set(previous.parts) ^ set(version.parts)))
        )
        rows.append(
            (version.number, version.action, version.load_id, changed_partitions)
        )
    schema = "version_no int, action string, load_id string, changed array<int>"
    return local_dataframe(table.folder.spark, rows, schema)


def flows_by_version(table: StoredTable) -> DataFrame:
    """Aggregate flows, trade value and flows loaded after version 0 by version, origin and year.

    Versions share most of their parts, so each part is read and aggregated only once, no matter
    how many versions reference it.
    """
    history = table.log.history()
    part_versions = [
        (part, version.number) for version in history for part in version.parts
    ]
    is_later_load = ~F.col("load_id").isin([version.load_id for version in history[:1]])
    metrics = {
        "flows": F.count("*"),
        "trade_value": F.sum("trade_value"),
        "loaded_flows": F.count_if(is_later_load),
    }
    return (
        table.read_with_part({part for part, _ in part_versions})
        .groupBy("part", "origin", "yr")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(
            local_dataframe(
                table.folder.spark, part_versions, "part string, version_no int"
            ),
            "part",
        )
        .groupBy("version_no", "origin", "yr")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
