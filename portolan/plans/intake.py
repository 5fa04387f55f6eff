"""Ingest the raw files of a download into the tables of a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.sources import lookups
from portolan.sources.folders import Folder, replacing
from portolan.sources.lines import parse_lines, read_landing_folder, with_line_position
from portolan.sources.records import FIELDS
from portolan.sources.scratch import materialize
from portolan.sources.tables import SCHEMAS, conform_to_schema


@dataclass(frozen=True)
class RawFiles:
    """Paths to the raw files, all optional. See `portolan.sources` for the formats."""

    landing: str | None = None
    call_log: str | None = None
    country_list: str | None = None
    classification: str | None = None
    profiles: str | None = None
    indicators: str | None = None


def import_raw_files(data_folder: Folder, raw_files: RawFiles) -> list[str]:
    """Replace the tables that have raw files given, in a single commit, and return their names."""
    spark = data_folder.spark
    readers = {
        "api_calls": (raw_files.call_log, lookups.read_call_log),
        "country_list": (raw_files.country_list, lookups.read_country_list),
        "country_profiles": (raw_files.profiles, lookups.read_profiles),
        "indicator_values": (raw_files.indicators, lookups.read_indicators),
    }
    tables = {
        name: reader(spark, path) for name, (path, reader) in readers.items() if path
    }
    if raw_files.classification:
        classification_df = lookups.read_classification(spark, raw_files.classification)
        is_product_code = F.col("id").rlike("^[0-9]{3}")
        tables["product_codes"] = classification_df.filter(is_product_code)
        tables["product_chapters"] = classification_df.filter(~is_product_code)
    if raw_files.landing:
        tables |= _read_landing_tables(spark, raw_files.landing)

    with replacing(data_folder, []) as staging_folder:
        for name, df in tables.items():
            conform_to_schema(df, SCHEMAS[name]).write.parquet(
                f"{staging_folder.path}/{name}.parquet"
            )
    return list(tables)


def _read_landing_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Return all raw lines and the successfully parsed reports, with IDs in file and line order."""
    lines_df = with_line_position(read_landing_folder(Folder(spark, path)))
    sorted_df = lines_df.orderBy("file_name", "position")
    numbered_df = materialize(
        sorted_df.withColumn("line_id", F.monotonically_increasing_id())
    )
    reports_df = parse_lines(numbered_df, FIELDS).filter("status = 'ok'")
    return {
        "landed_lines": numbered_df,
        "trade_reports": reports_df.withColumnRenamed("line_id", "report_id"),
    }
