"""Input tables of a data directory, each stored as ``<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from portolan.sources.records import RECORD_SCHEMA

SCHEMAS = {
    "trade_flows": "origin bigint, destination bigint, cmd bigint, yr int, trade_value bigint",
    "trade_reports": (
        f"report_id bigint, file_name string, fetched_at timestamp_ntz, {RECORD_SCHEMA}"
    ),
    "landed_lines": "line_id bigint, file_name string, line_text string",
    "api_calls": (
        "call_id bigint, file_name string, hs_codes string, api_string string, "
        "time_stamp string, row_count int"
    ),
    "api_responses": (
        "response_id bigint, file_name string, api_string string, fetched_at timestamp_ntz, "
        "payload string"
    ),
    "product_codes": "id string, parent string, title string",
    "product_chapters": "id string, parent string, title string",
    "country_list": (
        "code bigint, ctry_name string, full_name string, short_name string, remarks string, "
        "iso2 string, iso string, start_yr string, end_yr string"
    ),
    "country_profiles": (
        "entry_no bigint, id string, ctry_name string, latitude string, longitude string, "
        "world_region struct<id: string, title: string>, "
        "income_level struct<id: string, title: string>"
    ),
    "indicator_values": "series string, ctry_name string, obs_date string, obs_value double",
    "training_rows": (
        "origin bigint, cmd bigint, yr int, target_no int, new_export int, rca double, "
        "export_destination double, intensity double, imports double, import_origin double, "
        "distance double, origin_average double, cmd_average double"
    ),
    "published_forecasts": (
        "target_no int, origin string, cmd bigint, proba_pred double, ctry_name string, "
        "cmd_name string, name_2dg string, name_1dg string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT cast(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match a schema."""
    return df.to(StructType.fromDDL(schema))
