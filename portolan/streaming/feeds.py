"""Streaming sources for the input tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from portolan.sources.scratch import new_scratch_path
from portolan.sources.tables import SCHEMAS, read_table

REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using an input table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches to backfill a live table.

    A micro-batch consists of whole files. A table with enough files is streamed in place;
    otherwise it is first split into more files in a scratch directory.
    """
    df = read_table(spark, data_dir, table)
    path = f"{data_dir}/{table}.parquet"
    if len(df.inputFiles()) < max(num_batches, 2):
        path = new_scratch_path(spark, table)
        rows_per_batch = math.ceil(df.count() / num_batches)
        df.select(*columns).write.option("maxRecordsPerFile", rows_per_batch).parquet(
            path
        )
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = max(1, (len(df.inputFiles()) + 1) // num_batches)
    return read_file_stream(spark, path, table, files_per_batch).select(*columns)
