"""Size guards for data that is collected to the driver or broadcast."""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from portolan.session import SHUFFLE_PARTITIONS, is_local
from portolan.sources.scratch import materialize

MAX_BROADCAST_ROWS = 50_000
MAX_AXIS_VALUES = 100_000


def get_parallelism(rows: DataFrame) -> int:
    """Return the number of tasks to use for compute-heavy stages with small inputs.

    Spark would otherwise coalesce such small partitions and leave cores idle. In local mode, more
    tasks than cores would only add overhead.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Compute a lookup table once and mark it for broadcast if it has at most ``max_rows`` rows.

    A larger table is materialized instead, so Spark can choose the join strategy by size in bytes
    and split hot keys. Use this where the other side would be shuffled before Spark has size
    statistics for this one.
    """
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return materialize(rows)
    return F.broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def collect_small(rows: DataFrame, max_rows: int) -> pa.Table:
    """Collect a table expected to be small. Raise rather than truncate beyond ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"expected at most {max_rows} rows of {', '.join(rows.columns)}"
        )
    return table


def collect_axis_values(
    rows: DataFrame, column: str, max_values: int = MAX_AXIS_VALUES
) -> list:
    """Collect the sorted distinct values of a column with bounded cardinality, such as years."""
    distinct_values = collect_small(rows.select(column).distinct(), max_values)
    return sorted(distinct_values.column(0).drop_null().to_pylist())


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build a constant array, sent to Spark as one JSON literal instead of element by element."""
    return F.from_json(F.lit(json.dumps(list(values))), ArrayType(element_type))


def explode_along_axis(rows: DataFrame, axis_df: DataFrame, column: str) -> DataFrame:
    """Repeat every row for each value of a small dimension, such as countries, without a join."""
    axis_values = array_literal(
        collect_axis_values(axis_df, column), axis_df.schema[column].dataType
    )
    return rows.repartition(get_parallelism(rows), *rows.columns).withColumn(
        column, F.explode(axis_values)
    )
