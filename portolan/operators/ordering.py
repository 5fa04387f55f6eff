"""Exact positions, ranks and running totals in groups too large for one task.

A window function sorts each group in a single task. Here the sort key is first range-partitioned
into slices of about equal size. Windows then run per group and slice, and a small table of slice
totals provides the offsets. Rows that fall exactly on a cut point are all tied and need no window,
so even a single value that dominates a group is distributed across the cluster.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.binning import with_bin
from portolan.operators.sizing import array_literal, get_parallelism
from portolan.sources.scratch import materialize

SLICE_ROWS_SETTING = "spark.portolan.sliceRows"
SLICE_ROWS = 200_000
SLICES_PER_TASK = 4
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 20


def get_slice_rows(rows: DataFrame) -> int:
    """Return the approximate maximum number of rows to sort in one window partition."""
    return int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(SLICE_ROWS)))


def cut_points(rows: DataFrame, group: Sequence[str], key: str) -> list:
    """Return the ``key`` boundaries of task-sized slices, or none if every group fits in one task.

    Cut points only balance the load and never affect results, so they may be computed from any
    cheap table whose groups are at least as large as those to be sorted.
    """
    slice_rows = get_slice_rows(rows)
    if rows.groupBy(*group).count().filter(f"count > {slice_rows}").isEmpty():
        return []
    row_count = rows.count()
    num_slices = min(
        max(math.ceil(row_count / slice_rows), SLICES_PER_TASK * get_parallelism(rows)),
        MAX_SLICES,
    )
    sample_df = (
        rows.select(key)
        .dropna()
        .sample(min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0)
    )
    values = sorted(sample_df.toArrow().column(0).to_pylist())
    return sorted(set(values[:: max(1, len(values) // num_slices)]))


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    key: str,
    weights: Mapping[str, str],
    boundaries: Sequence,
    *,
    descending: bool = False,
) -> DataFrame:
    """Add three sums per named weight expression, partitioned by ``group`` and ordered by ``key``.

    ``<name>_before`` covers the rows with an earlier key, ``<name>_tied`` those with the same key
    (including the current row), and ``<name>_total`` the whole group. ``boundaries`` come from
    `cut_points`.
    """
    if not boundaries:
        return _with_window_totals(rows, group, key, weights, descending)

    with_boundaries_df = rows.withColumn(
        "_cuts", array_literal(boundaries, rows.schema[key].dataType)
    )
    sliced_df = materialize(
        with_bin(with_boundaries_df, "_slice", "_cuts", key, len(boundaries)).drop(
            "_cuts"
        )
    )
    slice_sums_df = sliced_df.groupBy(*group, "_slice").agg(
        *(F.expr(f"sum({weight}) AS slice_{name}") for name, weight in weights.items())
    )
    slice_weights = {f"slice_{name}": f"slice_{name}" for name in weights}
    offsets_df = _with_window_totals(
        slice_sums_df, group, "_slice", slice_weights, descending
    )

    # Structs compare null fields as equal, which makes the join null-safe for group keys.
    join_key = F.struct(*group, "_slice")
    sliced_df = sliced_df.withColumn("_part", join_key)
    offsets_df = materialize(
        offsets_df.withColumn("_part", join_key).drop(*group, "_slice")
    )
    interior_df = _with_window_totals(
        sliced_df.filter("_slice % 2 = 0"), ["_part"], key, weights, descending
    )
    boundary_df = sliced_df.filter("_slice % 2 = 1")

    # Rows on a cut point have no window sums, because they tie with their whole slice.
    total_exprs = []
    for name in weights:
        total_exprs += [
            f"slice_{name}_before + coalesce({name}_before, 0) AS {name}_before",
            f"coalesce({name}_tied, slice_{name}_tied) AS {name}_tied",
            f"slice_{name}_total AS {name}_total",
        ]
    return (
        interior_df.join(offsets_df, "_part", "left")
        .unionByName(
            boundary_df.join(offsets_df, "_part", "left"), allowMissingColumns=True
        )
        .selectExpr(*rows.columns, *total_exprs)
    )


def with_position(
    rows: DataFrame,
    group: Sequence[str],
    key: str,
    output_col: str,
    boundaries: Sequence,
) -> DataFrame:
    """Add each row's zero-based rank in its group by ascending ``key``; tied rows share a rank."""
    ranked_df = with_running_totals(rows, group, key, {output_col: "1"}, boundaries)
    return ranked_df.withColumnRenamed(f"{output_col}_before", output_col).drop(
        f"{output_col}_tied", f"{output_col}_total"
    )


def _with_window_totals(
    rows: DataFrame,
    group: Sequence[str],
    key: str,
    weights: Mapping[str, str],
    descending: bool,
) -> DataFrame:
    window = f"PARTITION BY {', '.join(group)} ORDER BY {key} {'DESC' if descending else 'ASC'}"
    total_exprs = []
    for name, weight in weights.items():
        sum_over = f"sum({weight}) OVER ({window} RANGE BETWEEN"
        running_sum = f"{sum_over} UNBOUNDED PRECEDING AND CURRENT ROW)"
        preceding_sum = f"{running_sum} - {sum_over} CURRENT ROW AND CURRENT ROW)"
        before_expr = f"rank() OVER ({window}) - 1L" if weight == "1" else preceding_sum
        total_exprs += [
            f"{before_expr} AS {name}_before",
            f"{running_sum} - ({before_expr}) AS {name}_tied",
            f"{sum_over} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS {name}_total",
        ]
    return rows.selectExpr("*", *total_exprs)
