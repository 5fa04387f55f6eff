"""Member-by-member matrices aggregated over a large number of items.

There are few members (countries) and many items (products). A self-join on the item would produce
a row for every pair of members in every item. Instead, each task multiplies its block of items by
its own transpose, and the resulting small *partial matrices* are summed. A partial matrix is stored
as one row: its sorted ``members`` and its ``cells`` in row-major order.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.batches import (
    to_list_array,
    flatten_values,
    build_keyed_batch,
    element_row_indices,
    split_batch_by_group,
)
from portolan.operators.sizing import get_parallelism

FAN_IN = 128
PARTIAL_MATRIX_SCHEMA = "members array<bigint>, cells array<double>"

MatrixFunction = Callable[[np.ndarray, np.ndarray], Mapping]


def build_item_vectors(
    entries_df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    item_col: str,
    value_col: str,
) -> DataFrame:
    """Return one row per group and item, with the parallel arrays ``members`` and ``values``."""
    # collect_list sorts by the grouping key, which is fastest with the highest cardinality first.
    return (
        entries_df.repartition(get_parallelism(entries_df), item_col)
        .groupBy(item_col, *group_cols)
        .agg(
            F.expr(
                f"collect_list(struct({member_col} AS member, {value_col} AS value)) AS cells"
            )
        )
        .selectExpr(
            *group_cols, item_col, "cells.member AS members", "cells.value AS values"
        )
    )


def as_part(members: np.ndarray, matrix: np.ndarray) -> dict[str, pa.Array]:
    """Encode a matrix as the columns of a single partial matrix row."""
    return {
        "members": to_list_array(members[None]),
        "cells": to_list_array(matrix.reshape(1, -1)),
    }


def partial_gram_matrices(
    vectors_df: DataFrame,
    group_cols: Sequence[str],
    layers: tuple[str, Sequence[int]] = ("layer", [0]),
) -> DataFrame:
    """Compute partial Gram matrices (inner products between members) from `build_item_vectors`.

    Values may be arrays, with a null where the member is absent. Each array position then gets its
    own matrix; ``layers`` gives the name and values of the column that identifies these matrices.
    """
    layer_col, labels = layers

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, group_batch in split_batch_by_group(batch, group_cols):
                axis, col_idx = np.unique(
                    flatten_values(group_batch["members"]), return_inverse=True
                )
                row_idx = element_row_indices(group_batch["members"])
                layer_values = (
                    flatten_values(group_batch["values"])
                    .reshape(len(row_idx), -1)
                    .T.astype(float, "C")
                )
                for label, values in zip(labels, layer_values):
                    non_null = np.flatnonzero(~np.isnan(values))
                    block = np.zeros((len(group_batch), len(axis)))
                    block[row_idx[non_null], col_idx[non_null]] = values[non_null]
                    used_idx = np.flatnonzero(np.bincount(col_idx[non_null]))
                    partial = as_part(
                        axis[used_idx], (block.T @ block)[np.ix_(used_idx, used_idx)]
                    )
                    yield build_keyed_batch(
                        {**key, layer_col: pa.scalar(label, pa.int32())}, partial
                    )

    schema = f"{vectors_df.select(*group_cols).schema.toDDL()}, {layer_col} int, {PARTIAL_MATRIX_SCHEMA}"
    return vectors_df.select(*group_cols, "members", "values").mapInArrow(
        compute_partials, schema
    )


def sum_matrices(
    partials_df: DataFrame,
    group_cols: Sequence[str],
    result_fn: MatrixFunction,
    result_schema: str,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Sum each group's partial matrices and convert the result to rows.

    ``result_fn`` receives the group's sorted members and the matrix, and returns arrays for the
    columns in ``result_schema`` (DDL), which follow the group columns. With many tasks, a tree
    aggregation is used so that no single task has to read all partial matrices.
    """

    def sum_by_key(
        df: DataFrame, key: list[str], finalize: MatrixFunction, schema: str
    ) -> DataFrame:
        def sum_group(
            key_values: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield build_keyed_batch(
                dict(zip(key, key_values)), finalize(*_sum_partial_matrices(batches))
            )

        return df.groupBy(key).applyInArrow(
            sum_group, f"{df.select(key).schema.toDDL()}, {schema}"
        )

    num_branches = get_parallelism(partials_df)
    while (num_branches := math.ceil(num_branches / fan_in)) > 1:
        branched_df = partials_df.withColumn(
            "branch", F.expr(f"spark_partition_id() % {num_branches}")
        )
        partials_df = sum_by_key(
            branched_df, [*group_cols, "branch"], as_part, PARTIAL_MATRIX_SCHEMA
        )
    return sum_by_key(partials_df, list(group_cols), result_fn, result_schema)


def _sum_partial_matrices(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    axis, total = np.zeros(0, np.int64), np.zeros((0, 0))

    def submatrix_index(members: np.ndarray) -> tuple:
        return np.ix_(*[axis.searchsorted(members)] * 2)

    for batch in batches:
        for members, cells in zip(batch["members"], batch["cells"]):
            members, prev_axis, prev_total = members.values.to_numpy(), axis, total
            axis = np.union1d(prev_axis, members)
            if len(axis) > len(prev_axis):
                total = np.zeros((len(axis), len(axis)))
                total[submatrix_index(prev_axis)] = prev_total
            total[submatrix_index(members)] += cells.values.to_numpy().reshape(
                len(members), len(members)
            )
    return axis, total
