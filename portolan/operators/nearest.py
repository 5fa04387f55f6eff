"""Approximate nearest neighbours by cosine similarity for many low-dimensional sparse vectors.

As in an inverted file (IVF) index, the space is partitioned into cells around pivots sampled from
the data. Each vector is indexed in the cell of its nearest pivot and probes a few of the nearest
cells, which takes about n * sqrt(n) comparisons instead of n * n. The number of probes is
calibrated by running an exact search for a small sample and checking where its neighbours fall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from portolan.operators.batches import to_list_array, to_dense_block
from portolan.operators.keys import sample_by_key
from portolan.operators.sizing import collect_axis_values, get_parallelism
from portolan.sources.scratch import materialize
from portolan.sources.tables import empty_dataframe

BLOCK_ROWS = 2048
MAX_PIVOTS = 16_384
CALIBRATION_VECTORS = 400

_PAIR_SCHEMA = "id bigint, other_id bigint, similarity double"


@dataclass(frozen=True)
class Vectors:
    """Unit vectors stored as the rows of a matrix, sorted by ascending id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, axis: np.ndarray) -> "Vectors":
        """Convert sparse rows to dense, L2-normalized vectors over ``axis``."""
        sorted_table = pa.table(rows).sort_by("id")
        sparse_arrays = (
            sorted_table[name].combine_chunks() for name in ("members", "values")
        )
        matrix = to_dense_block(*sparse_arrays, axis)
        return cls(
            sorted_table["id"].to_numpy(),
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True),
        )

    def best_among(self, candidates: "Vectors", k: int) -> pa.Table:
        """Return each vector's top ``k`` candidates by positive cosine, excluding itself."""
        cosines = np.minimum(self.matrix @ candidates.matrix.T, 1)
        cosines[self.ids[:, None] == candidates.ids] = 0
        rounded = np.round(cosines, 9)
        row_indices = np.arange(len(self.ids))
        top_indices = np.zeros(
            (len(row_indices), min(k, len(candidates.ids))), dtype=int
        )
        for rank in range(top_indices.shape[1]):
            top_indices[:, rank] = rounded.argmax(axis=1)
            rounded[row_indices, top_indices[:, rank]] = -1
        similarity = np.take_along_axis(cosines, top_indices, axis=1)
        row, rank = np.nonzero(similarity > 0)
        columns = [
            self.ids[row],
            candidates.ids[top_indices[row, rank]],
            similarity[row, rank],
        ]
        return pa.table(columns, names=["id", "other_id", "similarity"])


def nearest_by_cosine(
    vectors_df: DataFrame, k: int, recall: float = 0.95, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` rows per ``id``: ``other_id``, exact ``similarity`` and rank (``place``).

    ``vectors_df`` has the parallel arrays ``members`` and ``values``. The search is approximate at
    every input size and finds about ``recall`` of the true neighbours. ``block_rows`` only limits
    the task size.
    """
    vectors_df = materialize(vectors_df.select("id", "members", "values"))
    axis = np.array(
        collect_axis_values(
            vectors_df.selectExpr("explode(members) AS member"), "member"
        )
    )
    num_vectors = vectors_df.count()
    if not num_vectors:
        return _top_k_pairs(empty_dataframe(vectors_df.sparkSession, _PAIR_SCHEMA), k)
    queries_df, candidates_df = _build_cell_blocks(
        vectors_df, axis, num_vectors, k, recall, block_rows
    )

    def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return Vectors.of(queries, axis).best_among(Vectors.of(candidates, axis), k)

    def group_by_block(df: DataFrame) -> GroupedData:
        # Re-alias the columns, because a cogroup loses those that both sides take from one table.
        aliased_df = df.selectExpr(
            *(f"{name} AS {name}" for name in ("block", *vectors_df.columns))
        )
        return aliased_df.repartition(get_parallelism(df), "block").groupBy("block")

    pairs_df = (
        group_by_block(queries_df)
        .cogroup(group_by_block(candidates_df))
        .applyInArrow(search_block, _PAIR_SCHEMA)
    )
    return _top_k_pairs(pairs_df, k)


def _top_k_pairs(pairs_df: DataFrame, k: int) -> DataFrame:
    order_by = "floor(similarity * 1e9 + 0.5) DESC, other_id"
    ranked_df = pairs_df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY id ORDER BY {order_by}) AS place"
    )
    return ranked_df.filter(f"place <= {k}")


def _build_cell_blocks(
    vectors_df: DataFrame,
    axis: np.ndarray,
    num_vectors: int,
    k: int,
    recall: float,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the query and candidate vectors of every cell, keyed by blocks of bounded size.

    A large cell is split into a grid of blocks that covers each query-candidate pair exactly once.
    """
    corpus_df = materialize(_cap_duplicate_vectors(vectors_df, k))
    num_cells = min(math.isqrt(num_vectors), MAX_PIVOTS)
    pivots = Vectors.of(
        sample_by_key(corpus_df, ["id"], num_cells, 0, corpus_df.count()).toArrow(),
        axis,
    ).matrix
    sample = Vectors.of(
        sample_by_key(
            vectors_df, ["id"], CALIBRATION_VECTORS, 1, num_vectors
        ).toArrow(),
        axis,
    )
    num_probes = _estimate_probe_count(sample, corpus_df, axis, pivots, k, recall)
    queries_df = materialize(
        _with_nearest_cells(vectors_df, axis, pivots, num_probes)
    ).selectExpr(*vectors_df.columns, "explode(cells) AS cell")
    candidates_df = materialize(
        _with_nearest_cells(corpus_df, axis, pivots, 1)
    ).selectExpr(*vectors_df.columns, "cells[0] AS cell")

    def count_splits(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.expr(f"ceil(count(*) / {block_rows}) AS {output_col}")
        )

    grid_df = materialize(
        count_splits(queries_df, "rows").join(
            count_splits(candidates_df, "columns"), "cell"
        )
    )

    block_expr = f"(grid_row * columns + grid_column) * {MAX_PIVOTS} + cell AS block"
    queries_df = queries_df.join(grid_df, "cell").selectExpr(
        "*",
        "pmod(xxhash64(id), rows) AS grid_row",
        "explode(sequence(0, columns - 1)) grid_column",
    )
    candidates_df = candidates_df.join(grid_df, "cell").selectExpr(
        "*",
        "pmod(xxhash64(id), columns) AS grid_column",
        "explode(sequence(0, rows - 1)) grid_row",
    )
    return queries_df.selectExpr("*", block_expr), candidates_df.selectExpr(
        "*", block_expr
    )


def _cap_duplicate_vectors(vectors_df: DataFrame, k: int) -> DataFrame:
    """Keep the lowest ``k + 1`` ids per vector direction, as no others can rank in a top ``k``."""
    normalized_expr = (
        "zip_with(members, values, (member, value) -> (member, float(value / largest)))"
    )
    return (
        vectors_df.selectExpr("*", "array_max(values) AS largest")
        .selectExpr("*", f"xxhash64(sort_array({normalized_expr})) AS direction")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY direction ORDER BY id) AS twin_no"
        )
        .filter(f"twin_no <= {k + 1}")
        .select(vectors_df.columns)
    )


def _with_nearest_cells(
    vectors_df: DataFrame, axis: np.ndarray, pivots: np.ndarray, num_cells: int
) -> DataFrame:
    broadcast_pivots = vectors_df.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("array<int>")
    def nearest_cells(members: pa.Array, values: pa.Array) -> pa.Array:
        block = to_dense_block(members, values, axis)
        cells = [
            np.argpartition(-(chunk @ broadcast_pivots.value.T), num_cells - 1, axis=1)[
                :, :num_cells
            ]
            for chunk in np.array_split(block, len(block) // 512 + 1)
        ]
        return to_list_array(np.concatenate(cells).astype(np.int32))

    return vectors_df.withColumn("cells", nearest_cells("members", "values"))


def _estimate_probe_count(
    sample: Vectors,
    corpus_df: DataFrame,
    axis: np.ndarray,
    pivots: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many cells to probe to find ``recall`` of the sample's true neighbours."""

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from sample.best_among(Vectors.of(batch, axis), k).to_batches()

    ground_truth = (
        _top_k_pairs(corpus_df.mapInArrow(search_exact, _PAIR_SCHEMA), k)
        .join(corpus_df.withColumnRenamed("id", "other_id"), "other_id")
        .toArrow()
    )
    if not len(ground_truth):
        return 1
    sparse_arrays = (
        ground_truth[name].combine_chunks() for name in ("members", "values")
    )
    neighbours = to_dense_block(*sparse_arrays, axis)
    neighbour_cells = (neighbours @ pivots.T).argmax(axis=1)
    pivot_scores = (sample.matrix @ pivots.T)[
        sample.ids.searchsorted(ground_truth["id"])
    ]
    required_probes = (
        pivot_scores
        >= np.take_along_axis(pivot_scores, neighbour_cells[:, None], axis=1)
    ).sum(axis=1)
    return int(np.quantile(required_probes, recall, method="higher"))
