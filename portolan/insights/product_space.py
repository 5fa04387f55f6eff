"""Product space density: a product's proximity to a country's advantages (Hidalgo et al., 2007).

A product's *holders* are the countries that export it with comparative advantage, and its
*ubiquity* is their count. The proximity of two products is their number of common holders divided
by the larger ubiquity. Product pairs are never materialized: summed over all products of a given
ubiquity, co-occurrence counts form a country-by-country matrix, so a holder's contribution to a
product's proximities depends only on that holder and the product's ubiquity.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.batches import (
    to_list_array,
    to_dense_block,
    flatten_values,
    build_keyed_batch,
)
from portolan.operators.cogroup import cogroup_blocks
from portolan.operators.matrices import partial_gram_matrices, sum_matrices
from portolan.operators.sizing import (
    MAX_AXIS_VALUES,
    broadcast_if_small,
    collect_small,
    get_parallelism,
)
from portolan.sources.scratch import materialize

# Approximate maximum number of values in a task's contribution lookup table.
BAND_CELLS = 4_000_000


def compute_densities(advantage: DataFrame) -> DataFrame:
    """Compute the ``held`` flag and ``density`` per period, exporting origin and traded product.

    Density is the share of a product's total proximity to other products that comes from products
    held by the origin. It is null if the product has zero proximity to all others.
    """
    advantage_flags = materialize(
        advantage.select("end_yr", "origin", "cmd", "has_advantage")
    )
    origins_agg = F.expr("sort_array(collect_set(origin)) AS origins")
    origins_by_period = broadcast_if_small(
        advantage_flags.groupBy("end_yr").agg(origins_agg), max_rows=1000
    )
    products = materialize(
        advantage_flags.groupBy("cmd", "end_yr")
        .agg(F.expr("collect_list(origin) FILTER (WHERE has_advantage) AS members"))
        .selectExpr("*", "size(members) AS ubiquity")
    )

    proximity_sums = _sum_proximities(
        products.where("ubiquity > 0"),
        _compute_proximity_contributions(products, origins_by_period),
    )
    # Subtract the product's self-proximity of 1, which the sums include.
    density = "least(greatest((parts[place] - int(held)) / (whole - 1), 0), 1)"
    return (
        proximity_sums.unionByName(
            products.where("ubiquity = 0"), allowMissingColumns=True
        )
        .join(origins_by_period, "end_yr")
        .selectExpr("*", "posexplode(origins) AS (place, origin)")
        .selectExpr(
            *("end_yr", "origin", "cmd", "array_contains(members, origin) AS held"),
            f"CASE WHEN whole IS NOT NULL THEN round({density}, 13) END AS density",
        )
    )


def _sum_proximities(products: DataFrame, contributions: DataFrame) -> DataFrame:
    """Sum ``parts`` and ``whole`` from `_compute_proximity_contributions` over each product's holders.

    Products are cogrouped with their period's contributions, whose size does not grow with the
    product count. With very many countries, each period is bucketed by ubiquity to fit in a task.
    """
    contributions = materialize(contributions)
    period_sizes = contributions.groupBy("end_yr").agg(
        F.expr("sum(size(parts)) AS cells")
    )
    periods, cell_counts = (
        collect_small(period_sizes, MAX_AXIS_VALUES).to_pydict().values()
    )
    num_buckets = math.ceil(max(cell_counts, default=1) / BAND_CELLS)
    bucket_col = F.expr(f"bigint(end_yr) * {num_buckets} + ubiquity % {num_buckets}")
    cogroup_key = "band", [
        end_yr * num_buckets + bucket
        for end_yr in periods
        for bucket in range(num_buckets)
    ]

    def build_lookup(table: pa.Table) -> tuple[pd.MultiIndex, np.ndarray]:
        origin_sums = flatten_values(table["parts"].combine_chunks()).reshape(
            len(table), -1
        )
        index = pd.MultiIndex.from_frame(
            table.select(["ubiquity", "holder"]).to_pandas()
        )
        return index, np.column_stack(
            [origin_sums, table["whole"].to_numpy(), table["others"].to_numpy()]
        )

    def sum_contributions(
        lookup: tuple, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        (index, values), ubiquity = lookup, batch["ubiquity"].to_numpy()
        lookup_keys = [ubiquity.repeat(ubiquity), flatten_values(batch["members"])]
        lookup_indices = index.get_indexer(pd.MultiIndex.from_arrays(lookup_keys))
        offsets = ubiquity.cumsum() - ubiquity
        sums = np.zeros((len(batch), values.shape[1]))
        for position in range(ubiquity.max()):
            active_rows = np.flatnonzero(ubiquity > position)
            sums[active_rows] += values[lookup_indices[offsets[active_rows] + position]]
        passthrough_cols = {name: batch[name] for name in ("end_yr", "cmd", "members")}
        totals = pa.array(sums[:, -2].copy(), mask=sums[:, -1] == 0)
        yield pa.RecordBatch.from_pydict(
            passthrough_cols | {"parts": to_list_array(sums[:, :-2]), "whole": totals}
        )

    passthrough_schema = (
        products.select("end_yr", "cmd", "members").schema.toNullable().toDDL()
    )
    schema = f"{passthrough_schema}, parts array<double>, whole double"
    bucketed_dfs = (
        df.withColumn("band", bucket_col) for df in (products, contributions)
    )
    return cogroup_blocks(
        *bucketed_dfs, cogroup_key, "cmd", build_lookup, sum_contributions, schema
    )


def _compute_proximity_contributions(
    products: DataFrame, origins_by_period: DataFrame
) -> DataFrame:
    """Compute each ``holder``'s contribution to the proximities of its products, by ``ubiquity``.

    ``parts`` is the sum over each origin's products, and ``whole`` is the sum over all products.
    """

    def matrix_to_rows(members: np.ndarray, matrix: np.ndarray) -> dict:
        column_labels = to_list_array(np.tile(members, (len(members), 1)))
        return {
            "holder": members,
            "members": column_labels,
            "shared": to_list_array(matrix),
        }

    def compute_holder_contributions(key: tuple, table: pa.Table) -> pa.Table:
        origins = flatten_values(table["origins"].chunk(0)[:1])
        ubiquity = table["ubiquity"].to_numpy()
        shared_counts = to_dense_block(
            *(table[name].combine_chunks() for name in ("members", "shared")), origins
        )
        origin_sums = 1 / np.maximum.outer(ubiquity, ubiquity) @ shared_counts
        holder_index = origins.searchsorted(key[1].as_py())
        columns = {
            "ubiquity": ubiquity,
            "products": shared_counts[:, holder_index].copy(),
            "others": np.full(len(table), shared_counts[:, holder_index].sum() > 1),
            "whole": origin_sums[:, holder_index].copy(),
            "parts": to_list_array(origin_sums),
        }
        return pa.table(
            build_keyed_batch(dict(zip(("end_yr", "holder"), key)), columns)
        )

    group_keys = ["end_yr", "ubiquity"]
    vectors = products.where("ubiquity > 0").selectExpr(
        "*", "array_repeat(1D, ubiquity) AS values"
    )
    matrix_schema = "holder bigint, members array<bigint>, shared array<double>"
    cooccurrences = sum_matrices(
        partial_gram_matrices(vectors, group_keys),
        group_keys,
        matrix_to_rows,
        matrix_schema,
    )
    schema = (
        "end_yr int, holder bigint, ubiquity int, products double, others boolean, whole double, "
        "parts array<double>"
    )
    by_holder = cooccurrences.join(origins_by_period, "end_yr").repartition(
        get_parallelism(vectors), "end_yr", "holder"
    )
    return by_holder.groupBy("end_yr", "holder").applyInArrow(
        compute_holder_contributions, schema
    )
