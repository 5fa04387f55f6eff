"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.skew import salted_join
from portolan.sources.scratch import materialize, release_tables


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node it can reach, as ``component``.

    ``edges_df`` has two columns of the same sortable type. Large-star and small-star steps, which
    reconnect a node's larger and smaller neighbours to its minimum, alternate until only stars
    remain (Kiveris et al., 2014). The edge count never grows, and long chains halve in every pass.
    Small-star is skipped while no node has two smaller neighbours, as it would be a no-op.
    """
    oriented_df = edges_df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    current_df = _materialize_edges(oriented_df)
    small_star_next = False
    while True:
        reversed_df = current_df.selectExpr("other AS node", "node AS other")
        node_stats_df = _aggregate_neighbours(current_df.union(reversed_df)).persist()
        check_exprs = "any(lowest < node AND degree > 1)", "any(lower_degree > 1)"
        needs_iteration, has_multiple_parents = node_stats_df.selectExpr(
            *check_exprs
        ).first()
        if not needs_iteration:
            return node_stats_df.unpersist().selectExpr("node", "lowest AS component")
        is_small_star = small_star_next and has_multiple_parents
        joined_df = salted_join(
            current_df if is_small_star else reversed_df,
            node_stats_df,
            "node",
            "degree",
            ["other"],
        )
        node_expr = "explode(array(node, other))" if is_small_star else "other"
        next_df = _materialize_edges(
            joined_df.selectExpr(f"{node_expr} AS node", "lowest AS other")
        )
        node_stats_df.unpersist()
        release_tables(current_df)
        current_df = next_df
        small_star_next = not is_small_star


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(edges_df.filter("node != other").distinct())


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    agg_exprs = (
        "min(least(node, other)) AS lowest",
        "count(*) AS degree",
        "count_if(other < node) AS lower_degree",
    )
    return edges_df.groupBy("node").agg(*map(F.expr, agg_exprs))
