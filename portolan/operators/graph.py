"""Shortest paths and connected components in undirected graphs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.components import connected_components
from portolan.sources.scratch import materialize


def build_neighbourhoods(edges_df: DataFrame, graph_col: str) -> DataFrame:
    """Pair each node (``code``) with itself and each adjacent ``other_code``, in either direction.

    Edges run from ``origin`` to ``destination``; an isolated node needs a self-loop to be included.
    ``graph_col`` identifies the graph that an edge belongs to.
    """
    endpoints_expr = "explode(array(origin, destination))"
    endpoints_df = edges_df.selectExpr("*", f"{endpoints_expr} AS code")
    pairs_df = endpoints_df.selectExpr(
        graph_col, "code", f"{endpoints_expr} AS other_code"
    )
    return pairs_df.distinct()


def compute_hop_distances(adjacency_df: DataFrame, graph_col: str) -> DataFrame:
    """Return the shortest path length in ``hops`` for every pair of connected nodes.

    Runs a breadth-first search over the output of `build_neighbourhoods`, one hop per join.
    """
    adjacency_df = materialize(adjacency_df)
    pair_key = [graph_col, "code", "other_code"]
    edges_df = adjacency_df.selectExpr(graph_col, "code AS via", "other_code")
    frontiers = [adjacency_df.filter("code = other_code")]
    while not frontiers[-1].isEmpty():
        reached_df = (
            frontiers[-1]
            .withColumnRenamed("other_code", "via")
            .join(edges_df, [graph_col, "via"])
        )
        # In an undirected graph a hop goes back at most one level, so two frontiers are enough.
        visited_df = reduce(DataFrame.unionByName, frontiers[-2:])
        frontiers.append(
            materialize(
                reached_df.select(pair_key)
                .distinct()
                .join(visited_df, pair_key, "left_anti")
            )
        )
    distance_dfs = (
        frontier.withColumn("hops", F.lit(hops))
        for hops, frontier in enumerate(frontiers)
    )
    return reduce(DataFrame.unionByName, distance_dfs)


def summarize_components(adjacency_df: DataFrame, graph_col: str) -> DataFrame:
    """Return each node's component (its smallest reachable code), component size and degree.

    ``adjacency_df`` is the output of `build_neighbourhoods`.
    """
    edges_df = materialize(adjacency_df).selectExpr(
        f"struct({graph_col}, code) AS node",
        f"struct({graph_col}, other_code AS code) AS other",
    )
    nodes_df = (
        edges_df.groupBy("node")
        .agg(F.expr("count(*) - 1 AS degree"))
        .join(connected_components(edges_df), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    sizes_df = nodes_df.groupBy("component").agg(F.expr("count(*) AS component_size"))
    return nodes_df.join(sizes_df, "component").selectExpr(
        "node.*", "component.code AS component", "component_size", "degree"
    )
