"""Peer analyses: products exported by richer peers, and discovery lift from nearest neighbours."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.discovery.labels import Labels
from portolan.measures.advantage import collect_advantaged_origins
from portolan.measures.neighbours import ROUNDED_WEIGHT, top_k_neighbours
from portolan.operators.sizing import broadcast_if_small, get_parallelism
from portolan.operators.together import run_concurrently
from portolan.sources.scratch import materialize

PEER_INCOME_RATIO_RANGE = (1.5, 2.5)
QUIET_YEARS = 3
NEAREST = 4


def find_richer_peers(incomes: DataFrame) -> DataFrame:
    """Pair each ``origin`` with every ``peer`` that has 1.5 to 2.5 times its ``income_per_head``.

    Incomes are binned by log2 and a peer is at most two bins higher, which allows an equi-join.
    """
    binned = incomes.filter("income_per_head > 0").selectExpr(
        "origin", "income_per_head AS income", "rint(log2(income_per_head)) AS band"
    )
    candidate_bins = binned.selectExpr(
        "origin", "income", "explode(array(band, band + 1, band + 2)) band"
    )
    min_ratio, max_ratio = PEER_INCOME_RATIO_RANGE
    return (
        candidate_bins.join(binned.toDF("peer", "peer_income", "band"), "band")
        .filter(f"peer_income BETWEEN {min_ratio} * income AND {max_ratio} * income")
        .select("origin", "peer")
    )


def find_peer_products(
    panel: DataFrame, peers: DataFrame, similarity: DataFrame
) -> DataFrame:
    """Find products that a country has not exported recently but its peers exported every year.

    Includes the number of such ``peers`` and the one with the highest ``similarity`` to the country.
    """
    weights = similarity.selectExpr(
        "origin", "destination AS peer", "similarity AS weight"
    )
    rank_expr = f"row_number() OVER (PARTITION BY origin ORDER BY {ROUNDED_WEIGHT} DESC, peer) AS place"
    weighted_peers = peers.join(weights, ["origin", "peer"], "left").fillna(
        0.0, ["weight"]
    )
    ranked_peers, recent_exports = run_concurrently(
        panel.sparkSession,
        lambda: broadcast_if_small(weighted_peers.selectExpr("*", rank_expr)),
        lambda: materialize(panel.filter(f"right(history, {QUIET_YEARS}) LIKE '%1%'")),
    )
    continuous_exports = recent_exports.filter("history NOT LIKE '%0%'").selectExpr(
        "origin AS peer", "cmd"
    )
    return (
        continuous_exports.join(ranked_peers, "peer")
        .groupBy("origin", "cmd")
        .agg(
            F.expr("count(*) AS peers"),
            F.expr("min_by(peer, place) AS closest_peer"),
            F.expr("min_by(weight, place) AS similarity"),
        )
        .join(recent_exports, ["origin", "cmd"], "left_anti")
    )


def compute_neighbour_lift(
    labels: Labels, neighbour_lists: DataFrame, advantage: DataFrame
) -> DataFrame:
    """Compute discovery rates by how many of the four nearest neighbours had a prior-year advantage.

    ``lift`` is that rate divided by the overall discovery rate for the same measure.
    """
    origins_by_product = (
        collect_advantaged_origins(advantage)
        .groupBy("cmd")
        .agg(F.expr("map_from_entries(collect_list((end_yr, members))) AS holders"))
    )
    outcomes, origins_by_product, nearest_neighbours = run_concurrently(
        neighbour_lists.sparkSession,
        partial(materialize, labels.outcomes),
        partial(materialize, origins_by_product),
        partial(broadcast_if_small, top_k_neighbours(neighbour_lists, NEAREST)),
    )
    enriched_outcomes = outcomes.repartition(get_parallelism(outcomes), "cmd").join(
        origins_by_product, "cmd", "left"
    )
    has_advantage_template = "if(array_contains(holders, get(neighbours, {})), 1, 0)"
    advantaged_count = F.expr(
        " + ".join(map(has_advantage_template.format, range(NEAREST)))
    ).alias("strong_neighbours")
    measure_window = "OVER (PARTITION BY measure)"
    return (
        Labels(enriched_outcomes, labels.years)
        .by_year()
        .selectExpr(
            "origin", "new_export", "yr - 1 AS end_yr", "holders[yr - 1] AS holders"
        )
        .join(nearest_neighbours, ["end_yr", "origin"])
        .groupBy("measure", advantaged_count)
        .agg(F.expr("count(*) AS candidates"), F.expr("sum(new_export) AS discoveries"))
        .selectExpr("*", "discoveries / candidates AS rate")
        .selectExpr(
            "*",
            f"try_divide(rate, sum(discoveries) {measure_window} / sum(candidates) {measure_window}) AS lift",
        )
    )
