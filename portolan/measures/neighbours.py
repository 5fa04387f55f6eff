"""Rank each country's neighbours, nearest first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Round weights to nine decimals so that floating-point summation order cannot break a tie.
ROUNDED_WEIGHT = "floor(weight * 1e9 + 0.5) / 1e9"
REMOTENESS = f"if(measure = 'distance', 1, -1) * {ROUNDED_WEIGHT}"


def build_neighbour_lists(
    weights: DataFrame, *, heaviest_first: bool = False
) -> DataFrame:
    """Rank all countries into a ``neighbours`` array per period, measure and origin.

    Ties are broken by country code. ``heaviest_first`` sorts by descending weight for every
    measure, which puts the farthest country first for 'distance'.
    """
    sort_key = f"-{ROUNDED_WEIGHT}" if heaviest_first else REMOTENESS
    ranked = f"sort_array(collect_list(struct({sort_key} AS remoteness, destination))).destination"
    return weights.groupBy("end_yr", "measure", "origin").agg(
        F.expr(f"{ranked} AS neighbours")
    )


def top_k_neighbours(neighbour_lists: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` countries from `build_neighbour_lists`, excluding the origin itself."""
    nearest = F.expr(f"slice(array_remove(neighbours, origin), 1, {k})")
    return neighbour_lists.withColumn("neighbours", nearest)
