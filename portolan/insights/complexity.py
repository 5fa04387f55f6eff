"""Economic complexity by the method of reflections (Hidalgo and Hausmann, 2009).

Country and product scores are initialized to their number of comparative advantages. Iterations
then alternate between setting each product's score to the mean of its countries and each country's
to the mean of its products. Two iterations equal one multiplication by a country-by-country matrix.
Building that matrix takes one pass over the country-product links, after which each reflection is
nearly free instead of requiring two joins.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.measures.advantage import collect_advantaged_origins
from portolan.operators.matrices import partial_gram_matrices, sum_matrices
from portolan.operators.sizing import broadcast_if_small
from portolan.sources.scratch import materialize

NUM_REFLECTIONS = 18
_MIN_STDDEV = 1e-12


def compute_complexity_scores(
    advantage: DataFrame, reflections: int = NUM_REFLECTIONS
) -> DataFrame:
    """Compute z-scores per period: countries after ``reflections`` (even), products after one more."""
    if reflections < 0 or reflections % 2:
        raise ValueError(
            f"reflections must be even and not negative, not {reflections}"
        )

    def run_reflections(
        country_codes: np.ndarray, gram_matrix: np.ndarray
    ) -> dict[str, np.ndarray]:
        link_counts = np.rint(gram_matrix.sum(axis=1))
        scores = _z_scores(link_counts)
        for _ in range(reflections // 2):
            scores = _z_scores(gram_matrix @ scores / link_counts)
        return {
            "code": country_codes,
            "links": link_counts.astype(np.int64),
            "complexity": scores,
        }

    origins_by_product = materialize(collect_advantaged_origins(advantage))
    # The matrix counts the products two countries share, each weighted by 1 / its country count.
    vectors = origins_by_product.selectExpr(
        "*", "array_repeat(1 / sqrt(size(members)), size(members)) values"
    )
    score_schema = "code bigint, links bigint, complexity double"
    partial_matrices = partial_gram_matrices(
        vectors.sortWithinPartitions("end_yr"), ["end_yr"]
    )
    country_scores = broadcast_if_small(
        sum_matrices(partial_matrices, ["end_yr"], run_reflections, score_schema)
    )
    product_scores = (
        origins_by_product.selectExpr("end_yr", "cmd", "explode(members) AS code")
        .join(country_scores, ["end_yr", "code"])
        .groupBy("end_yr", "cmd")
        .agg(F.expr("count(*) AS links"), F.expr("avg(complexity) AS score"))
    )
    period_stats = product_scores.groupBy("end_yr").agg(
        F.expr("avg(score) AS mean"), F.expr("stddev_pop(score) AS spread")
    )
    z_score = f"if(spread < {_MIN_STDDEV}, 0, (score - mean) / spread)"
    return country_scores.selectExpr(
        "end_yr", "'country' AS kind", "code", "links", "complexity"
    ).union(
        product_scores.join(period_stats, "end_yr").selectExpr(
            "end_yr", "'product'", "cmd", "links", z_score
        )
    )


def _z_scores(values: np.ndarray) -> np.ndarray:
    stddev = values.std()
    return (
        np.zeros(len(values))
        if stddev < _MIN_STDDEV
        else (values - values.mean()) / stddev
    )
