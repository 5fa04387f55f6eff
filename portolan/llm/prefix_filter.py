"""Split clusters of candidate sets by their rarest shingles, without pairwise comparisons.

Pages built from one template share most of their shingles, so sketches cannot distinguish them.
With each set sorted rarest first, the intersection of two sets starts at their rarest common
shingle. For similar sets, that shingle must lie in a prefix of both, and its position bounds the
size of a match (the prefix and positional filters of Xiao et al., 2008). A page whose prefix holds
only unique shingles has no match. The cost is linear in the number of shingles, and no similar pair
is separated.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.arrays import parent_indices
from portolan.llm.corpus import store
from portolan.llm.texts import map_texts
from portolan.operators.skew import salted_join


def refine_candidate_clusters(
    members: DataFrame,
    shingle_fn: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
    threshold: float,
) -> DataFrame:
    """Return each ``vertex`` with its new candidate clusters (``crowd``) and its ``centrality``.

    ``members`` is a materialized table with each vertex's ``text`` and a ``root`` shared by vertices
    already known to be connected. Any two similar sets with different roots share a cluster. The
    cluster id is the minimum vertex for a shingle, so sets with many common shingles share few
    clusters.
    """

    def explode_shingles(texts: list[bytes], rows: pa.RecordBatch) -> dict:
        shingles, sizes = shingle_fn(texts)
        id_columns = {
            name: rows[name].take(parent_indices(sizes)) for name in ("vertex", "root")
        }
        return id_columns | {
            "size": sizes.repeat(sizes),
            "shingle": shingles.view(np.int64),
        }

    shingles_df = map_texts(
        members,
        explode_shingles,
        "vertex bigint, root bigint, size bigint, shingle bigint",
    )
    counts_df = shingles_df.groupBy("shingle").agg(F.expr("count(*) AS holders"))
    shared_df = salted_join(
        shingles_df,
        store(counts_df.filter("holders > 1")),
        "shingle",
        "holders",
        ["vertex"],
    )
    # A shingle's rank by descending frequency bounds the overlap if it is the rarest one in common.
    max_overlap = "bigint(row_number() OVER (PARTITION BY vertex ORDER BY holders DESC, shingle)) AS rest"
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    max_match_size = f"rest * {numerator + denominator} div {numerator} - size AS reach"
    filtered_df = shared_df.selectExpr("*", max_overlap).filter(
        f"{denominator} * rest >= {numerator} * size"
    )
    prefixes_df = store(filtered_df.selectExpr(*shingles_df.columns, max_match_size))

    agg_exprs = (
        "count(*) AS holders",
        "min(size) AS least_size",
        "max(reach) AS most_reach",
        "min(vertex) AS crowd",
        "min(root) != max(root) AS is_open",
    )
    buckets_df = prefixes_df.groupBy("shingle").agg(*map(F.expr, agg_exprs))
    buckets_df = store(buckets_df.filter("is_open AND least_size <= most_reach"))
    candidates_df = salted_join(
        prefixes_df, buckets_df, "shingle", "holders", ["vertex"]
    ).filter("size <= most_reach AND reach >= least_size")
    return candidates_df.groupBy("vertex", "crowd").agg(
        F.expr("min(reach / size) AS centrality")
    )
