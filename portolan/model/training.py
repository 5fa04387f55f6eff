"""Select, standardize and split the rows used for training and prediction."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.discovery.features import FEATURES
from portolan.operators.ordering import MAX_SLICES, get_slice_rows
from portolan.operators.sizing import broadcast_if_small, get_parallelism

CASE_KEY = ("target_no", "origin", "cmd", "yr")
CASE_HASH = f"xxhash64({', '.join(CASE_KEY)})"
RANDOM_BITS = 48

# A target's first year has no historical discovery rates, so it is excluded from training.
_YEAR_RANGE_AGGS = (
    "min(yr) + 1 AS first_train_yr",
    "max(yr) FILTER (WHERE new_export IS NOT NULL) AS last_train_yr",
    "max(yr) FILTER (WHERE new_export IS NULL) AS predict_yr",
)


def compute_year_ranges(df: DataFrame) -> DataFrame:
    """Return each target's training year range and prediction year, with their row counts."""
    target_window = "OVER (PARTITION BY target_no)"
    counts_df = df.groupBy("target_no", "yr", "new_export").count()
    flagged_df = counts_df.selectExpr(
        "*",
        f"new_export IS NOT NULL AND yr > min(yr) {target_window} AS trains",
        f"new_export IS NULL AND yr = max(if(new_export IS NULL, yr, NULL)) {target_window} AS is_open",
    )
    return flagged_df.groupBy("target_no").agg(
        *map(F.expr, _YEAR_RANGE_AGGS),
        F.expr("sum(count) AS stored_rows"),
        F.expr("sum(if(trains, count, 0)) AS train_rows"),
        F.expr("sum(if(trains AND new_export = 1, count, 0)) AS train_positives"),
        F.expr("sum(if(is_open, count, 0)) AS predict_rows"),
    )


def with_year_range(df: DataFrame) -> DataFrame:
    """Add the ``first_train_yr``, ``last_train_yr`` and ``predict_yr`` of each row's target."""
    ranges_df = df.groupBy("target_no").agg(*map(F.expr, _YEAR_RANGE_AGGS))
    return df.join(broadcast_if_small(ranges_df), "target_no")


def filter_labelled(year_range_df: DataFrame) -> DataFrame:
    """Filter the output of `with_year_range` to rows usable for training or testing."""
    return year_range_df.filter("new_export IS NOT NULL AND yr >= first_train_yr")


def filter_prediction_rows(year_range_df: DataFrame) -> DataFrame:
    """Filter the output of `with_year_range` to the unlabelled rows of the prediction year."""
    return year_range_df.filter("new_export IS NULL AND yr = predict_yr")


def stratified_sort_key(stratum: str) -> str:
    """Return a SQL sort key: the small integer ``stratum`` followed by `RANDOM_BITS` hash bits."""
    hash_bits = f"shiftrightunsigned({CASE_HASH}, {64 - RANDOM_BITS})"
    return f"shiftleft(bigint({stratum}), {RANDOM_BITS}) + {hash_bits}"


def with_stratified_order(
    df: DataFrame, group_cols: Sequence[str], stratum: str
) -> DataFrame:
    """Add ``dealt``, each row's rank in its group by the small integer ``stratum``, then by hash.

    Assigning rows round-robin in this order gives exactly stratified splits. A row's rank does not
    depend on rows in later strata.

    The leading hash bits divide each stratum into evenly sized slices. Slice sizes are computed
    from the key columns alone, so the other columns are read and shuffled only once.
    """
    strata_df = df.groupBy(*group_cols, F.expr(stratum).alias("_stratum")).count()
    sizes = strata_df.agg(F.sum("count"), F.max("count")).first()
    num_tasks, num_slices = (
        min(math.ceil((size or 1) / get_slice_rows(df)), MAX_SLICES) for size in sizes
    )
    sliced_df = (
        df.withColumn("_order", F.expr(stratified_sort_key(stratum)))
        .withColumn(
            "_slice",
            F.shiftright("_order", RANDOM_BITS - (num_slices - 1).bit_length()),
        )
        .withColumn("_part", F.struct("_slice", *group_cols))
    )
    offset_sql = f"sum(count) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY _slice) - count"
    counts_df = sliced_df.groupBy("_slice", *group_cols).count()
    offsets_df = counts_df.select(
        F.struct("_slice", *group_cols).alias("_part"), F.expr(f"{offset_sql} _before")
    )
    rank_sql = f"rank() OVER (PARTITION BY _slice, {', '.join(group_cols)} ORDER BY _order) - 1"
    return (
        sliced_df.join(broadcast_if_small(offsets_df), "_part")
        .select(*df.columns, "_order", "_slice", "_before")
        .repartition(max(num_tasks, get_parallelism(df)), "_slice", *group_cols)
        .selectExpr(*df.columns, f"_before + {rank_sql} AS dealt")
    )


def build_year_splits(df: DataFrame, *, later_years_too: bool = False) -> DataFrame:
    """Repeat each labelled row for every ``test_yr`` split it belongs to, flagged with ``is_test``.

    Every year of a target except the earliest is a test year. The training set consists of the
    preceding years or, with ``later_years_too``, of all other years.
    """
    test_years_df = df.groupBy("target_no").agg(
        F.expr("array_remove(collect_set(yr), min(yr)) AS test_years")
    )
    splits_df = df.join(broadcast_if_small(test_years_df), "target_no").selectExpr(
        "* EXCEPT (test_years)", "explode(test_years) AS test_yr"
    )
    filtered_df = splits_df if later_years_too else splits_df.filter("yr <= test_yr")
    return filtered_df.selectExpr("*", "yr = test_yr AS is_test")


def compute_feature_moments(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's ``rows`` and ``positives`` counts and feature ``means`` and ``scales``.

    The scale is the population standard deviation, or 1 for a constant feature.
    """
    means = (
        f"if(min({name}) = max({name}), min({name}), avg({name}))" for name in FEATURES
    )
    scales = (
        f"if(min({name}) = max({name}), 1, stddev_pop({name}))" for name in FEATURES
    )
    return df.groupBy(*group_cols).agg(
        F.expr("count(*) AS rows"),
        F.expr("count_if(new_export = 1) AS positives"),
        F.expr(f"array({', '.join(means)}) AS means"),
        F.expr(f"array({', '.join(scales)}) AS scales"),
    )


def standardize(
    df: DataFrame, moments_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Replace the features with their z-scores, or with null for groups that have no moments."""
    passthrough_cols = (name for name in df.columns if name not in FEATURES)
    z_score_exprs = (
        f"({name} - means[{i}]) / scales[{i}] AS {name}"
        for i, name in enumerate(FEATURES)
    )
    return df.join(broadcast_if_small(moments_df), list(group_cols), "left").selectExpr(
        *passthrough_cols, *z_score_exprs
    )
