"""Feature drift between each year's rows and the earlier rows that a model is trained on.

Computing the Kolmogorov-Smirnov statistic, the maximum gap between two CDFs, directly would require
sorting all earlier rows for every year. Instead, values are first counted in bins, which gives the
gap at each bin's upper edge and an upper bound on the gap within it. Only bins whose bound exceeds
the maximum edge gap are sorted, each independently. Binning is an optimization; results are exact.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from portolan.discovery.features import FEATURES
from portolan.operators.binning import quantile_cuts, with_bin
from portolan.operators.ordering import MAX_SLICES, SLICE_ROWS
from portolan.operators.sizing import (
    MAX_AXIS_VALUES,
    array_literal,
    broadcast_if_small,
    collect_small,
)
from portolan.sources.scratch import materialize

MIN_CUTS = 255

_FEATURE_KEY = ["target_no", "feature"]
_COMPARISON_KEY = [*_FEATURE_KEY, "yr"]
_IS_OWN = "row_yr = yr"
_IS_EARLIER = "row_yr < yr AND labelled"
_SAMPLE_CONDITIONS = {"own": _IS_OWN, "earlier": _IS_EARLIER}


def compute_feature_drift(
    df: DataFrame, features: Sequence[str] = FEATURES, min_cuts: int = MIN_CUTS
) -> DataFrame:
    """Compute drift per target, year and feature against the target's earlier labelled rows.

    ``cases`` and ``earlier_cases`` are the two sample sizes; a year is omitted if either is zero.
    ``max_gap`` is the exact Kolmogorov-Smirnov statistic. ``mean_shift`` is measured in standard
    deviations of the earlier values, or in raw units if those values are constant.
    """
    year_counts = collect_small(df.groupBy("yr").count(), MAX_AXIS_VALUES).to_pydict()
    cut_count = min(
        max(math.ceil(sum(year_counts["count"]) / SLICE_ROWS), min_cuts), MAX_SLICES
    )
    binned_df = _bin_feature_values(df, features, cut_count)
    stat_aggs = map(
        F.expr,
        (f"{func}(value) AS {func}" for func in "count avg var_pop min max".split()),
    )
    bin_stats_df = materialize(
        binned_df.groupBy(*_FEATURE_KEY, "row_yr", "labelled", "bin").agg(*stat_aggs)
    )
    comparison_df = bin_stats_df.withColumn(
        "yr", F.explode(array_literal(year_counts["yr"], IntegerType()))
    )

    edge_gaps_df = materialize(_cdf_gaps_by_bin(comparison_df))
    inner_gaps_df = _max_cdf_gaps_within_bins(
        binned_df, edge_gaps_df.filter("bin % 2 = 0 AND bound > widest")
    )
    return (
        edge_gaps_df.select(inner_gaps_df.columns)
        .union(inner_gaps_df)
        .groupBy(*_COMPARISON_KEY, "own_total", "earlier_total")
        .agg(F.expr("max(gap) AS max_gap"))
        .join(_compute_mean_shifts(comparison_df), _COMPARISON_KEY)
        .selectExpr(
            *(
                "target_no",
                "yr",
                "feature",
                "own_total AS cases",
                "earlier_total AS earlier_cases",
            ),
            *("max_gap", "mean_shift"),
        )
    )


def _bin_feature_values(
    df: DataFrame, features: Sequence[str], cut_count: int
) -> DataFrame:
    """Unpivot and bin the features. A frequent value is a cut point, so it gets its own odd ``bin``."""
    id_cols = [
        "target_no",
        F.expr("yr AS row_yr"),
        F.expr("new_export IS NOT NULL AS labelled"),
    ]
    values_df = df.unpivot(id_cols, list(features), "feature", "value")
    cuts_agg = quantile_cuts("value", cut_count, 2 * cut_count).alias("cuts")
    cuts_df = broadcast_if_small(
        values_df.groupBy(_FEATURE_KEY).agg(cuts_agg), max_rows=256
    )
    return with_bin(
        values_df.join(cuts_df, _FEATURE_KEY), "bin", "cuts", "value", cut_count
    ).drop("cuts")


def _cdf_gap_sql(own_count: str, earlier_count: str) -> str:
    return f"abs(({own_count}) / own_total - ({earlier_count}) / earlier_total)"


def _cdf_gaps_by_bin(comparison_df: DataFrame) -> DataFrame:
    """Compute each bin's preceding row counts, upper-edge CDF ``gap`` and within-bin gap ``bound``."""
    window = f"PARTITION BY {', '.join(_COMPARISON_KEY)}"
    count_aggs = (
        F.expr(f"sum(if({cond}, count, 0)) AS {sample}")
        for sample, cond in _SAMPLE_CONDITIONS.items()
    )
    own_first_gap = _cdf_gap_sql("own_before + own", "earlier_before")
    earlier_first_gap = _cdf_gap_sql("own_before", "earlier_before + earlier")
    return (
        comparison_df.groupBy(*_COMPARISON_KEY, "bin")
        .agg(*count_aggs)
        .selectExpr(
            "*",
            *(
                f"sum({sample}) OVER ({window} ORDER BY bin) - {sample} {sample}_before"
                for sample in _SAMPLE_CONDITIONS
            ),
            *(
                f"sum({sample}) OVER ({window}) AS {sample}_total"
                for sample in _SAMPLE_CONDITIONS
            ),
        )
        .filter("own_total > 0 AND earlier_total > 0")
        .withColumn(
            "gap", F.expr(_cdf_gap_sql("own_before + own", "earlier_before + earlier"))
        )
        .withColumn("bound", F.expr(f"greatest({own_first_gap}, {earlier_first_gap})"))
        .selectExpr("* EXCEPT (own, earlier)", f"max(gap) OVER ({window}) AS widest")
    )


def _max_cdf_gaps_within_bins(binned_df: DataFrame, bins_df: DataFrame) -> DataFrame:
    """Compute the maximum CDF ``gap`` within each given bin, sorting each bin once for all years."""

    def compute_max_gaps(values: pa.Table, comparisons: pa.Table) -> pa.Table:
        _, ranks = np.unique(
            values["value"].fill_null(-np.inf).to_numpy(), return_inverse=True
        )
        years = values["row_yr"].to_numpy()
        is_labelled = values["labelled"].to_numpy()
        gaps = []
        for row in comparisons.to_pylist():
            masks = {
                "own": years == row["yr"],
                "earlier": (years < row["yr"]) & is_labelled,
            }
            own_cdf, earlier_cdf = (
                (row[f"{sample}_before"] + np.bincount(ranks, mask).cumsum())
                / row[f"{sample}_total"]
                for sample, mask in masks.items()
            )
            gaps.append(np.abs(own_cdf - earlier_cdf).max(initial=0))
        return comparisons.select(output_cols).append_column(
            "gap", pa.array(gaps, pa.float64())
        )

    bin_key = [*_FEATURE_KEY, "bin"]
    output_cols = [*_COMPARISON_KEY, "own_total", "earlier_total"]
    bins_df = materialize(bins_df)
    matched_df = binned_df.join(
        broadcast_if_small(bins_df.select(bin_key).distinct()), bin_key, "left_semi"
    )
    values_df = matched_df.selectExpr(
        *bin_key, "row_yr", "labelled", "double(value) AS value"
    )
    cogrouped = values_df.groupBy("bin", *_FEATURE_KEY).cogroup(
        bins_df.groupBy("bin", *_FEATURE_KEY)
    )
    return cogrouped.applyInArrow(
        compute_max_gaps, bins_df.select(*output_cols, "gap").schema
    )


def _compute_mean_shifts(comparison_df: DataFrame) -> DataFrame:
    """Compute mean shifts from bin moments, centred on the earlier mean for numerical stability."""
    window = f"OVER (PARTITION BY {', '.join(_COMPARISON_KEY)})"
    weight = f"if({_IS_EARLIER}, count, NULL)"
    earlier_mean = f"sum({weight} * avg) {window} / sum({weight}) {window} AS centre"
    shift = f"sum(if({_IS_OWN}, count * (avg - centre), 0)) / sum(if({_IS_OWN}, count, NULL))"
    has_variance = (
        f"min(min) FILTER (WHERE {_IS_EARLIER}) < max(max) FILTER (WHERE {_IS_EARLIER})"
    )
    stddev = f"sqrt(sum({weight} * (var_pop + pow(avg - centre, 2))) / sum({weight}))"
    mean_shift = F.expr(
        f"try_divide({shift}, if({has_variance}, {stddev}, 1)) AS mean_shift"
    )
    return (
        comparison_df.selectExpr("*", earlier_mean)
        .groupBy(_COMPARISON_KEY)
        .agg(mean_shift)
    )
