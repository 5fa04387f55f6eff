"""Explain predictions with exact per-feature Shapley values relative to a baseline row.

A feature's contribution is the change in score when its baseline value is replaced by the row's,
averaged over all feature permutations. The permutations need not be enumerated. A leaf is an
axis-aligned box, and a hybrid of the two rows falls in it if and only if it uses the row's value
wherever only the row is in bounds, and the baseline value wherever only the baseline is. The
fraction of permutations in which a feature moves the hybrid into or out of the leaf depends only
on the sizes of these two feature sets (Lundberg et al., 2020).
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.discovery.features import FEATURES
from portolan.model.classifier import Classifier, Model, mean_probability
from portolan.model.trees import NO_SPLIT, Trees, level_nodes
from portolan.sources.tables import local_dataframe

_SET_SIZES = range(len(FEATURES) + 1)
_INTERLEAVINGS = np.array(
    [[math.comb(a + b, a) for b in _SET_SIZES] for a in _SET_SIZES]
)


def explain(classifier: Classifier, df: DataFrame) -> DataFrame:
    """Return one row per input row and ``feature``, with its ``contribution`` to the ``score``.

    The score is the mean of the ensemble members' calibrated log-odds. Contributions sum to the
    score minus ``base_score``, the score of a baseline row with each feature at its training mean
    (``typical_value``). The contribution and both scores are null where ``proba_pred`` is null.
    No shuffle is required.
    """
    num_features = len(FEATURES)
    model_key = classifier.key
    baselines = [
        (model_id, model.scaling.means, _base_score(model))
        for model_id, model in classifier.models.items()
    ]
    schema = f"{model_key} int, _typical array<double>, base_score double"
    feature_structs = ", ".join(
        f"struct('{name}' AS name, {name} AS value)" for name in FEATURES
    )
    return (
        df.withColumn("_figures", classifier.apply(_contributions_and_log_odds))
        .withColumn(
            "_log_odds", F.slice("_figures", num_features + 1, F.size("_figures"))
        )
        .withColumn("proba_pred", mean_probability("_log_odds"))
        .withColumn(
            "score", F.expr("reduce(_log_odds, 0D, (a, b) -> a + b) / size(_log_odds)")
        )
        .join(
            F.broadcast(local_dataframe(df.sparkSession, baselines, schema)),
            model_key,
            "left",
        )
        .selectExpr("*", f"posexplode(array({feature_structs})) AS (_place, _feature)")
        .selectExpr(
            *df.drop(*FEATURES).columns,
            "_feature.name AS feature",
            "_feature.value AS feature_value",
            "get(_typical, _place) AS typical_value",
            *("proba_pred", "score", "base_score"),
            "_figures[_place] AS contribution",
        )
    )


def compute_shapley_values(model: Model, bins: np.ndarray) -> np.ndarray:
    """Return the Shapley values of binned rows, with shape (features, rows).

    Rows on the same side of every split in a tree get identical contributions from that tree, so
    only one row per distinct split pattern is evaluated.
    """
    trees = model.trees
    baseline = _baseline_bins(model)
    leaf_values = trees.values * np.array(model.sigmoids)[:, :1] / trees.members
    lows, highs = (
        bounds.reshape(*leaf_values.shape, -1) for bounds in _leaf_bin_bounds(trees)
    )
    is_reachable = (lows <= highs).all(axis=3)
    total = np.zeros(bins.shape[::-1])
    for tree_idx in np.ndindex(leaf_values.shape[:2]):
        bitmasks = _split_bitmasks(
            trees.features[tree_idx], trees.limits[tree_idx], bins
        )
        _, unique_idx, inverse_idx = np.unique(
            bitmasks, return_index=True, return_inverse=True
        )
        leaves = (
            array[tree_idx][is_reachable[tree_idx]]
            for array in (lows, highs, leaf_values)
        )
        total += _leaf_contributions(
            *leaves, baseline, bins.take(unique_idx, axis=1)
        ).take(inverse_idx, axis=0)
    return total.T


def _split_bitmasks(
    features: np.ndarray, thresholds: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Return a bitmask per row that encodes which side of each split in a tree the row falls on."""
    words = np.zeros((math.ceil(len(features) / 16), bins.shape[1]), np.uint16)
    for node, goes_right in enumerate(bins[features] > thresholds[:, None]):
        words[node // 16] += goes_right * np.uint16(1 << node % 16)
    return (
        words[0]
        if len(words) == 1
        else words.T.copy().view(f"V{2 * len(words)}").ravel()
    )


def _leaf_contributions(
    lows: np.ndarray,
    highs: np.ndarray,
    leaf_values: np.ndarray,
    baseline: np.ndarray,
    bins: np.ndarray,
) -> np.ndarray:
    """Return the summed contributions of the given leaves, with shape (rows, features)."""
    low, high = (bounds[..., None].astype(np.uint8) for bounds in (lows, highs))
    needs_row, needs_baseline = ((x < low) | (x > high) for x in (baseline, bins))
    num_from_row = needs_row.sum(axis=1)
    num_from_baseline = needs_baseline.sum(axis=1, dtype=np.uint8)
    weighted_values = (
        leaf_values[:, None] / _INTERLEAVINGS[num_from_row, num_from_baseline]
    )
    weighted_values[(needs_row & needs_baseline).any(axis=1)] = 0
    gains = np.einsum(
        "lf,lr->fr", needs_row[..., 0], weighted_values / np.maximum(num_from_row, 1)
    )
    losses = np.einsum(
        "lfr,lr->fr", needs_baseline, weighted_values / np.maximum(num_from_baseline, 1)
    )
    return (gains - losses).T.copy()


def _contributions_and_log_odds(model: Model, bins: np.ndarray) -> np.ndarray:
    return np.vstack([compute_shapley_values(model, bins), model.log_odds(bins)])


def _baseline_bins(model: Model) -> np.ndarray:
    return model.scaling.bins(np.array(model.scaling.means))


def _base_score(model: Model) -> float | None:
    return model.trees and float(model.log_odds(_baseline_bins(model)).mean())


def _leaf_bin_bounds(trees: Trees) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's inclusive lower and upper bin bounds, with shape (leaves, features)."""
    shape = *trees.values.shape[:2], -1, len(FEATURES)
    lows = np.zeros((*shape[:2], 1, len(FEATURES)), int)
    highs = lows + NO_SPLIT
    for level in range(trees.depth):
        is_split = trees.features[:, :, level_nodes(level), None] == np.arange(
            len(FEATURES)
        )
        thresholds = trees.limits[:, :, level_nodes(level), None].astype(int)
        left_highs = np.where(is_split, np.minimum(highs, thresholds), highs)
        right_lows = np.where(is_split, np.maximum(lows, thresholds + 1), lows)
        lows = np.stack([lows, right_lows], axis=3).reshape(shape)
        highs = np.stack([left_highs, highs], axis=3).reshape(shape)
    return lows.reshape(-1, len(FEATURES)), highs.reshape(-1, len(FEATURES))
