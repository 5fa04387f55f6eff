"""Test feature binning for multiple trials with overlapping rows."""

import numpy as np

from portolan.discovery.features import FEATURES
from portolan.model import trials
from tests.helpers import training_rows


def test_bins_match_exact_counts_without_exploding_feature_values(
    spark, monkeypatch, capsys
):
    def explain_and_collect(input_df, max_rows):
        input_df.explain()
        return original_collect(input_df, max_rows)

    original_collect = trials.collect_small
    years = (2002, 2004, 2006)
    monkeypatch.setattr(trials, "collect_small", explain_and_collect)
    df = training_rows(spark).selectExpr(
        "* EXCEPT (rca)", "if(cmd > 9, rca, NULL) AS rca"
    )
    scalings = trials.fit_trial_scalings(
        trials.assign_trials(df, (f"yr < {yr}" for yr in years)), 3
    )
    assert "posexplode" not in capsys.readouterr().out
    pandas_df = df.toPandas()
    for yr, scaling in zip(years, scalings.values()):
        values = pandas_df[pandas_df.yr < yr][list(FEATURES)].to_numpy()
        for z_scores, cuts in zip(
            ((values - scaling.means) / scaling.scales).T, scaling.cuts
        ):
            cells = np.floor(
                0.5 + 64 * np.sign(z_scores) * np.log1p(1024 * np.abs(z_scores))
            )
            unique_cells, counts = np.unique(
                cells[~np.isnan(cells)], return_counts=True
            )
            cumulative_counts = np.isnan(cells).sum() + counts.cumsum()
            bins = 64 * (2 * cumulative_counts - counts) // (2 * len(cells))
            bin_ranges = np.array(
                [unique_cells[bins == bin_id][[0, -1]] for bin_id in np.unique(bins)]
            )
            assert cuts == trials._cuts(*bin_ranges.T)
