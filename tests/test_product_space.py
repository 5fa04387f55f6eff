"""Test product space densities against the full proximity matrix."""

import numpy as np
import pytest

from portolan.insights import product_space
from tests.helpers import table, measure_job_io


@pytest.mark.parametrize("band_cells", [10**6, 2000])
def test_densities_are_exact_without_shuffling_a_vector_per_advantage(
    spark, monkeypatch, band_cells
):
    monkeypatch.setattr(product_space, "BAND_CELLS", band_cells, raising=False)
    advantages = np.random.default_rng(5).random((20, 2000)) < 0.3
    advantages[:, 0] = False
    entries = [
        (2001, *index, bool(has_advantage))
        for index, has_advantage in np.ndenumerate(advantages)
    ]
    df = table(
        spark, "end_yr int, origin bigint, cmd bigint, has_advantage boolean", entries
    )
    densities_df = product_space.compute_densities(df)
    results = []
    assert (
        measure_job_io(spark, lambda: results.append(densities_df.toPandas()))[
            "shuffled_rows"
        ]
        < 4000
    )

    ubiquity = np.maximum(advantages.sum(axis=0), 1)
    proximity = (
        advantages.T @ advantages.astype(float) / np.maximum.outer(ubiquity, ubiquity)
    )
    np.fill_diagonal(proximity, 0)
    expected = (
        advantages
        @ proximity
        / np.where(proximity.any(axis=0), proximity.sum(axis=0), np.nan)
    )
    actual = results[0].sort_values(["origin", "cmd"])
    np.testing.assert_array_equal(actual.held, advantages.ravel())
    np.testing.assert_allclose(actual.density, expected.ravel(), atol=1e-12)
