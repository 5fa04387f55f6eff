"""Tests for the shuffle cost of computing each year's feature drift against earlier years."""

from portolan.model.drift import compute_feature_drift
from tests.helpers import measure_job_io


def test_drift_shuffles_each_value_once_regardless_of_year_count(spark):
    features_df = spark.range(20_000).selectExpr(
        "1 AS target_no",
        "int(2001 + id % 10) AS yr",
        "0 AS new_export",
        "hash(id) / 1e9 AS x",
    )
    drift_df = compute_feature_drift(features_df, ["x"], min_cuts=3)
    assert measure_job_io(spark, drift_df.collect)["shuffled_rows"] < 22_000
    assert drift_df.filter("max_gap BETWEEN 0.001 AND 0.1").count() == 9
