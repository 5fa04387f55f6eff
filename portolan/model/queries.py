"""Queries that train and evaluate the classifier on a data directory's training rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from portolan.dataset import Dataset
from portolan.discovery.features import FEATURES
from portolan.model import drift, training
from portolan.sources.scratch import new_scratch_path

TestYears = Collection[int] | None


def training_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training year range and prediction year for each target."""
    return training.compute_year_ranges(Dataset(spark, data_dir).training_rows)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight features as z-scores, scaling prediction rows with the training statistics."""
    source_df = Dataset(spark, data_dir).training_rows
    year_range_df = training.with_year_range(source_df)
    moments_df = training.compute_feature_moments(
        training.filter_labelled(year_range_df), ["target_no"]
    )
    features_df = year_range_df.filter("yr >= first_train_yr").select(
        *training.CASE_KEY, "new_export", *FEATURES
    )
    return training.standardize(features_df, moments_df, ["target_no"])


def backtest_year_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test keys of each backtest year, for benchmarking other models."""
    splits_df = training.build_year_splits(_load_labelled_rows(spark, data_dir))
    return splits_df.select("target_no", "test_yr", "is_test", "origin", "cmd", "yr")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's feature drift relative to all earlier labelled rows."""
    year_range_df = training.with_year_range(Dataset(spark, data_dir).training_rows)
    return drift.compute_feature_drift(year_range_df.filter("yr >= first_train_yr"))


def _load_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.filter_labelled(
        training.with_year_range(Dataset(spark, data_dir).training_rows)
    )
