"""Queries over the published forecasts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from portolan.dataset import Dataset
from portolan.forecast import dashboard, release


def forecast_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each forecast within its country and within its product."""
    return dashboard.rank_forecasts(Dataset(spark, data_dir).forecasts)


def treemap_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the treemap tiles for every country and product."""
    return dashboard.build_treemap_tiles(Dataset(spark, data_dir).forecasts)


def country_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard title and forecast count note for each country and target."""
    return dashboard.build_country_notes(Dataset(spark, data_dir).forecasts)


def product_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard title and forecast count note for each product and target."""
    return dashboard.build_product_notes(Dataset(spark, data_dir).forecasts)


def dashboard_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's country and product menu options with their sort index and code."""
    return dashboard.build_menu_options(Dataset(spark, data_dir).forecasts)


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return release.outcomes(dataset.forecasts, dataset.training_rows)
