"""Advantage, share and proximity queries over rolling periods of the flows in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from portolan.dataset import Dataset
from portolan.measures import proximity, shares
from portolan.measures.advantage import pivot_rca_matrix, compute_rca
from portolan.measures.neighbours import build_neighbour_lists
from portolan.measures.periods import PERIOD_YEARS, Periods, PeriodTrade, Years
from portolan.sources.scratch import materialize


def flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's export and import totals, by product and by partner."""
    return _load_rolling_trade(spark, data_dir).long_form()


def rca_by_period(
    spark: SparkSession, data_dir: str, length: int = PERIOD_YEARS
) -> DataFrame:
    """Return each country's revealed comparative advantage in every product it exports."""
    advantage = compute_rca(PeriodTrade.rolling(Dataset(spark, data_dir).flows, length))
    return advantage.select("end_yr", "origin", "cmd", "trade_value", "rca")


def advantage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest period's RCA matrix, with a row per product and a column per exporter."""
    trade = PeriodTrade.latest(Dataset(spark, data_dir).flows)
    return pivot_rca_matrix(trade).drop("end_yr")


def export_destination_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination's share of a country's exports."""
    return shares.compute_destination_shares(_load_rolling_trade(spark, data_dir))


def import_product_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's share of a country's imports."""
    return shares.compute_product_shares(_load_rolling_trade(spark, data_dir))


def pooled_import_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product shares of imports, pooling all non-exporting countries into one market."""
    return shares.compute_product_shares(
        _load_rolling_trade(spark, data_dir), pool_non_exporters=True
    )


def import_origin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's share of a country's imports."""
    return shares.compute_supplier_shares(_load_rolling_trade(spark, data_dir))


def trade_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bilateral trade intensity of every pair of countries that trade."""
    return proximity.compute_intensities(_load_rolling_trade(spark, data_dir)).filter(
        "intensity > 0"
    )


def country_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise distances between the capitals of each period's exporters."""
    countries = Dataset(spark, data_dir).countries
    return proximity.compute_capital_distances(
        _load_rolling_trade(spark, data_dir), countries
    )


def similarity_rca(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike countries are in their comparative advantage."""
    return _compute_similarity(spark, data_dir, "rca")


def similarity_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cosine similarity of countries by imported products."""
    return _compute_similarity(spark, data_dir, "imports")


def similarity_export_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cosine similarity of countries by export destinations."""
    return _compute_similarity(spark, data_dir, "export_destination")


def similarity_import_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cosine similarity of countries by import origins."""
    return _compute_similarity(spark, data_dir, "import_origin")


def ranked_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's neighbours, ranked by proximity for each of the six measures."""
    trade = _load_rolling_trade(spark, data_dir)
    return build_neighbour_lists(
        proximity.compute_proximities(trade, Dataset(spark, data_dir).countries)
    )


def _load_rolling_trade(spark: SparkSession, data_dir: str) -> PeriodTrade:
    return PeriodTrade.rolling(Dataset(spark, data_dir).flows)


def _compute_similarity(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    return proximity.compute_similarities(
        _load_rolling_trade(spark, data_dir), [measure]
    ).drop("measure")
