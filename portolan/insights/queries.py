"""Complexity, diversity and peer queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from portolan.dataset import Dataset
from portolan.discovery.labels import NEW_EXPORT, build_target_labels
from portolan.discovery.panels import PresencePanels
from portolan.insights import diversity, peers, product_space
from portolan.insights.complexity import compute_complexity_scores
from portolan.measures.advantage import compute_rca
from portolan.measures.neighbours import build_neighbour_lists
from portolan.measures.periods import Periods, PeriodTrade, Years
from portolan.measures.proximity import compute_proximities, compute_similarities
from portolan.operators.matrices import build_item_vectors
from portolan.operators.nearest import nearest_by_cosine

NUM_SIMILAR_PRODUCTS = 5
INCOME_YR = 2015


def complexity_reflections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the economic complexity of countries and products for each period."""
    flows = Dataset(spark, data_dir).flows
    return compute_complexity_scores(compute_rca(PeriodTrade.rolling(flows)))


def product_space_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how close each product is to each country's existing comparative advantages."""
    flows = Dataset(spark, data_dir).flows
    return product_space.compute_densities(compute_rca(PeriodTrade.rolling(flows)))


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of products and product-market pairs per country and period."""
    flows = Dataset(spark, data_dir).flows
    return diversity.estimate_market_reach(flows, Years.of(flows).rolling())


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's five nearest products by cosine similarity of latest-period RCA vectors."""
    flows = Dataset(spark, data_dir).flows
    advantage = compute_rca(PeriodTrade.latest(flows))
    vectors = build_item_vectors(advantage, ["end_yr"], "origin", "cmd", "rca")
    similar_products = nearest_by_cosine(
        vectors.withColumnRenamed("cmd", "id"), NUM_SIMILAR_PRODUCTS
    )
    return similar_products.selectExpr(
        "id AS cmd", "other_id AS other_cmd", "place", "similarity"
    )


def export_diversification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export diversification metrics and income per capita by country and year."""
    dataset = Dataset(spark, data_dir)
    incomes = diversity.get_income_per_capita(
        dataset.indicators, dataset.listed_countries
    )
    diversification = diversity.compute_diversification(dataset.flows)
    return diversification.join(incomes, ["origin", "yr"], "left")


def richer_peer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products not recently exported by a country but always by peers about twice as rich."""
    dataset = Dataset(spark, data_dir)
    panels = PresencePanels.of(
        dataset.flows, dataset.listed_countries, dataset.listed_products
    )
    incomes = diversity.get_income_per_capita(
        dataset.indicators, panels.countries
    ).filter(f"yr = {INCOME_YR}")
    similarity = compute_similarities(
        PeriodTrade(panels.flows, panels.years.latest()), ["rca"]
    )
    return peers.find_peer_products(
        panels.exports(), peers.find_richer_peers(incomes), similarity
    )


def neighbour_discovery_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in discovery rate when nearest neighbours already had an advantage."""
    dataset = Dataset(spark, data_dir)
    panels = PresencePanels.of(
        dataset.flows, dataset.listed_countries, dataset.listed_products
    )
    labels = build_target_labels(panels, NEW_EXPORT)
    prior_years = [
        end_yr
        for end_yr in panels.years.rolling().end_years
        if end_yr + 1 in labels.years
    ]
    trade = PeriodTrade(panels.flows, Periods(prior_years))
    neighbour_lists = build_neighbour_lists(
        compute_proximities(trade, dataset.countries)
    )
    return peers.compute_neighbour_lift(labels, neighbour_lists, compute_rca(trade))
