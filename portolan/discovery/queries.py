"""Queries on presence, discoveries and discovery rates over the tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from portolan.dataset import Dataset
from portolan.discovery.audit import audit_labels
from portolan.discovery.features import FeatureSet
from portolan.discovery.labels import (
    NEW_ADVANTAGE,
    NEW_EXPORT,
    TARGETS,
    DiscoveryRule,
    Labels,
    label_panel,
    build_target_labels,
)
from portolan.discovery.panels import PresencePanels, find_export_spells
from portolan.measures.periods import PeriodTrade, YearlyTotals
from portolan.operators.together import run_concurrently


def export_presence_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly export flags for every country and product."""
    presence = _load_presence_panels(spark, data_dir)
    return presence.as_flags(presence.exports())


def advantage_presence_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly comparative advantage flags for every country and product."""
    presence = _load_presence_panels(spark, data_dir)
    return presence.as_flags(presence.advantages())


def new_export_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the year a country starts sustained exports of a product, after three years of none."""
    return build_target_labels(
        _load_presence_panels(spark, data_dir), NEW_EXPORT
    ).long_form()


def new_advantage_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the year a country gains a sustained product advantage, after three years of none."""
    return build_target_labels(
        _load_presence_panels(spark, data_dir), NEW_ADVANTAGE
    ).long_form()


def new_export_labels_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new-export labels, keeping pairs with failed attempts as negative examples."""
    rule = DiscoveryRule(keep_failed_attempts=True)
    return build_target_labels(
        _load_presence_panels(spark, data_dir), NEW_EXPORT, rule
    ).long_form()


def new_import_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the year a country starts sustained imports of a product."""
    presence = _load_presence_panels(spark, data_dir)
    return label_panel(presence.imports(), presence.years.span).long_form("new_import")


def audit_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each discovery is valid or follows years without reporting coverage."""
    dataset = Dataset(spark, data_dir)
    return audit_labels(
        YearlyTotals.of(dataset.flows),
        dataset.listed_countries,
        dataset.listed_products,
    )


def export_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run of consecutive years in which a country exports a product."""
    return find_export_spells(Dataset(spark, data_dir).flows)


def discovery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both targets' yearly discovery rates by country, by product and overall (code -1)."""
    presence = _load_presence_panels(spark, data_dir)
    grain_expr = "stack(3, 'origin', origin, 'cmd', cmd, 'all', -1L) AS (grain, code)"
    outcomes = (
        build_target_labels(presence, target).outcomes.selectExpr(
            "*", f"{target} AS target_no", grain_expr
        )
        for target in TARGETS
    )
    label_years = DiscoveryRule().label_years(presence.years.span)
    combined_labels = Labels(reduce(DataFrame.union, outcomes), label_years)
    return combined_labels.rates("target_no", "grain", "code")


def lagged_discovery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new-export labels with the previous year's country and product discovery rates."""
    return (
        build_target_labels(_load_presence_panels(spark, data_dir), NEW_EXPORT)
        .stored()
        .with_past_rates()
    )


def _load_presence_panels(spark: SparkSession, data_dir: str) -> PresencePanels:
    dataset = Dataset(spark, data_dir)
    return PresencePanels.of(
        dataset.flows, dataset.listed_countries, dataset.listed_products
    )
