"""Queries on countries, products and reconciled flows, run over the tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from portolan.dataset import Dataset
from portolan.warehouse import constraints, countries, mirror, rollups


def country_list_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned country list, with integer years and ASCII-folded names."""
    return Dataset(spark, data_dir).listed_countries


def country_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each country as a JSON object."""
    return countries.countries_to_json(Dataset(spark, data_dir).countries)


def indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly indicator values by ISO code for countries that exist throughout 1996-2015."""
    return Dataset(spark, data_dir).indicators


def mirror_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importer, exporter and reconciled values of each flow."""
    return mirror.reconcile(Dataset(spark, data_dir).reports)


def importer_reported_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows from importer reports only, for studies that do not trust exporter data."""
    scope = mirror.LoadScope(importer_only=True)
    return mirror.reconcile(Dataset(spark, data_dir).reports, scope).select(
        *mirror.FLOW_COLUMNS
    )


def report_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report count and total value per file, by outcome or rejection reason."""
    return mirror.outcomes_by_file(Dataset(spark, data_dir).reports)


def mirror_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discrepancies between importer and exporter reports per country pair and year."""
    return mirror.discrepancies_by_pair(mirror_flows(spark, data_dir))


def approx_mirror_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the importer-to-exporter value ratio for each importer."""
    return mirror.compute_ratio_quantiles(mirror_flows(spark, data_dir))


def monthly_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly reports by year and compare them with the stored annual values."""
    dataset = Dataset(spark, data_dir)
    return rollups.roll_up_monthly_to_annual(dataset.reports, dataset.flows)


def flows_by_code_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the four-digit and two-digit fact tables from the six-digit one."""
    return rollups.roll_up_code_levels(Dataset(spark, data_dir).flows)


def regional_section_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly trade between world regions by product section."""
    dataset = Dataset(spark, data_dir)
    return rollups.aggregate_regional_trade(
        dataset.flows, dataset.countries, dataset.products
    )


def check_key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary and foreign key violations in the fact and training tables."""
    dataset = Dataset(spark, data_dir)
    return constraints.check_keys(
        dataset.flows,
        dataset.training_rows,
        dataset.listed_countries,
        dataset.listed_products,
    )
