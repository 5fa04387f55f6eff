"""Access to the query input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from portolan.sources.folders import Folder
from portolan.sources.tables import read_table
from portolan.warehouse.countries import (
    clean_countries,
    country_dimension,
    indicators_by_iso,
)
from portolan.warehouse.products import (
    parse_numeric_codes,
    product_dimension,
    product_codes_at_level,
)
from portolan.warehouse.rollups import flows_at_level


@dataclass(frozen=True)
class Dataset:
    """The input tables under ``data_dir`` and the lookup tables derived from them."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def has(self, name: str) -> bool:
        """Return whether the input table exists in the data directory."""
        return Folder(self.spark, f"{self.data_dir}/{name}.parquet").exists()

    @property
    def flows(self) -> DataFrame:
        """The fact table: one value per origin, destination, product and year."""
        return self.table("trade_flows")

    def flows_at(self, code_level: int) -> DataFrame:
        """Return the fact table rolled up to the given product code level."""
        return flows_at_level(self.flows, code_level)

    @property
    def reports(self) -> DataFrame:
        """Downloaded importer and exporter reports that have not been loaded yet."""
        return self.table("trade_reports")

    @property
    def calls(self) -> DataFrame:
        """The log of the API calls that downloaded the reports."""
        return self.table("api_calls")

    @property
    def responses(self) -> DataFrame:
        """Raw responses from the trade API."""
        return self.table("api_responses")

    @property
    def training_rows(self) -> DataFrame:
        """Labels and features for both targets."""
        return self.table("training_rows")

    @property
    def forecasts(self) -> DataFrame:
        """The most recently published forecast."""
        return self.table("published_forecasts")

    @property
    def listed_countries(self) -> DataFrame:
        """The cleaned country list, with each country's validity period."""
        return clean_countries(self.table("country_list"))

    @property
    def countries(self) -> DataFrame:
        """The country dimension: valid countries with capital, region and income level."""
        return country_dimension(
            self.table("country_list"), self.table("country_profiles")
        )

    @property
    def indicators(self) -> DataFrame:
        """Yearly country indicators keyed by ISO code."""
        tables = map(
            self.table, ("indicator_values", "country_profiles", "country_list")
        )
        return indicators_by_iso(*tables)

    @property
    def classification(self) -> DataFrame:
        """The numeric product codes at all levels."""
        return parse_numeric_codes(
            self.table("product_codes"), self.table("product_chapters")
        )

    @property
    def listed_products(self) -> DataFrame:
        """The six-digit products, keyed by ``code``."""
        return product_codes_at_level(self.table("product_codes"))

    @property
    def products(self) -> DataFrame:
        """The six-digit product dimension, with name, chapter and section."""
        return self.products_at(6)

    def products_at(self, code_level: int) -> DataFrame:
        """Return the product dimension at the given code level, with name, chapter and section."""
        tables = map(self.table, ("product_codes", "product_chapters"))
        return product_dimension(*tables, code_level)
