"""Storage layout for all tables and files that the jobs write and publish."""

from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from portolan.discovery.features import FEATURE_KEY, FEATURE_SCHEMA, FEATURES
from portolan.discovery.labels import TARGETS, DiscoveryRule
from portolan.forecast.release import EXPLANATION_KEY, EXPLANATION_SCHEMA, ForecastFile
from portolan.functions.codes import validate_code_level
from portolan.measures.totals import TOTAL_KEY, TOTAL_SCHEMA
from portolan.model.tuning import SETTINGS_SCHEMA
from portolan.sources.folders import Folder
from portolan.sources.stored import StoredTable
from portolan.sources.tables import SCHEMAS
from portolan.warehouse.countries import COUNTRY_SCHEMA
from portolan.warehouse.mirror import FLOW_KEY
from portolan.warehouse.products import PRODUCT_SCHEMA

FINEST_LEVEL = 6

_LINE_KEY = ("file_name", "line_text")


@dataclass(frozen=True)
class Store:
    """The layout of the stored tables and published files under one root folder.

    Data that references products is stored separately per ``code_level``, and feature tables also
    per discovery ``rule``, so a table never mixes rows with different grains or definitions.
    """

    folder: Folder
    code_level: int = FINEST_LEVEL
    rule: DiscoveryRule = DiscoveryRule()

    def __post_init__(self) -> None:
        validate_code_level(self.code_level)
        if min(self.rule.quiet_years, self.rule.lasting_years) < 2:
            raise ValueError("features need at least two quiet and two lasting years")

    def at_level(self, code_level: int) -> Self:
        """Return a copy of this store that uses the tables of the given code level."""
        return replace(self, code_level=code_level)

    @property
    def level_folder(self) -> Folder:
        """The folder containing this code level's tables."""
        is_finest = self.code_level == FINEST_LEVEL
        return self.folder if is_finest else self.folder / f"level_{self.code_level}"

    @property
    def feature_folder(self) -> Folder:
        """The folder containing this discovery rule's feature tables."""
        rule = self.rule
        suffix = (
            f"_{rule.quiet_years}_{rule.lasting_years}"
            + "_all" * rule.keep_failed_attempts
        )
        return (
            self.level_folder / f"features{'' if rule == DiscoveryRule() else suffix}"
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read and write the store."""
        return self.folder.spark

    @property
    def countries(self) -> StoredTable:
        """The country dimension."""
        return StoredTable(self.folder / "countries", COUNTRY_SCHEMA, ["code"])

    @property
    def products(self) -> StoredTable:
        """The product dimension."""
        return StoredTable(self.level_folder / "products", PRODUCT_SCHEMA, ["code"])

    @property
    def flows(self) -> StoredTable:
        """The fact table, partitioned by year."""
        return StoredTable(
            self.level_folder / "flows", SCHEMAS["trade_flows"], FLOW_KEY, "yr"
        )

    @property
    def totals(self) -> StoredTable:
        """Yearly aggregates of the fact table; each version records the load it reflects."""
        return StoredTable(
            self.level_folder / "totals", TOTAL_SCHEMA, TOTAL_KEY, "yr", ["grain"]
        )

    @property
    def unknown_flows(self) -> StoredTable:
        """The quarantine table for flows with an unknown origin or product, with a ``reason``."""
        schema = f"{SCHEMAS['trade_flows']}, reason string"
        return StoredTable(self.level_folder / "quarantine/flows", schema, FLOW_KEY)

    @property
    def malformed_lines(self) -> StoredTable:
        """The quarantine table for unparseable lines, with an occurrence count in ``copies``."""
        schema = "file_name string, line_text string, status string, copies bigint"
        return StoredTable(self.folder / "quarantine/lines", schema, _LINE_KEY)

    def features(self, target_no: int) -> StoredTable:
        """Return the table of training and prediction rows for a target, partitioned by year."""
        folder = self.feature_folder / f"target_{target_no}"
        return StoredTable(
            folder, FEATURE_SCHEMA, FEATURE_KEY, "yr", compression="zstd"
        )

    def feature_rows(self) -> DataFrame:
        """Return the union of both feature tables, with ``target_no`` as the first column."""
        dfs = (
            self.features(target).read().selectExpr(f"{target} AS target_no", "*")
            for target in TARGETS
        )
        return reduce(DataFrame.union, dfs)

    def training_rows(self) -> DataFrame:
        """Return `feature_rows` as model input, imputing null features with 0 (their mean)."""
        return self.feature_rows().fillna(0.0, list(FEATURES))

    @property
    def settings(self) -> StoredTable:
        """The tuned classifier hyperparameters for each target."""
        return StoredTable(
            self.feature_folder / "settings", SETTINGS_SCHEMA, ["target_no"]
        )

    @property
    def explanations(self) -> StoredTable:
        """Per-feature contributions to each open candidate's score."""
        folder = self.feature_folder / "explanations"
        return StoredTable(folder, EXPLANATION_SCHEMA, EXPLANATION_KEY, "target_no")

    @property
    def forecast(self) -> ForecastFile:
        """The published forecast."""
        return ForecastFile(self.level_folder / "published/forecast")

    @property
    def networks(self) -> Folder:
        """The published network documents, in one folder per measure."""
        return self.level_folder / "published/networks"

    @property
    def exports(self) -> Folder:
        """The folder for flows exported as text."""
        return self.level_folder / "exports"

    def run(self, run_id: str) -> Folder:
        """Return the folder where a refresh run records its progress."""
        return self.level_folder / f"runs/{run_id}"
