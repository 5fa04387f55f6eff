"""Score unlabelled candidates and publish the forecasts for the dashboard."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.discovery.features import FEATURES
from portolan.discovery.labels import NEW_ADVANTAGE
from portolan.functions.codes import to_map_code
from portolan.model import training
from portolan.model.boosting import Boosting
from portolan.model.classifier import Classifier, Settings, train_on_labelled
from portolan.model.explanations import explain
from portolan.sources.folders import Folder, generate_unique_name
from portolan.sources.tables import SCHEMAS, conform_to_schema, empty_dataframe
from portolan.sources.tsv import tsv_reader, tsv_writer
from portolan.sources.versions import VersionLog

# New advantages are so rare that most scores are near 0; only those above this are published.
DROP_THRESHOLDS = {NEW_ADVANTAGE: 0.005}
EXPLANATION_KEY = ("target_no", "origin", "cmd", "feature")
EXPLANATION_SCHEMA = (
    "target_no int, origin bigint, cmd bigint, feature string, feature_value double, "
    "typical_value double, proba_pred double, score double, base_score double, contribution double"
)

_SCHEMA = SCHEMAS["published_forecasts"]


@dataclass(frozen=True)
class ForecastFile:
    """Published forecasts, stored as TSV files with a header and partitioned by target.

    Each release is committed as one version, so readers get a consistent snapshot across targets.
    """

    folder: Folder

    @property
    def log(self) -> VersionLog:
        """The version log of releases."""
        return VersionLog(self.folder)

    def is_empty(self) -> bool:
        """Return whether nothing has been published yet."""
        return self.log.version().number < 0

    def paths(self, release: int | None = None) -> list[str]:
        """Return the partition paths of a release, defaulting to the latest."""
        return self.log.paths(self.log.version(release).parts)

    def read(self, release: int | None = None) -> DataFrame:
        """Read the forecasts for all targets from a release, defaulting to the latest."""
        spark = self.folder.spark
        paths = self.paths(release)
        return (
            tsv_reader(spark, _SCHEMA).load(paths)
            if paths
            else empty_dataframe(spark, _SCHEMA)
        )

    def publish(self, df: DataFrame, targets: Sequence[int]) -> None:
        """Overwrite the partitions of ``targets`` with ``df``, leaving other targets unchanged."""
        target_df = conform_to_schema(df, _SCHEMA).filter(
            F.col("target_no").isin(list(targets))
        )
        writer = tsv_writer(
            target_df.withColumn("target", F.col("target_no"))
        ).partitionBy("target")
        latest = self.log.version()
        next_version = latest.followed_by(
            "publish", generate_unique_name(), latest.parts_of(targets)
        )
        self.log.commit(next_version, writer.save)


def score_candidates(
    df: DataFrame,
    *,
    calibrate: bool = True,
    scale_by_self: bool = False,
    settings: Settings = Boosting(),
) -> DataFrame:
    """Train on all labelled years of each target and score its unlabelled candidates.

    With ``scale_by_self``, candidates are standardized by their own mean and standard deviation.
    """
    year_range_df = training.with_year_range(df)
    candidates = training.filter_prediction_rows(year_range_df)
    model = train_on_labelled(year_range_df, settings, calibrate=calibrate)
    model = model.scaled_by(candidates) if scale_by_self else model
    return model.score(candidates).select(*training.CASE_KEY, "proba_pred")


def explain_candidates(
    df: DataFrame, model: Classifier | None = None, settings: Settings = Boosting()
) -> DataFrame:
    """Run `explain` on the unlabelled candidates; by default, train as `score_candidates` does."""
    year_range_df = training.with_year_range(df)
    candidates = training.filter_prediction_rows(year_range_df).select(
        "target_no", "origin", "cmd", *FEATURES
    )
    return explain(model or train_on_labelled(year_range_df, settings), candidates)


def prepare_for_publication(
    scores: DataFrame,
    countries: DataFrame,
    products: DataFrame,
    drop_thresholds: Mapping[int, float] = DROP_THRESHOLDS,
) -> DataFrame:
    """Add country and product names, the map code as ``origin``, and a ``published`` flag.

    A score is published if its probability exceeds the target's drop threshold (0 by default).
    """
    threshold_col = F.lit(0.0)
    for target_no, threshold in drop_thresholds.items():
        threshold_col = F.when(F.col("target_no") == target_no, threshold).otherwise(
            threshold_col
        )
    return (
        scores.join(
            countries.selectExpr("code AS origin", "ctry_name"), "origin", "left"
        )
        .join(products.withColumnRenamed("code", "cmd"), "cmd", "left")
        .select(
            "target_no",
            F.expr("origin AS ctry_code"),
            "cmd",
            to_map_code("origin").alias("origin"),
            "proba_pred",
            F.coalesce(F.col("proba_pred") > threshold_col, F.lit(False)).alias(
                "published"
            ),
            *("ctry_name", "cmd_name", "name_2dg", "name_1dg"),
        )
    )


def outcomes(forecasts: DataFrame, training_rows: DataFrame) -> DataFrame:
    """Join the labels from each target's last labelled year to their published ``score``.

    Countries that share a map code are indistinguishable in the file, so the highest score is used.
    """
    join_keys = ["target_no", "origin", "cmd"]
    actuals = (
        training.with_year_range(training_rows)
        .filter("new_export IS NOT NULL AND yr = last_train_yr")
        .select("target_no", to_map_code("origin").alias("origin"), "cmd", "new_export")
    )
    scores = forecasts.groupBy(join_keys).agg(F.expr("max(proba_pred) AS score"))
    # Force a sort-merge join: both sides grow with the candidates, even if compressed files look small.
    return actuals.join(scores.hint("merge"), join_keys)
