"""Tune the classifier's hyperparameters on past years and evaluate them on the latest year.

All candidates for all validation years are trained in the same passes. Candidates that differ only
in tree count share one model, since a smaller boosted ensemble is a prefix of a larger one.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import astuple, replace
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.model.boosting import Boosting
from portolan.model.classifier import Classifier, train
from portolan.model.evaluation import holdout_scores
from portolan.model.metrics import score_metrics
from portolan.model.trials import NUM_FOLDS, Trial, assign_trials
from portolan.operators.sizing import MAX_AXIS_VALUES, collect_small
from portolan.sources.scratch import materialize
from portolan.sources.tables import local_dataframe

DEPTHS, TREE_COUNTS = (2, 4, 6), (30, 90)
VALIDATION_YEARS = 2
SETTINGS_SCHEMA = (
    "target_no int, trees int, depth int, rate double, subsample double, min_leaf_weight double, "
    "seed bigint, overlap boolean"
)

_VALIDATION_SCHEMA = "validation_rows bigint, validation_positives bigint, roc_auc double, log_loss double"


class TuningResult(NamedTuple):
    """Each target's ``chosen`` settings, and a ``report`` with a row per target and candidate."""

    chosen: dict[int, Boosting]
    report: DataFrame


class ValidationResult(NamedTuple):
    """A candidate's total row counts and mean metrics over the validation years."""

    rows: int = 0
    positives: int = 0
    roc_auc: float | None = None
    log_loss: float | None = None


def build_param_grid(
    depths: Iterable[int] = DEPTHS,
    tree_counts: Iterable[int] = TREE_COUNTS,
    rates: Iterable[float] = (Boosting.rate,),
) -> list[Boosting]:
    """Return settings for every combination of the given hyperparameter values."""
    return [Boosting(*params) for params in product(tree_counts, depths, rates)]


def tune(
    df: DataFrame,
    candidates: Collection[Boosting] | None = None,
    validation_years: int = VALIDATION_YEARS,
) -> TuningResult:
    """Select each target's best candidate on labelled rows, holding out the last year.

    Candidates default to `build_param_grid`. The highest mean ROC AUC is selected, with ties broken
    by fewer trees, then lower depth. A target with no eligible validation year keeps the default
    settings. Only the selected candidate is calibrated and scored on the holdout year, as
    ``holdout_auc``; that year does not affect the selection.
    """
    candidates = list(
        dict.fromkeys(build_param_grid() if candidates is None else candidates)
    )
    years = select_validation_years(df, validation_years)
    results = validate(df, years, candidates)
    best_params = {
        target: _select_best_candidate(
            {params: results[target, params] for params in candidates}
        )
        for target in years
    }

    scores_df = holdout_scores(df, settings=best_params).withColumnRenamed(
        "proba_pred", "score"
    )
    holdout_df = score_metrics(scores_df, ["target_no"]).selectExpr(
        "target_no", "roc_auc AS test_auc"
    )
    records = [
        (target, *astuple(params), *result, params == best_params[target])
        for (target, params), result in results.items()
    ]
    schema = f"{SETTINGS_SCHEMA}, {_VALIDATION_SCHEMA}, chosen boolean"
    report_df = local_dataframe(df.sparkSession, records, schema).join(
        holdout_df, "target_no", "left"
    )
    holdout_auc_sql = "CASE WHEN chosen THEN test_auc END AS holdout_auc"
    return TuningResult(
        best_params, report_df.selectExpr("* EXCEPT (test_auc)", holdout_auc_sql)
    )


def select_validation_years(
    df: DataFrame, validation_years: int
) -> dict[int, list[int]]:
    """Return each target's eligible years among the ``validation_years`` preceding its last year.

    A year is eligible if it contains both classes and earlier years have enough of each to train on.
    """
    year_window = "PARTITION BY target_no ORDER BY yr"
    preceding_window = (
        f"OVER ({year_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    is_eligible = f"""
        row_number() OVER ({year_window} DESC) BETWEEN 2 AND {validation_years + 1}
        AND least(zeros, ones) > 0 AND least(sum(zeros) {preceding_window}, sum(ones) {preceding_window}) >= {NUM_FOLDS}
    """
    years_df = (
        df.groupBy("target_no", "yr")
        .agg(
            F.expr("count_if(new_export = 0) AS zeros"),
            F.expr("sum(new_export) AS ones"),
        )
        .selectExpr("*", f"{is_eligible} AS counts")
        .groupBy("target_no")
        .agg(F.expr("sort_array(collect_list(yr) FILTER (WHERE counts)) AS years"))
    )
    return {
        row["target_no"]: row["years"]
        for row in collect_small(years_df, MAX_AXIS_VALUES).to_pylist()
    }


def validate(
    df: DataFrame, years: Mapping[int, Sequence[int]], candidates: Sequence[Boosting]
) -> dict[tuple[int, Boosting], ValidationResult]:
    """Evaluate each candidate, uncalibrated, on each target's ``years``, training on earlier years."""

    def with_max_trees(candidate: Boosting) -> Boosting:
        variants = (
            params
            for params in candidates
            if replace(params, trees=candidate.trees) == candidate
        )
        return max(variants, key=lambda params: params.trees)

    runs = [
        (target, yr, params)
        for target in years
        for yr in years[target]
        for params in candidates
    ]
    run_trials = [
        Trial(f"target_no = {target} AND yr < {yr}", with_max_trees(params))
        for target, yr, params in runs
    ]
    unique_trials = list(dict.fromkeys(run_trials))
    models_by_trial = dict(zip(unique_trials, train(df, unique_trials).models.values()))
    models = (
        models_by_trial[trial].stopped_after(params.trees)
        for trial, (*_, params) in zip(run_trials, runs)
    )

    validation_df = assign_trials(
        df, (f"target_no = {target} AND yr = {yr}" for target, yr, _ in runs)
    )
    scored_df = Classifier(dict(enumerate(models)), "trial").score(validation_df)
    scores_df = materialize(
        scored_df.selectExpr("trial", "new_export", "proba_pred AS score")
    )
    yearly_metrics = {key: [] for key in product(years, candidates)}
    for metrics in collect_small(
        score_metrics(scores_df, ["trial"]), len(runs)
    ).to_pylist():
        target, _, candidate = runs[metrics["trial"]]
        yearly_metrics[target, candidate].append(metrics)
    return {
        key: _aggregate_yearly_metrics(rows) if rows else ValidationResult()
        for key, rows in yearly_metrics.items()
    }


def settings_to_table(
    spark: SparkSession, settings: Mapping[int, Boosting]
) -> DataFrame:
    """Convert settings to a DataFrame with one row per target."""
    return local_dataframe(
        spark,
        [(target, *astuple(params)) for target, params in settings.items()],
        SETTINGS_SCHEMA,
    )


def settings_from_table(settings_df: DataFrame) -> dict[int, Boosting]:
    """Read per-target settings from a DataFrame produced by `settings_to_table`."""
    rows = collect_small(settings_df, MAX_AXIS_VALUES).to_pylist()
    return {row.pop("target_no"): Boosting(**row) for row in rows}


def _aggregate_yearly_metrics(yearly_metrics: Sequence[Mapping]) -> ValidationResult:
    totals = (
        sum(metrics[name] for metrics in yearly_metrics)
        for name in ("cases", "positives")
    )
    means = (
        fmean(metrics[name] for metrics in yearly_metrics)
        for name in ("roc_auc", "log_loss")
    )
    return ValidationResult(*totals, *means)


def _select_best_candidate(results: Mapping[Boosting, ValidationResult]) -> Boosting:
    def sort_key(candidate: Boosting) -> tuple:
        return -results[candidate].roc_auc, candidate.trees, candidate.depth

    return min(
        (params for params in results if results[params].rows),
        key=sort_key,
        default=Boosting(),
    )
