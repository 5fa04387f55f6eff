"""Run the trade jobs and queries from the command line."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from portolan.catalog import QUERIES
from portolan.dataset import Dataset
from portolan.discovery.audit import audit_labels
from portolan.discovery.labels import TARGETS, DiscoveryRule
from portolan.download.landing import LandingArea
from portolan.download.planning import SIDE_CODES, DownloadSpec
from portolan.download.queries import audit_landed_files, pending_request_addresses
from portolan.download.retry import DownloadArchive, retry_failed
from portolan.forecast import dashboard, release
from portolan.functions.codes import CODE_LEVELS
from portolan.model import evaluation, training, tuning
from portolan.model.boosting import Boosting
from portolan.model.classifier import Classifier, Settings, train_on_labelled
from portolan.model.drift import compute_feature_drift
from portolan.networks.build import LINK_RULES, LinkRule
from portolan.plans import export, load, publish, refresh
from portolan.plans.features import advance_features, build_features
from portolan.plans.history import list_versions
from portolan.plans.intake import RawFiles, import_raw_files
from portolan.plans.repair import repair_and_load
from portolan.plans.replay import replay_forecast
from portolan.plans.store import Store
from portolan.plans.totals import compact_flows, current_totals, update_totals
from portolan.session import build_session
from portolan.sources.folders import Folder
from portolan.streaming import live
from portolan.streaming.feeds import read_file_stream
from portolan.warehouse.mirror import LoadScope

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

# Maps each live table to its builder function and source tables.
LIVE_TABLES = {
    "flows": (live.mirror_flows, ["trade_reports"]),
    "reports": (live.distinct_reports, ["trade_reports"]),
    "failed-requests": (live.failed_requests, ["api_calls"]),
    "hourly-calls": (live.hourly_calls, ["api_calls"]),
    "manifest": (live.manifest, ["api_calls", "trade_reports"]),
    "advantage": (live.yearly_advantage, ["trade_flows"]),
    "discoveries": (live.export_discoveries, ["trade_flows"]),
    "scores": (live.candidate_scores, ["training_rows"]),
}

OPTIONS = {
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "a name that `list` shows",
    },
    "table": {"choices": LIVE_TABLES},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--store": {
        "required": True,
        "help": "folder of the stored tables and published files",
    },
    "--folder": {"required": True, "help": "folder that this job keeps its data in"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--code-level": {
        "type": int,
        "choices": CODE_LEVELS,
        "default": LoadScope.code_level,
    },
    "--first-yr": {"type": int, "default": LoadScope.first_yr},
    "--last-yr": {"type": int, "default": LoadScope.last_yr},
    "--drop-fuels": {"action": "store_true", "help": "leave out mineral fuels"},
    "--importer-only": {
        "action": "store_true",
        "help": "never fall back on exporters' values",
    },
    "--side": {"choices": SIDE_CODES, "action": "append", "help": "default: both"},
    "--monthly": {"action": "store_true"},
    "--endpoint": {
        "default": "",
        "help": "address of the service, put before each query string",
    },
    "landing": {"help": "folder of tab-separated trade files"},
    "--landing": {"help": "folder of tab-separated trade files"},
    "--call-log": {"help": "the log of the download as CSV"},
    "--country-list": {"help": "the country list as CSV"},
    "--classification": {"help": "the product classification as JSON"},
    "--profiles": {"help": "the country profiles as JSON"},
    "--indicators": {"help": "indicator series as JSON"},
    "target": {"type": int, "choices": TARGETS},
    "--country": {"help": "a country's name"},
    "--product": {"help": "a product's name"},
    "--max-rows": {
        "type": int,
        "default": export.MAX_ROWS_PER_FILE,
        "help": "most rows in one file",
    },
    "--size": {"type": int, "default": export.SAMPLE_ROWS},
    "--seed": {"type": int, "default": 0},
    "--target": {
        "type": int,
        "choices": TARGETS,
        "action": "append",
        "help": "default: both",
    },
    "--years-per-pass": {"type": int, "help": "fewer lose less work in a stop"},
    "--quiet-years": {
        "type": int,
        "default": DiscoveryRule.quiet_years,
        "help": "years without",
    },
    "--lasting-years": {
        "type": int,
        "default": DiscoveryRule.lasting_years,
        "help": "years with",
    },
    "--cutoff-yr": {"type": int, "help": "default: the year before the last"},
    "--test-yr": {
        "type": int,
        "action": "append",
        "help": "test only this year; may be repeated",
    },
    "--threshold": {
        "type": float,
        "action": "append",
        "help": "a drop threshold to try",
    },
    "--drop-threshold": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("TARGET", "PROBABILITY"),
        "help": "publish only this target's scores above the probability",
    },
    "--fit-on-own-year": {
        "action": "store_true",
        "help": "fit signals on a row's own labels",
    },
    "--heaviest-first": {
        "action": "store_true",
        "help": "by distance, list the farthest first",
    },
    "--scale-by-self": {
        "action": "store_true",
        "help": "standardize candidates by themselves",
    },
    "--leave-one-out": {"action": "store_true", "help": "train on later years too"},
    "--uncalibrated": {"action": "store_true"},
    "--link": {
        "nargs": 3,
        "action": "append",
        "default": [],
        "metavar": ("MEASURE", "THRESHOLD", "NEAREST"),
        "help": f"replace the link rule of one of {', '.join(LINK_RULES)}",
    },
    "--run-id": {
        "required": True,
        "help": "use the same id again to finish a stopped run",
    },
    "--load-id": {
        "help": "name the load; one that the table has seen is not made again"
    },
    "--from-version": {
        "type": int,
        "help": "refuse to load unless this is the latest version",
    },
    "--version": {"type": int, "help": "default: the latest"},
    "--keep": {"type": int, "default": 10, "help": "how many versions stay readable"},
    "version": {"type": int, "help": "a number that `versions` shows"},
    "load_id": {"help": "an id that `versions` shows"},
    "name": {"help": "begins the loads' ids; use it again to finish a stopped job"},
    "--depth": {"type": int, "nargs": "+", "default": tuning.DEPTHS},
    "--trees": {"type": int, "nargs": "+", "default": tuning.TREE_COUNTS},
    "--rate": {"type": float, "nargs": "+", "default": [Boosting.rate]},
    "--validation-years": {"type": int, "default": tuning.VALIDATION_YEARS},
    "--tuned": {
        "action": "store_true",
        "help": "use the settings that `tune` has stored",
    },
    "--model": {"help": "folder of a saved classifier"},
    "--once": {
        "action": "store_true",
        "help": "stop when all that has arrived is processed",
    },
}
YEAR_OPTIONS = ("--code-level", "--first-yr", "--last-yr")
SCOPE_OPTIONS = (*YEAR_OPTIONS, "--drop-fuels", "--importer-only")
RAW_FILE_FIELDS = [field.name for field in fields(RawFiles)]
FEATURE_TABLE_OPTIONS = ("--store", "--code-level", "--quiet-years", "--lasting-years")
BUILD_OPTIONS = (
    *FEATURE_TABLE_OPTIONS,
    "--target",
    "--years-per-pass",
    "--fit-on-own-year",
    "--heaviest-first",
)
MODEL_OPTIONS = (*FEATURE_TABLE_OPTIONS, "--tuned", "--uncalibrated")
EVALUATION_OPTIONS = (*MODEL_OPTIONS, "--test-yr", "--output")

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand that accepts the given `OPTIONS`."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("query", "query", "--data", "--output")
def run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query."""
    return QUERIES[args.query](spark, args.data)


@command(
    "import", "--data", *(f"--{name.replace('_', '-')}" for name in RAW_FILE_FIELDS)
)
def import_files(spark: SparkSession, args: Arguments) -> None:
    """Ingest raw downloaded files into the tables of a data directory."""
    raw_files = RawFiles(**{name: getattr(args, name) for name in RAW_FILE_FIELDS})
    import_raw_files(Folder(spark, args.data), raw_files)


@command(
    "plan", "--data", *YEAR_OPTIONS, "--side", "--monthly", "--endpoint", "--output"
)
def plan_download(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the pending API requests for a download."""
    sides = args.side or tuple(SIDE_CODES)
    spec = DownloadSpec(
        args.code_level, args.first_yr, args.last_yr, sides, args.monthly
    )
    return pending_request_addresses(spark, args.data, spec, args.endpoint)


@command("land", "--data", "--folder")
def land(spark: SparkSession, args: Arguments) -> None:
    """Write new API responses to the landing area as trade files and log them."""
    LandingArea(Folder(spark, args.folder)).land(Dataset(spark, args.data).responses)


@command("retry", "--data", "--folder", "--output")
def retry(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add refetched responses to a download archive initialized from the input tables."""
    dataset = Dataset(spark, args.data)
    archive = DownloadArchive(Folder(spark, args.folder))
    archive.start_from(dataset.reports, dataset.calls)
    return retry_failed(archive, dataset.responses)


@command("repair", "--data", "--folder", "--store", *SCOPE_OPTIONS)
def repair(spark: SparkSession, args: Arguments) -> None:
    """Add refetched responses to a download archive, audit it and load its flows."""
    archive = DownloadArchive(Folder(spark, args.folder))
    repair_and_load(
        _open_store(spark, args),
        archive,
        Dataset(spark, args.data),
        _build_load_scope(args),
    )


@command("audit", "--data", "--output")
def audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check a download for row count mismatches, invalid product codes and duplicate rows."""
    return audit_landed_files(spark, args.data)


@command("dimensions", "--data", "--store", "--code-level")
def load_dimensions(spark: SparkSession, args: Arguments) -> None:
    """Insert missing countries and products into the dimension tables."""
    store = _open_store(spark, args)
    read_table = Dataset(spark, args.data).table
    load.load_countries(
        store, read_table("country_list"), read_table("country_profiles")
    )
    load.load_products(
        store,
        read_table("product_codes"),
        read_table("product_chapters"),
        args.code_level,
    )


@command("adopt", "--data", "--store", "--code-level")
def adopt(spark: SparkSession, args: Arguments) -> None:
    """Initialize a store from an existing fact table and published forecast."""
    refresh.adopt_flows(_open_store(spark, args), Dataset(spark, args.data))
    refresh.adopt_forecast(_open_store(spark, args), Dataset(spark, args.data))


@command("load", "--data", "--store", *SCOPE_OPTIONS, "--load-id", "--from-version")
def load_reports(spark: SparkSession, args: Arguments) -> None:
    """Reconcile the reports and append new flows to the fact table."""
    dataset = Dataset(spark, args.data)
    dimensions = dataset.countries, dataset.products_at(args.code_level)
    options = {"load_id": args.load_id, "from_version": args.from_version}
    load.load_flows(
        _open_store(spark, args),
        dataset.reports,
        *dimensions,
        _build_load_scope(args),
        **options,
    )


@command("load-periods", "name", "--data", "--store", *SCOPE_OPTIONS)
def load_periods(spark: SparkSession, args: Arguments) -> None:
    """Load the reports in five-year batches, committing one table version per batch."""
    dataset = Dataset(spark, args.data)
    store = _open_store(spark, args)
    dimensions = dataset.countries, dataset.products_at(args.code_level)
    load.load_flows_by_period(
        store, dataset.reports, *dimensions, args.name, _build_load_scope(args)
    )


@command("load-text", "landing", "--store", *SCOPE_OPTIONS)
def load_text(spark: SparkSession, args: Arguments) -> None:
    """Load a directory of raw tab-separated trade files."""
    load.load_text_files(
        _open_store(spark, args), Folder(spark, args.landing), _build_load_scope(args)
    )


@command("revise", "--data", "--store", *SCOPE_OPTIONS, "--output")
def revise(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge revised reports into the fact table, overwriting stored values, and list the changes."""
    reports = Dataset(spark, args.data).reports
    return load.merge_revisions(
        _open_store(spark, args), reports, _build_load_scope(args)
    ).changes


@command("versions", "--store", "--code-level", "--output")
def versions(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the fact table's versions, newest first, with the load that created each."""
    return list_versions(_open_store(spark, args).flows).orderBy(
        "version_no", ascending=False
    )


@command("flows", "--store", "--code-level", "--version", "--output")
def read_flows(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the fact table as of a given version."""
    return _open_store(spark, args).flows.at(args.version).read()


@command("undo", "load_id", "--store", "--code-level")
def undo(spark: SparkSession, args: Arguments) -> None:
    """Revert a single load of the fact table, preserving later loads."""
    _open_store(spark, args).flows.undo(args.load_id)


@command("restore", "version", "--store", "--code-level")
def restore(spark: SparkSession, args: Arguments) -> None:
    """Restore an earlier version of the fact table as the latest version."""
    _open_store(spark, args).flows.restore(args.version)


@command("compact", "--store", "--code-level")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the fact table's small data directories without changing its rows."""
    compact_flows(_open_store(spark, args))


@command("outdated", "--store", "--code-level", "--keep")
def outdated(spark: SparkSession, args: Arguments) -> None:
    """Print the fact table directories that no retained version references."""
    for path in _open_store(spark, args).flows.log.outdated_paths(args.keep):
        print(path)


@command("totals", "--store", "--code-level")
def totals(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the stored yearly totals with all newer loads."""
    update_totals(_open_store(spark, args))


@command("export", "--data", "--store", *SCOPE_OPTIONS, "--max-rows")
def export_flows(spark: SparkSession, args: Arguments) -> None:
    """Export the reconciled flows as tab-separated files."""
    reports = Dataset(spark, args.data).reports
    export.export_flows(
        _open_store(spark, args).exports,
        reports,
        _build_load_scope(args),
        args.max_rows,
    )


@command("sample", "--data", "--store", *SCOPE_OPTIONS, "--size", "--seed")
def export_sample(spark: SparkSession, args: Arguments) -> None:
    """Export a quick random sample of reconciled flows."""
    reports = Dataset(spark, args.data).reports
    export.export_sample(
        _open_store(spark, args).exports,
        reports,
        _build_load_scope(args),
        args.size,
        args.seed,
    )


@command("features", *BUILD_OPTIONS)
def features(spark: SparkSession, args: Arguments) -> None:
    """Build the feature tables from the stored flows, or resume an interrupted build."""
    _run_feature_job(build_features, _open_store(spark, args), args)


@command("advance", *BUILD_OPTIONS)
def advance(spark: SparkSession, args: Arguments) -> None:
    """Update the feature tables after a new year of flows has been loaded."""
    _run_feature_job(advance_features, _open_store(spark, args), args)


@command("audit-labels", "--data", *FEATURE_TABLE_OPTIONS, "--target", "--output")
def audit_discoveries(spark: SparkSession, args: Arguments) -> DataFrame:
    """Flag discoveries in the stored flows that may be artifacts of missing data."""
    store = _open_store(spark, args)
    countries = Dataset(spark, args.data).listed_countries
    inputs = current_totals(store), countries, store.products.read()
    return audit_labels(*inputs, args.target or TARGETS, store.rule)


@command("drift", *FEATURE_TABLE_OPTIONS, "--output")
def drift(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure each year's feature drift against the labelled rows of earlier years."""
    rows = training.with_year_range(_open_store(spark, args).training_rows())
    return compute_feature_drift(rows.filter("yr >= first_train_yr"))


@command(
    "tune",
    *FEATURE_TABLE_OPTIONS,
    "--depth",
    "--trees",
    "--rate",
    "--validation-years",
    "--output",
)
def tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Grid search hyperparameters, validating on past years, and store the best for each target."""
    store = _open_store(spark, args)
    param_grid = tuning.build_param_grid(args.depth, args.trees, args.rate)
    return publish.tune_and_keep(
        store, store.training_rows(), param_grid, args.validation_years
    )


@command("curve", *FEATURE_TABLE_OPTIONS, "--tuned", "--output")
def curve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the learning curve: ROC AUC at ten training set sizes."""
    return evaluation.learning_curve(
        _read_labelled_rows(spark, args), _load_settings(spark, args)
    )


@command("backtest", *EVALUATION_OPTIONS, "--leave-one-out")
def backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backtest the classifier on each year of the stored features."""
    options = {"later_years_too": args.leave_one_out, **_get_model_options(spark, args)}
    return evaluation.backtest(
        _read_labelled_rows(spark, args), args.test_yr, **options
    )


@command("roc", *EVALUATION_OPTIONS, "--folder")
def roc(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the holdout year's ROC curve to a new directory and report seven operating points."""
    rows = _read_labelled_rows(spark, args)
    scores = evaluation.holdout_scores(
        rows, args.test_yr, **_get_model_options(spark, args)
    )
    return evaluation.operating_points(scores, args.folder)


@command("settings", *EVALUATION_OPTIONS, "--threshold")
def settings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the effect of calibration and what each drop threshold would retain."""
    calibrations = [False] if args.uncalibrated else [True, False]
    thresholds = args.threshold or evaluation.DROP_THRESHOLDS
    rows = _read_labelled_rows(spark, args)
    hyperparams = _load_settings(spark, args)
    return evaluation.release_settings(
        rows, args.test_yr, calibrations, thresholds, hyperparams
    )


@command("replay", "--store", "--code-level", "--cutoff-yr", "--output")
def replay(spark: SparkSession, args: Arguments) -> DataFrame:
    """Forecast from the stored flows up to a cutoff year and compare with actual outcomes."""
    store = _open_store(spark, args)
    return replay_forecast(store.flows.read(), *_read_dimensions(store), args.cutoff_yr)


@command("train", *MODEL_OPTIONS, "--folder")
def train(spark: SparkSession, args: Arguments) -> None:
    """Train the classifier on the stored features and save it to a new directory."""
    rows = training.with_year_range(_open_store(spark, args).training_rows())
    train_on_labelled(rows, **_get_model_options(spark, args)).save(spark, args.folder)


@command("forecast", *MODEL_OPTIONS, "--drop-threshold", "--scale-by-self", "--output")
def forecast(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train on the stored features, score the unlabelled candidates and publish the forecast."""
    store = _open_store(spark, args)
    threshold_overrides = {
        int(target): float(threshold) for target, threshold in args.drop_threshold
    }
    return publish.forecast_and_publish(
        store.forecast,
        *(store.training_rows(), store.countries.read(), store.products.read()),
        drop_thresholds=release.DROP_THRESHOLDS | threshold_overrides,
        scale_by_self=args.scale_by_self,
        **_get_model_options(spark, args),
    )


@command("explain", *FEATURE_TABLE_OPTIONS, "--tuned", "--model", "--output")
def explain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the feature contributions to each unlabelled candidate's score."""
    store = _open_store(spark, args)
    model = args.model and Classifier.load(spark, args.model)
    return publish.store_explanations(
        store, store.training_rows(), model, _load_settings(spark, args)
    )


@command(
    "browse", "target", "--store", "--code-level", "--country", "--product", "--output"
)
def browse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the published forecast for a country or product, highest probability first."""
    names = {"ctry_name": args.country, "cmd_name": args.product}
    filters = {column: name for column, name in names.items() if name is not None}
    return dashboard.filter_forecasts(
        _open_store(spark, args).forecast.read(), args.target, **filters
    )


@command("networks", "--store", "--code-level", "--link")
def networks(spark: SparkSession, args: Arguments) -> None:
    """Build and publish the six country networks from the stored flows."""
    store = _open_store(spark, args)
    rules = {
        measure: LinkRule(float(threshold), int(nearest))
        for measure, threshold, nearest in args.link
    }
    publish.publish_networks(
        store.networks, store.flows.read(), store.countries.read(), rules
    )


@command("refresh", "--data", "--store", "--run-id", *SCOPE_OPTIONS, "--output")
def refresh_all(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load, rebuild the features, train and publish, resuming at the first incomplete stage."""
    dataset = Dataset(spark, args.data)
    return refresh.refresh(
        _open_store(spark, args), dataset, args.run_id, _build_load_scope(args)
    )


@command("follow", "table", "--data", "--folder", "--model", "--once", "--output")
def follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update a live table by streaming new Parquet files from the input table directories."""
    build_table, source_tables = LIVE_TABLES[args.table]
    if (build_table is live.candidate_scores) != bool(args.model):
        raise SystemExit("--model goes with the table 'scores', and only with that")
    streams = (
        read_file_stream(spark, f"{args.data}/{name}.parquet", name)
        for name in source_tables
    )
    table = build_table(
        Folder(spark, args.folder), *streams, *filter(None, [args.model])
    )
    table.start(**({"availableNow": True} if args.once else {})).awaitTermination()
    return table.read()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a SparkSession if none is provided."""
    parser = argparse.ArgumentParser(prog="portolan", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    if args.command == "list":
        summaries = {
            name: query.__doc__.splitlines()[0] for name, query in QUERIES.items()
        }
        print("\n".join(f"{name:32}{summary}" for name, summary in summaries.items()))
        return
    result = COMMANDS[args.command][0](spark or build_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=60)


def _open_store(spark: SparkSession, args: Arguments) -> Store:
    rule_args = [args.quiet_years, args.lasting_years] if "quiet_years" in args else []
    return Store(Folder(spark, args.store), args.code_level, DiscoveryRule(*rule_args))


def _read_dimensions(store: Store) -> tuple[DataFrame, DataFrame]:
    return store.countries.read(), store.products.read()


def _load_settings(spark: SparkSession, args: Arguments) -> Settings:
    if not args.tuned:
        return Boosting()
    if tuned_settings := tuning.settings_from_table(
        _open_store(spark, args).settings.read()
    ):
        return tuned_settings
    raise SystemExit("--tuned needs the settings that `tune` stores")


def _get_model_options(spark: SparkSession, args: Arguments) -> dict[str, object]:
    return {"calibrate": not args.uncalibrated, "settings": _load_settings(spark, args)}


def _read_labelled_rows(spark: SparkSession, args: Arguments) -> DataFrame:
    return training.filter_labelled(
        training.with_year_range(_open_store(spark, args).training_rows())
    )


def _run_feature_job(job: Callable[..., object], store: Store, args: Arguments) -> None:
    job(
        store,
        current_totals(store),
        *_read_dimensions(store),
        args.target or TARGETS,
        years_per_pass=args.years_per_pass,
        fit_on_own_year=args.fit_on_own_year,
        heaviest_first=args.heaviest_first,
    )


def _build_load_scope(args: Arguments) -> LoadScope:
    level_and_years = args.code_level, args.first_yr, args.last_yr
    return LoadScope(*level_and_years, args.drop_fuels, args.importer_only)
