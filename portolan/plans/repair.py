"""Repair an incomplete download and load it into the fact table: retry, audit, load."""

from portolan.dataset import Dataset
from portolan.download.audit import audit_files
from portolan.download.retry import DownloadArchive, retry_failed
from portolan.operators.together import run_concurrently
from portolan.plans.load import load_flows
from portolan.plans.store import Store
from portolan.sources.folders import replacing
from portolan.warehouse.mirror import LoadScope


def repair_and_load(
    store: Store,
    archive: DownloadArchive,
    dataset: Dataset,
    scope: LoadScope = LoadScope(),
) -> str:
    """Add retried responses to the archive, audit it, load its flows and return the load id.

    An empty archive is initialized from the data folder's download. Audit findings are written to
    the store's ``audit`` table and do not block the load. Every step is idempotent, so an
    interrupted run can be resumed by rerunning it.
    """
    archive.start_from(dataset.reports, dataset.calls)
    retry_failed(archive, dataset.responses)
    reports = archive.reports()

    def run_audit() -> None:
        findings = audit_files(archive.calls(), reports, dataset.classification)
        with replacing(store.folder, ["audit"]) as staged:
            findings.write.parquet(f"{staged.path}/audit")

    def run_load() -> str:
        return load_flows(
            store,
            reports,
            dataset.countries,
            dataset.products_at(scope.code_level),
            scope,
        )

    return run_concurrently(store.spark, run_load, run_audit)[0]
