"""Test streaming tables with late data, restarts and replayed batches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from portolan.model.training import CASE_KEY, with_year_range
from portolan.streaming import live
from portolan.streaming.feeds import replay_table, read_file_stream
from portolan.streaming.tables import UpsertTable
from tests.helpers import make_report, collect_sorted_rows, table, training_rows


class FileStreamFeeder:
    """A file stream source to which a test writes one Parquet file per micro-batch."""

    def __init__(self, folder, name: str):
        self.folder = folder / f"{name}.parquet"
        self.name = name
        self.folder.create()

    def add(self, *rows) -> None:
        batch_df = table(self.folder.spark, self.name, rows)
        batch_df.coalesce(1).write.mode("append").parquet(self.folder.path)

    def stream(self):
        return read_file_stream(
            self.folder.spark, self.folder.path, self.name, files_per_batch=1
        )


def test_flow_reflects_latest_report_across_restarts(folder):
    feeder = FileStreamFeeder(folder, "trade_reports")
    flows = live.mirror_flows(folder / "live", feeder.stream())
    assert collect_sorted_rows(flows.catch_up()) == []
    steps = [
        (make_report(5, "exports", 1, 2, 50), [(50, "Export")]),
        (make_report(3, "imports", 1, 2, 0), []),
        (make_report(2, "imports", 1, 2, 20), []),
        (make_report(4, "imports", 1, 2, 40), [(40, "Import")]),
    ]
    for report, expected in steps:
        feeder.add(report)
        assert (
            collect_sorted_rows(flows.catch_up(), "trade_value", "reported_by")
            == expected
        )


def test_batch_rewrites_only_affected_partitions_and_storage_stays_bounded(
    folder, capsys
):
    def list_partition_files(yr: int) -> set[Path]:
        return set(Path(folder.path, "live/rows").glob(f"*/part={yr}/*.parquet"))

    feeder = FileStreamFeeder(folder, "trade_reports")
    feeder.add(
        make_report(1, "imports", 1, 2, 5, yr=2001),
        make_report(2, "imports", 1, 3, 6, yr=2002),
    )
    live.mirror_flows(folder / "live", feeder.stream()).catch_up()
    untouched_files = list_partition_files(2001)
    first_run_files = list_partition_files(2002)

    for value in range(3, 9):
        feeder.add(make_report(value, "imports", 1, 2, value, yr=2002))
    flows_df = live.mirror_flows(folder / "live", feeder.stream()).catch_up()
    assert collect_sorted_rows(flows_df, "yr", "trade_value") == [
        (2001, 5),
        (2002, 6),
        (2002, 8),
    ]
    assert untouched_files and list_partition_files(2001) == untouched_files
    assert (
        first_run_files < list_partition_files(2002)
        and len(list_partition_files(2002) - first_run_files) == 2
    )
    flows_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_merging_replayed_batch_is_idempotent(folder, monkeypatch):
    feeder = FileStreamFeeder(folder, "api_calls")
    feeder.add((1, "f", "1 to 2", "?a", None, 0), (2, "f", "1 to 2", "?b", None, None))
    failed_requests = live.failed_requests(folder / "live", feeder.stream())
    original_merge = UpsertTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "merge", merge_then_fail)
        failed_requests.catch_up()
    feeder.add((3, "f", "1 to 2", "?a", None, 0), (4, "f", "1 to 2", "?b", None, 9))
    assert collect_sorted_rows(failed_requests.catch_up()) == [
        ("?a", "1 to 2", "f", 2, 1, 3)
    ]


@pytest.mark.parametrize(
    "local", [True, False], ids=["state on the heap", "state on disk"]
)
def test_deduplicates_reports_across_restarts(folder, monkeypatch, local):
    monkeypatch.setattr("portolan.streaming.tables.is_local", lambda _: local)
    feeder = FileStreamFeeder(folder, "trade_reports")
    reports = live.distinct_reports(folder / "live", feeder.stream())
    feeder.add(
        make_report(1, "imports", 1, 2, 5), {"report_id": 2, "file_name": "empty"}
    )
    reports.catch_up()
    feeder.add(
        make_report(3, "imports", 1, 2, 5),
        make_report(4, "imports", 1, 2, 5, net_weight=1.0),
    )
    assert collect_sorted_rows(reports.catch_up(), "report_id", "net_weight") == [
        (1, None),
        (4, 1.0),
    ]


def test_late_data_creates_updates_and_retracts_discovery(folder):
    feeder = FileStreamFeeder(folder, "trade_flows")
    discoveries = live.export_discoveries(folder / "live", feeder.stream())
    too_small_flow = (1, 2, 7, 2003, 100)
    steps = [
        ([(1, 2, 7, yr, 500) for yr in (2006, 2007, 2008)], []),
        ([(9, 2, 8, 2001, -1)], [(1, 7, 2006, 2008, 0)]),
        (
            [(1, 2, 7, 2005, 101), (1, 2, 7, 2001, 500), too_small_flow],
            [(1, 7, 2005, 2007, 1)],
        ),
        ([(1, 3, 7, 2003, 500)], []),
    ]
    for new_rows, expected in steps:
        feeder.add(*new_rows)
        assert collect_sorted_rows(discoveries.catch_up()) == expected


def test_single_file_table_is_replayed_in_multiple_batches(spark, rough, folder):
    hourly_calls = live.hourly_calls(
        folder, replay_table(spark, rough.data_dir, "api_calls")
    )
    query = hourly_calls.start(availableNow=True)
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and all(batch_sizes)
    assert hourly_calls.read().groupBy().sum("calls").first()[0] == rough.calls.count()
