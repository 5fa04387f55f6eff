"""Test versioned tables: atomic loads, concurrent writers, time travel, undo and deduplication."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import PySparkException

from portolan.operators import bloom
from portolan.sources import folders
from portolan.sources.stored import StoredTable
from portolan.sources.versions import StaleVersionError, Version, VersionLog
from tests.helpers import collect_sorted_rows, table

SCHEMA = "k int, yr int, v int"
FIRST_BATCH = [(1, 2000, 10), (1, 2001, 11), (1, 2002, 12)]
SECOND_BATCH = [(2, 2000, 20), (2, 2003, 23), (2, 2004, 24)]


@pytest.fixture
def stored(spark, folder) -> StoredTable:
    target = StoredTable(folder / "table", SCHEMA, ["k", "yr"], "yr")
    target.append_unseen(table(spark, SCHEMA, FIRST_BATCH), "first")
    return target


def list_table_files(stored: StoredTable) -> set[Path]:
    return set(Path(stored.folder.path).rglob("*"))


def test_append_unseen_never_updates_existing_rows(spark, stored):
    overlapping_df = table(spark, SCHEMA, [(1, 2000, 99), (2, 2000, 20)])
    assert collect_sorted_rows(stored.read(stored.append_unseen(overlapping_df))) == [
        (2, 2000, 20)
    ]
    files = list_table_files(stored)
    assert collect_sorted_rows(stored.read(stored.append_unseen(overlapping_df))) == []
    assert collect_sorted_rows(stored.read().filter("yr = 2000")) == [
        (1, 2000, 10),
        (2, 2000, 20),
    ]
    assert list_table_files(stored) == files


def test_load_id_commits_exactly_one_version_even_if_empty(spark, stored):
    for rows in ([], SECOND_BATCH):
        stored.append_unseen(table(spark, SCHEMA, rows), "nothing")
        stored.upsert(table(spark, SCHEMA, rows), "no revision")
    commits = [(version.action, version.load_id) for version in stored.log.history()]
    assert commits == [
        ("append", "first"),
        ("append", "nothing"),
        ("upsert", "no revision"),
    ]
    assert collect_sorted_rows(stored.read()) == FIRST_BATCH


@pytest.mark.parametrize("write", [StoredTable.append_unseen, StoredTable.upsert])
def test_interrupted_write_is_not_visible_and_can_be_retried(
    spark, stored, monkeypatch, write
):
    def interrupt_before_manifest(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(folders.Folder, "create_with", interrupt_before_manifest)
        write(stored, table(spark, SCHEMA, SECOND_BATCH), "second")
    assert len(stored.folder.names()) == 2
    assert (stored.version.number, collect_sorted_rows(stored.read())) == (
        0,
        FIRST_BATCH,
    )
    write(stored, table(spark, SCHEMA, SECOND_BATCH), "second")
    assert (stored.version.number, collect_sorted_rows(stored.read())) == (
        1,
        FIRST_BATCH + SECOND_BATCH,
    )


def test_failed_write_leaves_no_files(spark, stored):
    files = list_table_files(stored)
    failing_expr = "int(if(id = 3, raise_error('stopped'), id)) AS v"
    with pytest.raises(PySparkException, match="stopped"):
        df = spark.range(0, 4, 1, 4).selectExpr(
            "2 AS k", "int(2000 + id) AS yr", failing_expr
        )
        stored.append(df)
    assert list_table_files(stored) == files


def test_reader_snapshot_is_isolated_from_later_writes(spark, stored):
    snapshot_df = stored.read()
    stored.upsert(table(spark, SCHEMA, [(1, 2000, 99), (2, 2001, 21)]))
    stored.replace_partitions(table(spark, SCHEMA, SECOND_BATCH), [2001, 2003])
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(stored.at(0).read())
        == FIRST_BATCH
    )
    assert collect_sorted_rows(stored.at(1).read()) == [
        (1, 2000, 99),
        *FIRST_BATCH[1:],
        (2, 2001, 21),
    ]
    assert collect_sorted_rows(stored.read()) == [
        (1, 2000, 99),
        FIRST_BATCH[2],
        SECOND_BATCH[1],
    ]
    assert stored.version.parts_of([2002]) == stored.at(0).version.parts_of([2002])
    outdated_years = [
        [path[-4:] for path in stored.log.outdated_paths(num_retained)]
        for num_retained in (1, 2, 3)
    ]
    assert outdated_years == [["2000", "2001", "2001"], ["2000", "2001"], []]
    stored.restore(0)
    assert (stored.version.number, collect_sorted_rows(stored.read())) == (
        3,
        FIRST_BATCH,
    )
    with pytest.raises(ValueError, match="no version 4"):
        stored.at(4)


def test_write_conflicting_with_concurrent_commit_changes_nothing(
    spark, stored, monkeypatch
):
    def write_after_concurrent_commit(*args, **kwargs):
        monkeypatch.undo()
        stored.append(table(spark, SCHEMA, SECOND_BATCH[:1]))
        expected_files.update(list_table_files(stored))
        original_write(*args, **kwargs)

    original_write = StoredTable._write
    expected_files = set()
    stale_snapshot = stored.at()
    monkeypatch.setattr(StoredTable, "_write", write_after_concurrent_commit)
    with pytest.raises(StaleVersionError):
        stored.append_unseen(table(spark, SCHEMA, SECOND_BATCH))
    with pytest.raises(StaleVersionError):
        stale_snapshot.upsert(table(spark, SCHEMA, SECOND_BATCH))
    assert list_table_files(stored) == expected_files
    stale_snapshot.ensure(table(spark, SCHEMA, SECOND_BATCH))
    assert collect_sorted_rows(stored.read()) == FIRST_BATCH + SECOND_BATCH


def test_exactly_one_concurrent_writer_commits_each_version(folder):
    def try_commit(base: Version, load_id: str) -> str | None:
        try:
            log.commit(
                base.followed_by("append", load_id), lambda _: write_barrier.wait()
            )
        except StaleVersionError:
            return None
        return load_id

    log = VersionLog(folder)
    write_barrier = Barrier(6)
    with ThreadPoolExecutor(6) as pool:
        for number in range(15):
            committed_ids = list(
                filter(None, pool.map(try_commit, [log.version()] * 6, "abcdef"))
            )
            assert committed_ids == [log.version(number).load_id]
    remaining_files = [
        path.name for path in Path(folder.path).rglob("[!.]*") if path.is_file()
    ]
    assert remaining_files == ["manifest"] * 15


def test_object_store_manifest_is_created_in_place_only_once(folder, monkeypatch):
    monkeypatch.setattr(folders, "OBJECT_STORES", ["file"])
    assert [(folder / "7").create_with("manifest", text) for text in "ab"] == [
        True,
        False,
    ]
    assert (folder / "7/manifest").read_text() == "a"


def test_undo_writes_no_data_and_preserves_later_loads(spark, stored):
    stored.append(table(spark, SCHEMA, SECOND_BATCH), "second")
    stored.append(table(spark, SCHEMA, [(3, 2000, 30)]))
    write_dirs = stored.folder.names()
    for _ in range(2):
        stored.undo("second")
    assert (stored.version.number, stored.folder.names()) == (3, write_dirs)
    assert collect_sorted_rows(stored.read()) == [*FIRST_BATCH, (3, 2000, 30)]
    stored.restore(2)
    assert collect_sorted_rows(stored.read("second")) == SECOND_BATCH
    stored.undo("second")
    assert stored.read("second").isEmpty()


def test_undo_removes_rows_moved_by_upsert(spark, stored):
    stored.append(table(spark, SCHEMA, SECOND_BATCH), "second")
    stored.upsert(table(spark, SCHEMA, [(3, 2000, 30), (2, 2003, 99)]), "revision")
    stored.undo("second")
    assert collect_sorted_rows(stored.read()) == [
        *FIRST_BATCH,
        (2, 2003, 99),
        (3, 2000, 30),
    ]
    stored.undo("first")
    assert collect_sorted_rows(stored.read()) == [(2, 2003, 99), (3, 2000, 30)]
    for load_id in ("revision", "unheard of"):
        with pytest.raises(ValueError, match="no append"):
            stored.undo(load_id)


def test_compaction_preserves_rows_load_ids_and_old_versions(spark, stored):
    stored.append(table(spark, SCHEMA, SECOND_BATCH), "second")
    stored.append(table(spark, SCHEMA, [(3, 2000, 30), (3, 2003, None)]), "third")
    rows_before = collect_sorted_rows(stored.read_with_load_id())
    assert stored.compact() == [2000, 2003] and stored.compact() == []
    assert (stored.version.number, len(stored.version.parts)) == (3, 5)
    assert collect_sorted_rows(stored.read_with_load_id()) == rows_before
    assert collect_sorted_rows(stored.at(2).read_with_load_id()) == rows_before
    stored.undo("second")
    assert collect_sorted_rows(stored.read()) == [
        *FIRST_BATCH,
        (3, 2000, 30),
        (3, 2003, None),
    ]


def test_compaction_merges_small_parts_without_rewriting_large_part(spark, folder):
    stored = StoredTable(folder / "table", SCHEMA, ["k", "yr"], "yr")
    stored.append(
        spark.range(50_000).selectExpr("int(id) AS k", "2000 AS yr", "hash(id) AS v")
    )
    (large_part,) = stored.version.parts
    stored.append(table(spark, SCHEMA, [(-1, 2000, 1)]))
    assert stored.compact() == []
    stored.append(table(spark, SCHEMA, [(-2, 2000, 2)]))
    assert stored.compact() == [2000]
    assert large_part in stored.version.parts and len(stored.version.parts) == 2
    assert stored.read().count() == 50_002


def test_compacting_stale_snapshot_fails_without_data_loss(spark, stored):
    stored.append(table(spark, SCHEMA, SECOND_BATCH))
    stale_snapshot = stored.at()
    stored.append(table(spark, SCHEMA, [(3, 2000, 30)]))
    with pytest.raises(StaleVersionError):
        stale_snapshot.compact()
    assert collect_sorted_rows(stored.read()) == [
        *FIRST_BATCH,
        *SECOND_BATCH,
        (3, 2000, 30),
    ]


def test_unversioned_data_raises_instead_of_reading_as_empty(spark, folder):
    table(spark, SCHEMA, FIRST_BATCH).write.partitionBy("yr").parquet(
        f"{folder.path}/plain"
    )
    with pytest.raises(ValueError, match="without versions"):
        StoredTable(folder / "plain", SCHEMA, ["k", "yr"], "yr").read()


def shuffled_rows(df) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(plan.executedPlan())
        if re.search("QueryStage", plan.nodeName()):
            return sum_shuffle_records(plan.plan())
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def large(spark, folder) -> StoredTable:
    target = StoredTable(folder / "large", SCHEMA, ["k", "yr"], "yr")
    target.append(
        spark.range(300_000).selectExpr("id AS k", "2000 + id % 4 AS yr", "0 AS v")
    )
    return target


def test_load_too_large_to_broadcast_shuffles_few_stored_keys(spark, large, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    load_df = spark.range(297_000, 303_000).selectExpr(
        "id AS k", "2000 + id % 4 AS yr", "1 AS v"
    )
    unfiltered_count, filtered_count = (
        shuffled_rows(load_df.join(stored_df, ["k", "yr"], "anti"))
        for stored_df in (large.read(), large.likely_matches(load_df))
    )
    # The filtered count covers 6,000 incoming keys, 3,000 stored matches and the Bloom filter build.
    assert unfiltered_count == 306_000 and 9000 <= filtered_count < 12_000


@pytest.mark.parametrize("capacity", [100, 1000, 2500])
def test_append_unseen_is_exact_when_load_exceeds_bloom_filter_capacity(
    spark, large, monkeypatch, capacity
):
    monkeypatch.setattr(bloom, "CAPACITY", capacity)
    monkeypatch.setattr(bloom, "MAX_BLOCKS", capacity // 32)
    load_df = spark.range(297_000, 303_000).selectExpr(
        "id AS k", "2000 + id % 5 AS yr", "1 AS v"
    )
    new_keys = [(k,) for k in range(297_000, 303_000) if k >= 300_000 or k % 4 != k % 5]
    assert (
        collect_sorted_rows(large.read(large.append_unseen(load_df)), "k") == new_keys
    )
