"""Tests that upsert tables write small changes as layers and read the latest value per key."""

import math
import random
from pathlib import Path

import pytest

from portolan.sources.folders import Folder, new_batch
from portolan.sources.layers import GROWTH_FACTOR, LayeredParts, plan_next_layer
from portolan.streaming.tables import UpsertTable
from tests.helpers import collect_sorted_rows, table

SCHEMA = "k int, v int"


def make_updated_table(folder: Folder) -> UpsertTable:
    empty_df = table(folder.spark, SCHEMA, [])
    return UpsertTable(folder, empty_df, ["k"], "int(k <=> 0)", small_rows=0)


def merge(upsert_table: UpsertTable, changes: dict) -> None:
    upsert_table.merge(table(upsert_table.folder.spark, SCHEMA, changes.items()), 0)


def get_partition_layers(folder: Folder) -> list:
    return LayeredParts(folder / "rows").current()["part=0"]


def test_layer_count_and_write_amplification_are_logarithmic():
    layers, rows_written, num_batches = [], 0, 10_000
    for _ in range(num_batches):
        layer = plan_next_layer(layers, 1, small_rows=0)
        layers, rows_written = [
            *layers[: layer.level],
            layer,
        ], rows_written + layer.changes
        assert len(layers) <= math.log(num_batches, GROWTH_FACTOR) + 1
    assert sum(layer.changes for layer in layers) == num_batches
    assert rows_written < num_batches * GROWTH_FACTOR * math.log(
        num_batches, GROWTH_FACTOR
    )


def test_read_returns_latest_value_per_key_across_restarts(folder):
    rng = random.Random(3)
    keys = [None, *range(999)]
    expected = {}
    layer_counts = []
    upsert_table = make_updated_table(folder)
    for value, batch_size in enumerate([1000, 100, 10, 1, 1, 40]):
        changes = dict.fromkeys(
            [None, *rng.sample(keys[: 2 * batch_size], batch_size - 1)], value
        )
        upsert_table = make_updated_table(folder) if value == 3 else upsert_table
        merge(upsert_table, changes)
        expected |= changes
        assert collect_sorted_rows(upsert_table.read()) == collect_sorted_rows(
            table(folder.spark, SCHEMA, expected.items())
        )
        layer_counts.append(len(get_partition_layers(folder)))
    assert layer_counts == [1, 2, 3, 4, 3, 1]


def test_small_upsert_keeps_base_layer_and_deletes_obsolete_layers(spark, folder):
    upsert_table = make_updated_table(folder)
    merge(upsert_table, dict.fromkeys(range(1, 500), 0))
    (base_layer,) = get_partition_layers(folder)
    for value in range(1, 5):
        merge(upsert_table, {7: value})
    assert get_partition_layers(folder)[0] == base_layer
    assert collect_sorted_rows(
        spark.read.parquet(get_partition_layers(folder)[1].path)
    ) == [(7, 4)]
    assert len(list(Path(folder.path, "rows").iterdir())) == 3
    assert upsert_table.read().count() == 499 and collect_sorted_rows(
        upsert_table.read().filter("v > 0")
    ) == [(7, 4)]


def test_uncommitted_layer_is_not_visible(folder, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped before the batch was complete")

    upsert_table = make_updated_table(folder)
    merge(upsert_table, dict.fromkeys(range(1, 50), 0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "touch", fail_commit)
        merge(upsert_table, {7: 1})
    assert upsert_table.read().filter("v > 0").isEmpty()
    for _ in range(2):
        merge(upsert_table, {7: 1})
        assert collect_sorted_rows(upsert_table.read().filter("k = 7")) == [(7, 1)]


def test_unlayered_partitions_are_read_as_base_layers(spark, folder):
    with new_batch(folder / "rows") as batch:
        table(spark, SCHEMA, [(1, 1), (2, 2)]).write.parquet(f"{batch.path}/part=0")
    merge(make_updated_table(folder), {2: 5})
    assert collect_sorted_rows(make_updated_table(folder).read()) == [(1, 1), (2, 5)]
