"""Versioned Parquet tables with unique keys, atomic writes and time travel."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate, takewhile
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators import bloom
from portolan.operators.keys import likely_matches
from portolan.operators.sizing import MAX_AXIS_VALUES, collect_small
from portolan.sources.folders import (
    Folder,
    list_complete_batches,
    resolve_current_children,
    generate_unique_name,
)
from portolan.sources.scratch import materialize
from portolan.sources.tables import conform_to_schema, empty_dataframe
from portolan.sources.versions import StaleVersionError, Version, VersionLog, part_value

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"
UNDO = "undo"
RESTORE = "restore"
COMPACT = "compact"

# Compaction skips a part that is more than this many times the size of all smaller parts combined.
COMPACTION_RATIO = 4


@dataclass(frozen=True)
class StoredTable:
    """A table with a unique ``key``, optionally partitioned by one integer key column.

    Each write commits a version, and each row carries the ``load_id`` of the write that stored it.
    A write with an explicit load id is idempotent and commits a version even if it has no rows.
    A write raises `StaleVersionError` if a concurrent writer commits first.
    """

    folder: Folder
    schema: str
    key: Sequence[str]
    partition: str | None = None
    sorted_by: Sequence[str] = ()
    pinned: Version | None = None
    rebalances: bool = True
    compression: str | None = None

    @property
    def log(self) -> VersionLog:
        """The table's version log."""
        return VersionLog(self.folder)

    @property
    def version(self) -> Version:
        """The version used for reads and as the base for writes."""
        return self.pinned or self.log.version()

    def at(self, version_number: int | None = None) -> Self:
        """Return a snapshot of the table pinned to a version, by default the current one."""
        return replace(
            self,
            pinned=(
                self.version
                if version_number is None
                else self.log.version(version_number)
            ),
        )

    def unshuffled(self) -> Self:
        """Return a copy that skips rebalancing on write, for already well-partitioned input."""
        return replace(self, rebalances=False)

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self.version.parts

    def has_load(self, load_id: str | None) -> bool:
        """Return whether a write with this load id has been committed."""
        return load_id is not None and any(
            entry.load_id == load_id for entry in self.log.history()
        )

    def partition_values(self) -> list[int]:
        """Return the sorted values of the non-empty partitions."""
        return sorted(set(map(part_value, self.version.parts)))

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read all rows, or only those with the given load id."""
        df = self.read_with_load_id()
        return (df if load_id is None else df.filter(df.load_id == load_id)).drop(
            "load_id"
        )

    def read_with_load_id(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given parts, including the ``load_id`` column."""
        return self.read_with_part(self.version.parts if parts is None else parts).drop(
            "part"
        )

    def read_with_part(self, parts: Collection[str]) -> DataFrame:
        """Read the given parts from any version, including the ``load_id`` and ``part`` columns."""
        spark = self.folder.spark
        schema = f"{self.schema}, load_id string"
        empty_df = empty_dataframe(spark, f"{schema}, part string")
        if not parts:
            return empty_df
        reader = spark.read.schema(schema).option("basePath", self.folder.path)
        part_col = F.expr(
            f"concat('write=', `write`, '/{self._folder_column}=', {self._part})"
        )
        df = reader.parquet(*self.log.paths(parts)).withColumn("part", part_col)
        return df.select(empty_df.columns)

    def likely_matches(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``df``, plus a few false positives.

        Only the relevant partitions are scanned, and stored rows are not shuffled. Large key sets
        use one Bloom filter per batch of partitions, each fully consumed before the next is built.
        """
        version = self.version
        df = conform_to_schema(df, self.schema)
        row_counts = self._partition_sizes(df) if version.parts else {}
        matches = []
        common_partitions = row_counts.keys() & map(part_value, version.parts)
        for batch in _batch_partitions(
            {value: row_counts[value] for value in common_partitions}
        ):
            stored_df = self.read_with_load_id(version.parts_of(batch)).drop("load_id")
            keys_df = df.filter(F.expr(self._part).isin(batch)).select(*self.key)
            matches.append(
                likely_matches(stored_df, keys_df, sum(map(row_counts.get, batch)))
            )
        last_df = (
            matches.pop()
            if matches
            else empty_dataframe(self.folder.spark, self.schema)
        )
        return reduce(DataFrame.union, map(materialize, matches), last_df)

    def append(
        self, df: DataFrame, load_id: str | None = None, *, rebalance: bool = True
    ) -> str:
        """Append rows that are known to be new, and return the load id.

        Pass ``rebalance=False`` to skip the shuffle if the input is already well partitioned.
        """
        next_version = self.version.followed_by(
            APPEND, load_id or generate_unique_name()
        )
        if not self.has_load(load_id):
            write = partial(
                self._write, self._stamped(df, next_version), rebalance=rebalance
            )
            self.log.commit(next_version, write, if_empty=load_id is not None)
        return next_version.load_id

    def append_unseen(self, df: DataFrame, load_id: str | None = None) -> str:
        """Append the rows whose keys are not yet in the table, and return the load id.

        ``df`` must have unique keys. It is read more than once, so materialize it if it is
        expensive to compute.
        """
        if self.has_load(load_id):
            return load_id
        snapshot = self.at()
        return snapshot.append(
            df.join(snapshot.likely_matches(df), list(self.key), "anti"), load_id
        )

    def ensure(self, df: DataFrame) -> None:
        """Run `append_unseen` on a table shared between jobs, retrying on commit conflicts."""
        while True:
            with suppress(StaleVersionError):
                replace(self, pinned=None).append_unseen(df)
                return

    def upsert(self, df: DataFrame, load_id: str | None = None) -> str:
        """Upsert rows by key, rewriting only the affected partitions, and return the load id."""
        if self.has_load(load_id):
            return load_id
        version = self.version
        affected_parts = version.parts_of(self._partition_sizes(df))
        next_version = version.followed_by(
            UPSERT, load_id or generate_unique_name(), affected_parts
        )
        unchanged_df = self.read_with_load_id(affected_parts).join(
            df, list(self.key), "anti"
        )
        write = partial(
            self._write, self._stamped(df, next_version).unionByName(unchanged_df)
        )
        self.log.commit(next_version, write, if_empty=load_id is not None)
        return next_version.load_id

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[int], **metadata: object
    ) -> str:
        """Overwrite the given partitions with their rows from ``df``, and return the load id."""
        version = self.version
        next_version = version.followed_by(
            REPLACE, generate_unique_name(), version.parts_of(partitions), **metadata
        )
        replacement_df = df.filter(F.expr(self._part).isin(list(partitions)))
        self.log.commit(
            next_version,
            partial(self._write, self._stamped(replacement_df, next_version)),
        )
        return next_version.load_id

    def undo(self, load_id: str) -> None:
        """Roll back an append while preserving later loads. Does nothing if already rolled back.

        This is a metadata-only operation unless a later write has merged the rows with others.
        Rows updated since the append belong to the later load and are retained.
        """
        version = self.version
        history = self.log.history()
        versions_by_load_id = {entry.load_id: entry for entry in history}
        if (
            load_id not in versions_by_load_id
            or versions_by_load_id[load_id].action != APPEND
        ):
            raise ValueError(
                f"no append has the id {load_id!r}; restore a version instead"
            )
        since_restore = takewhile(
            lambda entry: entry.action != RESTORE, reversed(history)
        )
        if (undo_id := f"{UNDO} {load_id}") in {
            entry.load_id for entry in since_restore
        }:
            return
        load_version = versions_by_load_id[load_id]
        added_in = {part: entry for entry in history[::-1] for part in entry.parts}
        appended_parts = [
            part for part in load_version.parts if added_in[part] is load_version
        ]
        rewritten_parts = [
            part
            for part in version.parts_of(set(map(part_value, appended_parts)))
            if added_in[part].number > load_version.number
            and added_in[part].action in (UPSERT, UNDO, COMPACT)
        ]
        retained_df = self.read_with_load_id(rewritten_parts).filter(
            F.col("load_id") != load_id
        )
        next_version = version.followed_by(
            UNDO, undo_id, [*appended_parts, *rewritten_parts]
        )
        self.log.commit(
            next_version, partial(self._write, retained_df) if rewritten_parts else None
        )

    def restore(self, version_number: int) -> None:
        """Restore an earlier version by committing it as a new one, without copying data."""
        next_version = self.version.followed_by(
            RESTORE, generate_unique_name(), restored=version_number
        )
        self.log.commit(
            replace(next_version, parts=self.log.version(version_number).parts)
        )

    def compact(self, ratio: float = COMPACTION_RATIO) -> list[int]:
        """Compact the small parts left by loads, and return the affected partition values.

        A part more than ``ratio`` times the combined size of the smaller parts in its partition is
        not rewritten just to merge them. Rows and load ids are preserved, so a load can still be
        read and undone. No version is committed if there is nothing to compact.
        """
        version, parts_to_compact = self.version, []
        for value in set(map(part_value, version.parts)):
            part_sizes = {
                part: (self.folder / part).size() for part in version.parts_of([value])
            }
            parts_to_compact += _select_parts_to_compact(part_sizes, ratio)
        if parts_to_compact:
            next_version = version.followed_by(
                COMPACT, generate_unique_name(), parts_to_compact
            )
            self.log.commit(
                next_version,
                partial(self._write, self.read_with_load_id(parts_to_compact)),
            )
        return sorted(set(map(part_value, parts_to_compact)))

    @property
    def _part(self) -> str:
        return self.partition or "0"

    @property
    def _folder_column(self) -> str:
        return self.partition or "part"

    def _partition_sizes(self, df: DataFrame) -> dict[int, int]:
        counts_df = df.selectExpr(f"{self._part} AS part").groupBy("part").count()
        return dict(
            zip(*collect_small(counts_df, MAX_AXIS_VALUES).to_pydict().values())
        )

    def _stamped(self, df: DataFrame, version: Version) -> DataFrame:
        return conform_to_schema(df, self.schema).withColumn(
            "load_id", F.lit(version.load_id)
        )

    def _write(self, df: DataFrame, path: str, rebalance: bool = True) -> None:
        partition_col = self._folder_column
        # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        if rebalance and self.rebalances:
            df = df.hint("rebalance", *filter(None, [self.partition]))
        df = df.withColumn(partition_col, F.expr(self._part))
        df = df.sortWithinPartitions(partition_col, *self.sorted_by)
        df.write.partitionBy(partition_col).parquet(path, compression=self.compression)


def read_batches(folder: Folder, name: str, schema: str) -> DataFrame:
    """Read the Parquet table ``name`` from all complete batches in a folder as one DataFrame."""
    paths = [f"{batch.path}/{name}" for batch in list_complete_batches(folder)]
    if not paths:
        return empty_dataframe(folder.spark, schema)
    return folder.spark.read.schema(schema).parquet(*paths)


def read_current(folder: Folder, schema: str) -> DataFrame:
    """Read a folder's current children as one Parquet table, including partition columns."""
    children = resolve_current_children(folder)
    if not children:
        return empty_dataframe(folder.spark, schema)
    reader = folder.spark.read.format("parquet").schema(schema)
    if all(parent is folder for parent in children.values()):
        return reader.load(folder.path)
    dfs = (
        reader.load(f"{parent.path}/{name}", basePath=parent.path)
        for name, parent in children.items()
    )
    return reduce(DataFrame.unionByName, dfs)


def _batch_partitions(row_counts: Mapping[int, int]) -> Iterator[list[int]]:
    """Yield batches of partition values whose keys fit in one Bloom filter, where possible."""
    batch: list[int] = []
    for value in sorted(row_counts):
        if batch and sum(map(row_counts.get, [*batch, value])) > bloom.CAPACITY:
            yield batch
            batch = []
        batch.append(value)
    if batch:
        yield batch


def _select_parts_to_compact(part_sizes: Mapping[str, int], ratio: float) -> list[str]:
    """Return the smallest parts, through the last at most ``ratio`` times the total before it."""
    parts = sorted(part_sizes, key=part_sizes.get)
    cumulative_sizes = list(accumulate(map(part_sizes.get, parts)))
    cutoffs = (
        i + 1
        for i in range(1, len(parts))
        if part_sizes[parts[i]] <= ratio * cumulative_sizes[i - 1]
    )
    return parts[: max(cutoffs, default=0)]
