"""Checkpointed streaming tables that recover from restarts without double-counting rows."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from portolan.operators.sizing import MAX_AXIS_VALUES, collect_small, get_parallelism
from portolan.session import SHUFFLE_PARTITIONS, changed_settings, is_local
from portolan.sources.folders import Folder
from portolan.sources.layers import (
    SMALL_LAYER_ROWS,
    Layer,
    LayeredParts,
    plan_next_layer,
)
from portolan.sources.stored import read_current
from portolan.sources.tables import empty_dataframe

# State grows with the number of keys, so on a cluster it is kept on disk instead of on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable(ABC):
    """A directory holding a stream's output in ``rows`` and its checkpoint in ``checkpoint``."""

    folder: Folder
    stream: DataFrame

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if there is one."""
        spark = self.folder.spark
        writer = self._writer().option(
            "checkpointLocation", f"{self.folder.path}/checkpoint"
        )
        state_conf = {} if is_local(spark) else ROCKSDB_STATE_CONF
        with changed_settings(
            spark, {SHUFFLE_PARTITIONS: get_parallelism(self.stream), **state_conf}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer that populates ``rows``."""


@dataclass(frozen=True)
class AppendOnlyTable(LiveTable):
    """An append-only table written with the exactly-once guarantee of Spark's file sink."""

    def read(self) -> DataFrame:
        return read_current(
            self.folder / "rows", self.stream.schema.toNullable().toDDL()
        )

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option(
            "path", f"{self.folder.path}/rows"
        )


@dataclass(frozen=True)
class UpsertTable(LiveTable):
    """The latest row per ``key`` of a streaming aggregation, with ``view`` applied on read.

    The aggregates live in Spark's checkpointed state. Each micro-batch carries the full new values
    of the rows it changed, so replaying a batch is idempotent. Only the affected partitions are
    written. A partition that is much larger than its updates and has more than ``small_rows`` rows
    is not rewritten: the updates are added as a new layer and merged on read.
    ``part`` is the partition expression: SQL over the key, with low-cardinality integer values.
    """

    key: Sequence[str]
    part: str
    view: Callable[[DataFrame], DataFrame] | None = None
    small_rows: int = SMALL_LAYER_ROWS

    def read(self) -> DataFrame:
        current = self._flatten(self._parts.current().values())
        return self.view(current) if self.view else current

    def merge(self, updates: DataFrame, _batch_id: int) -> None:
        """Upsert one micro-batch of changed rows by key."""
        partition_col = F.expr(self.part).alias("part")
        updates.persist()
        try:
            stacks = self._parts.current()
            new_layers = {}
            to_compact = []
            for row in collect_small(
                updates.groupBy(partition_col).count(), MAX_AXIS_VALUES
            ).to_pylist():
                partition = f"part={row['part']}"
                stack = stacks.get(partition, [])
                new_layers[partition] = plan_next_layer(
                    stack, row["count"], self.small_rows
                )
                to_compact.append(stack[new_layers[partition].level :])
            merged = self._not_in(self._flatten(to_compact), updates).unionByName(
                updates
            )
            with self._parts.adding(new_layers) as batch_dir:
                rebalanced = merged.select("*", partition_col).hint("rebalance", "part")
                rebalanced.write.partitionBy("part").parquet(batch_dir.path)
        finally:
            updates.unpersist()

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(self.merge)

    @cached_property
    def _parts(self) -> LayeredParts:
        return LayeredParts(self.folder / "rows")

    def _flatten(self, stacks: Collection[Sequence[Layer]]) -> DataFrame:
        """Return the latest row per key across layers. Single-layer partitions need no join."""
        single_layer_df = self._read(stack[0] for stack in stacks if len(stack) == 1)
        levels = zip_longest(*(stack for stack in stacks if len(stack) > 1))
        level_dfs = [self._read(filter(None, level)) for level in levels]
        unchanged_dfs = (
            self._not_in(level_df, reduce(DataFrame.union, level_dfs[level + 1 :]))
            for level, level_df in enumerate(level_dfs[:-1])
        )
        return reduce(
            DataFrame.union, [*unchanged_dfs, *level_dfs[-1:]], single_layer_df
        )

    def _not_in(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        join_condition = [existing[name].eqNullSafe(updates[name]) for name in self.key]
        return existing.join(updates, join_condition, "left_anti")

    def _read(self, layers: Iterable[Layer]) -> DataFrame:
        spark = self.folder.spark
        schema = self.stream.schema.toNullable().toDDL()
        paths = [layer.path for layer in layers]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )
