"""A blocked cogroup that gives every row the full side table for its key, without a broadcast.

Spark's cogroup loads all rows of a key into memory in a single task. Here a key's rows are salted
into blocks and only its side table is replicated to each block, so the rows can be streamed. They
are shuffled as compressed Arrow batches, which store code arrays far more compactly than rows do.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.batches import (
    chunk_by_rows,
    build_keyed_batch,
    split_batch_by_group,
)
from portolan.operators.sizing import array_literal, get_parallelism

_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def cogroup_blocks[Side](
    df: DataFrame,
    side_df: DataFrame,
    key: tuple[str, Sequence],
    salt_col: str,
    prepare: Callable[[pa.Table], Side],
    compute: Callable[[Side, pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each batch of rows together with the prepared side table for its key.

    ``key`` is a column name and all of its values. Each value gets enough blocks to keep all tasks
    busy. Rows whose key has no side table are dropped.
    """
    key_col, key_values = key
    blocks_per_key = math.ceil(get_parallelism(df) / max(len(key_values), 1))
    key_position = F.array_position(
        array_literal(key_values, df.schema[key_col].dataType), F.col(key_col)
    )
    first_block = ((key_position - 1) * blocks_per_key).cast("int")
    row_block = first_block + F.pmod(F.hash(salt_col), blocks_per_key)
    all_blocks = F.explode(F.sequence(first_block, first_block + blocks_per_key - 1))
    batch_size = int(df.sparkSession.conf.get(_BATCH_ROWS_SETTING))
    blocked_df = df.filter(key_position > 0).select(
        row_block.alias("block"), F.struct("*").alias("row")
    )
    combined_df = blocked_df.mapInArrow(
        _serialize_batches, "block int, rows binary"
    ).unionByName(
        side_df.filter(key_position > 0).select(
            all_blocks.alias("block"), F.struct("*").alias("side")
        ),
        allowMissingColumns=True,
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for _, part in split_batch_by_group(batch, ["block"])
        )
        for _, block_parts in groupby(parts, lambda part: part["block"][0]):
            side_batches = []
            for part in block_parts:
                side_rows = part["side"].drop_null()
                side_batches += (
                    [pa.RecordBatch.from_struct_array(side_rows)]
                    if len(side_rows)
                    else []
                )
                if side_batches and len(side_rows) < len(part):
                    prepared_side = prepare(pa.Table.from_batches(side_batches))
                    for chunk in chunk_by_rows(
                        _deserialize_batches(chain([part], block_parts)),
                        len,
                        batch_size,
                    ):
                        for batch in (
                            pa.Table.from_batches(chunk).combine_chunks().to_batches()
                        ):
                            yield from compute(prepared_side, batch)

    partitioned_df = combined_df.repartitionById(
        max(len(key_values), 1) * blocks_per_key, "block"
    )
    return partitioned_df.sortWithinPartitions("block", F.isnull("side")).mapInArrow(
        process_partition, schema
    )


def _serialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for block_key, part in split_batch_by_group(batch, ["block"]):
            row_batch = pa.RecordBatch.from_struct_array(part["row"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, row_batch.schema, options=options) as writer:
                writer.write_batch(row_batch)
            yield build_keyed_batch(block_key, {"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for payload in batch["rows"].drop_null():
            yield from pa.ipc.open_stream(payload.as_py(), options=options)
