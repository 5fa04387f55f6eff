"""Count the units in a corpus and score texts against a unit table of any size.

A *unit* is a 64-bit integer that identifies a word, or a byte with its context. The most frequent
units (the head, capped at a fixed size) are broadcast and scored map-side. The remaining units
(the tail) are scored with a join. This split affects only performance, never the scores.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.arrays import sizes_to_offsets
from portolan.llm.corpus import store
from portolan.llm.texts import map_texts, iter_text_chunks
from portolan.operators.shared import SharedBroadcast
from portolan.operators.skew import salted_join

HEAD_UNITS = 1_000_000

# Maps texts to a flat int64 array of their units and the number of units per text.
UnitExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

_PARTIAL_COUNT_ROWS = 2_000_000


class UnitModel(Protocol):
    """A model in which a text's probability is the product of its unit probabilities."""

    @property
    def units_of(self) -> UnitExtractor:
        """The function that splits texts into units, producing at least one per text."""

    @property
    def seen(self) -> DataFrame:
        """Every ``unit`` seen in training, with its ``count`` and ``log10_prob``."""

    def price_unseen(self, units: DataFrame) -> DataFrame:
        """Add ``log10_prob`` to a DataFrame of distinct ``unit`` values not seen in training."""


def count_units(docs: DataFrame, extract_units: UnitExtractor) -> DataFrame:
    """Return the ``count`` of each ``unit``, pre-aggregating in each task before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("unit", use_threads=False)
        return (
            groups.aggregate([("count", "sum")])
            .rename_columns(["unit", "count"])
            .to_batches()
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts, _ in iter_text_chunks(batches):
            units, counts = np.unique(extract_units(texts)[0], return_counts=True)
            buffer.append(pa.table({"unit": units, "count": counts}))
            if sum(map(len, buffer)) > _PARTIAL_COUNT_ROWS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "unit bigint, count bigint"
    )
    return partial_counts.groupBy("unit").agg(F.expr("sum(count) AS count"))


def collect_most_frequent(units: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows with the highest ``count``, using a histogram cutoff."""
    bucket = F.expr("floor(8 * log2(count))")
    cumulative_rows, cutoff_bucket = 0, -1
    for bucket_id, bucket_size in sorted(
        units.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += bucket_size
        if cumulative_rows > max_rows:
            cutoff_bucket = bucket_id
            break
    return units.where(bucket > cutoff_bucket).toArrow()


def score_texts(
    docs: DataFrame, model: UnitModel, head_units: int = HEAD_UNITS
) -> DataFrame:
    """Replace ``text`` with ``n_units``, ``n_seen`` (in training) and the text's ``log10_prob``.

    Each row is scored independently, regardless of its id or length. Null text is treated as empty.
    Existing columns with these three names are overwritten, and empty input gives empty output.
    """
    head = collect_most_frequent(model.seen, head_units)
    broadcast = SharedBroadcast(
        docs.sparkSession, (head["unit"].to_numpy(), head["log10_prob"].to_numpy())
    )
    extract_units, head_index = model.units_of, None

    def score_head(texts: list[bytes], batch: pa.RecordBatch) -> dict:
        nonlocal head_index
        head_ids, log_probs = broadcast.value
        head_index = pd.Index(head_ids) if head_index is None else head_index
        units, counts = extract_units(texts)
        indices, offsets = head_index.get_indexer(units), sizes_to_offsets(counts)
        tail_positions = np.flatnonzero(indices < 0)
        return {
            "row_no": batch["row_no"],
            "row": batch["row"],
            "n_units": counts,
            "head": np.add.reduceat(np.append(log_probs, 0)[indices], offsets[:-1]),
            "tail": pa.ListArray.from_arrays(
                np.int32(np.searchsorted(tail_positions, offsets)),
                units[tail_positions],
            ),
        }

    passthrough_columns = docs.drop("text", "n_units", "n_seen", "log10_prob").columns
    row = F.struct("*").withField("text", F.lit("")).alias("row")
    # Row ids are only read from the materialized table, so task retries cannot cause mismatches.
    numbered = docs.select(F.monotonically_increasing_id().alias("row_no"), row, "text")
    score_fields = "n_units bigint, head double, tail array<bigint>"
    schema = f"{numbered.drop('text').schema.toDDL()}, {score_fields}"
    head_scores = store(map_texts(numbered, score_head, schema))

    tail_units = head_scores.selectExpr("row_no", "posexplode(tail) AS (place, unit)")
    tail_scores = (
        salted_join(
            tail_units,
            _unit_log_probs(tail_units, model),
            "unit",
            "uses",
            ["row_no", "place"],
        )
        .groupBy("row_no")
        .agg(F.expr("sum(log10_prob) AS rest"), F.expr("count_if(unseen) AS n_unseen"))
    )
    return head_scores.join(tail_scores, "row_no", "left").select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        "n_units",
        F.expr("n_units - coalesce(n_unseen, 0) AS n_seen"),
        F.expr("head + coalesce(rest, 0) AS log10_prob"),
    )


def _unit_log_probs(occurrences: DataFrame, model: UnitModel) -> DataFrame:
    """Return each ``unit`` with its occurrence count (``uses``), ``log10_prob`` and ``unseen`` flag.

    The count is needed to salt the join: a unit that was rare in training may be a hot key in the
    scored texts.
    """
    unit_counts = occurrences.groupBy("unit").agg(F.expr("count(*) AS uses"))
    joined = store(unit_counts.join(model.seen.drop("count"), "unit", "left"))
    joined = joined.withColumn("unseen", F.isnull("log10_prob"))
    unseen = store(model.price_unseen(joined.where("unseen").drop("log10_prob")))
    return joined.where("NOT unseen").unionByName(unseen)
