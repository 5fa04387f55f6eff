"""Define trials (models that are trained together) and prepare their rows for boosting.

A trial selects its rows with a SQL condition. One scan computes the feature moments of all trials,
a second computes their bin boundaries, and a third distributes the binned rows across tasks. Each
trial's statistics come only from its own rows, so other rows cannot leak into its model.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from portolan.discovery.features import FEATURES
from portolan.model.boosting import BINS, Boosting
from portolan.model.training import (
    RANDOM_BITS,
    CASE_HASH,
    stratified_sort_key,
    compute_feature_moments,
)
from portolan.operators.batches import (
    flatten_values,
    chunk_by_rows,
    build_keyed_batch,
    element_row_indices,
)
from portolan.operators.shared import SharedBroadcast
from portolan.operators.sizing import collect_small, get_parallelism
from portolan.session import changed_settings

NUM_FOLDS = 3
# Training row filters for each member of a calibrated model, and for an uncalibrated model's only member.
CV_TRAIN_CONDITIONS = tuple(f"fold != {fold}" for fold in range(NUM_FOLDS))
ALL_ROWS_CONDITIONS = ("true",)
# Below this many rows (counted once per ensemble member), a task is not worth its startup overhead.
MIN_TASK_ROWS = 60_000
# Above this many rows, a task's partition takes up too much of the cache.
MAX_TASK_ROWS = 6_000_000
BLOCK_ROWS = 40_000

_ROWS_PER_PACKED_BATCH = 100_000
_CHUNK_SCHEMA = """
    task int, trial int, fitted binary, labels binary, tickets binary, bins binary, keys binary
"""
# With any lower byte limit, Spark checks the batch size after every row. These rows are all small.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 10_000,
}
_BLOCK_DTYPES = {"labels": np.uint8, "tickets": np.uint32, "bins": np.uint8}
_YEAR_BITS = 64 - RANDOM_BITS

# Z-scores are counted in at most 3,000 histogram cells, which widen with their distance from 0.
_CELLS_PER_STEP, _CELL_STRETCH = 64, 1024
# A z-score cannot exceed the square root of the row count, so this limit holds even for 2^63 rows.
_MAX_CELL = 2048


@dataclass(frozen=True)
class Trial:
    """Specification of a model trained on the rows matching the SQL condition ``rows``.

    Each condition in ``members`` defines an ensemble member: a sequence of trees fitted on the rows
    that also match it. With ``calibrate``, each member gets a sigmoid fitted on its held-out rows.
    No trees are trained unless both classes have at least ``min_class_rows`` rows.
    """

    rows: str
    settings: Boosting = Boosting()
    members: tuple[str, ...] = ALL_ROWS_CONDITIONS
    calibrate: bool = False
    min_class_rows: int = NUM_FOLDS

    @classmethod
    def of(cls, rows: str, settings: Boosting, calibrate: bool) -> "Trial":
        """Create a trial that is either calibrated by ``fold`` or fitted once on all its rows."""
        return cls(
            rows,
            settings,
            CV_TRAIN_CONDITIONS if calibrate else ALL_ROWS_CONDITIONS,
            calibrate,
        )


@dataclass(frozen=True)
class Scaling:
    """A trial's row counts, feature moments and bin boundaries (as z-scores)."""

    rows: int = 0
    positives: int = 0
    means: Sequence[float] = ()
    scales: Sequence[float] = ()
    cuts: Sequence[Sequence[float]] = ()

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Convert unscaled row-major values to bin indices with shape (features, rows)."""
        z_scores = (values.reshape(-1, len(self.means)) - self.means) / self.scales
        return np.array(list(map(np.searchsorted, self.cuts, z_scores.T)), np.uint8)


def assign_trials(rows: DataFrame, conditions: Iterable[str]) -> DataFrame:
    """Repeat each row for every SQL condition it matches, with the condition's index as ``trial``.

    ``trials`` lists the indices of all conditions that the row matches.
    """
    trial_ids_sql = ", ".join(
        f"if({condition}, {trial_id}, -1)"
        for trial_id, condition in enumerate(conditions)
    )
    tagged_df = rows.selectExpr(
        "*", f"array_remove(array({trial_ids_sql})::array<int>, -1) AS trials"
    )
    return tagged_df.selectExpr("*", "explode_outer(trials) AS trial").where(
        "trial IS NOT NULL"
    )


def fit_trial_scalings(assigned_df: DataFrame, count: int) -> dict[int, Scaling]:
    """Fit scalings for ``count`` trials, deriving roughly equal-frequency bins from exact counts."""
    moments = collect_small(
        compute_feature_moments(assigned_df, ["trial"]), count
    ).to_pylist()
    ranges_df = _compute_bin_ranges(
        _count_rows_by_cell(assigned_df.where("trial = get(trials, 0)"), moments)
    )
    with changed_settings(assigned_df.sparkSession, _ARROW_BATCH_CONF):
        bin_ranges = collect_small(ranges_df, count * len(FEATURES)).to_pylist()
    cuts = {
        (row["trial"], row["feature"]): _cuts(row["lows"], row["highs"])
        for row in bin_ranges
    }
    scalings = dict.fromkeys(range(count), Scaling())
    for row in moments:
        trial_id = row.pop("trial")
        scalings[trial_id] = Scaling(
            **row, cuts=[cuts[trial_id, feature] for feature in range(len(FEATURES))]
        )
    return scalings


def build_binned_blocks(
    rows: DataFrame, trials: Sequence[Trial], scalings: Mapping[int, Scaling]
) -> RDD:
    """Build `grow_trees` input blocks for the trials in ``scalings``; a trial's members share them."""
    return _build_binned_chunks(rows, trials, scalings).mapPartitions(_chunks_to_blocks)


def build_stratified_blocks(
    rows: DataFrame, trials: Sequence[Trial], scalings: Mapping[int, Scaling]
) -> RDD:
    """Like `build_binned_blocks`, for trials from `Trial.of` and rows without a ``fold`` column.

    Folds are assigned after binning, so raw features are never shuffled or stored. A trial covering
    one target's years up to a cutoff gets exactly the same folds as `with_folds` would assign.

    Each task holds a contiguous hash range of every stratum (class and year). It sorts these ranges
    locally and needs only the starting offset of each.
    """
    cv_trial_ids = {
        trial_id
        for trial_id in scalings
        if trials[trial_id].members == CV_TRAIN_CONDITIONS
    }
    if not cv_trial_ids:
        return build_binned_blocks(rows, trials, scalings)

    def count_strata(task_id: int, partition: Iterable[Row]) -> Iterator[tuple]:
        for trial_id, trial_chunks in groupby(partition, lambda chunk: chunk.trial):
            if trial_id in cv_trial_ids:
                counts = Counter()
                for chunk in trial_chunks:
                    strata = _stratum_ids(
                        _concat_chunk_field([chunk], "labels"),
                        _concat_chunk_field([chunk], "keys"),
                    )
                    unique_strata, stratum_sizes = np.unique(strata, return_counts=True)
                    counts.update(
                        dict(zip(unique_strata.tolist(), stratum_sizes.tolist()))
                    )
                yield from (
                    ((trial_id, stratum, task_id), size)
                    for stratum, size in counts.items()
                )

    def build_partition_blocks(
        task_id: int, partition: Iterable[Row]
    ) -> Iterator[dict]:
        for trial_id, trial_chunks in groupby(partition, lambda chunk: chunk.trial):
            if trial_id in cv_trial_ids:
                yield from _assign_folds(
                    list(trial_chunks), offsets_bc.value[trial_id, task_id]
                )
            else:
                yield from _chunks_to_blocks(trial_chunks)

    chunks_rdd = _build_binned_chunks(rows, trials, scalings, to_deal=True)
    offsets = defaultdict(list)
    running_counts = Counter()
    for (trial_id, stratum, task_id), size in sorted(
        chunks_rdd.mapPartitionsWithIndex(count_strata).collect()
    ):
        label = stratum >> _YEAR_BITS
        offsets[trial_id, task_id].append(running_counts[trial_id, label])
        running_counts[trial_id, label] += size
    offsets_bc = SharedBroadcast(rows.sparkSession, offsets)
    return chunks_rdd.mapPartitionsWithIndex(build_partition_blocks)


def _build_binned_chunks(
    rows: DataFrame,
    trials: Sequence[Trial],
    scalings: Mapping[int, Scaling],
    to_deal: bool = False,
) -> RDD:
    """Bin the rows and pack them into chunks partitioned by task.

    With ``to_deal``, chunks also include the sort ``keys`` needed for fold assignment.

    The trials are concatenated and range-partitioned into tasks of equal load. A large trial spans
    many tasks, and each task sends histograms for only a few trials. Rows are binned before the
    shuffle, where each takes 13 bytes per trial, or 21 with its sort key.
    """
    loads = {
        trial_id: scaling.rows * len(trials[trial_id].members)
        for trial_id, scaling in scalings.items()
    }
    load_offsets = dict(zip(loads, accumulate(loads.values(), initial=0)))
    total_load = sum(loads.values())
    num_tasks = _choose_task_count(rows, total_load)
    scalings_bc = SharedBroadcast(rows.sparkSession, scalings)
    member_conditions = {
        trial_id: ALL_ROWS_CONDITIONS if to_deal else trials[trial_id].members
        for trial_id in loads
    }
    conditions = sorted(
        {condition for members in member_conditions.values() for condition in members}
    )
    condition_idx = {
        trial_id: list(map(conditions.index, members))
        for trial_id, members in member_conditions.items()
    }

    def split_into_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        trial_masks, fit_masks, features = (
            np.column_stack([batch[name].to_numpy(False) for name in names])
            for names in (trial_flags, fit_flags, FEATURES)
        )
        labels = batch["new_export"].to_numpy().astype(np.uint8)
        row_hashes = batch["ticket"].to_numpy().astype(np.uint32)
        if to_deal:
            keys = batch["key"].to_numpy()
            hash_fractions = keys % 2**RANDOM_BITS / 2**RANDOM_BITS
        else:
            keys = np.empty((len(batch), 0))
            hash_fractions = row_hashes / 2**32
        order = np.lexsort([hash_fractions, *fit_masks.T])
        for trial_id, in_trial in zip(loads, trial_masks[order].T):
            if not len(row_idx := order[in_trial]):
                continue
            positions = (
                load_offsets[trial_id] + hash_fractions[row_idx] * loads[trial_id]
            ) / total_load
            task_ids = np.minimum(positions * num_tasks, num_tasks - 1).astype(int)
            member_masks = fit_masks[row_idx][:, condition_idx[trial_id]]
            bins = scalings_bc.value[trial_id].bins(features[row_idx])
            boundaries = (
                np.flatnonzero(
                    np.diff(task_ids) | np.diff(member_masks, axis=0).any(axis=1)
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries, len(row_idx)]):
                chunk_idx = row_idx[start:end]
                arrays = (
                    member_masks[start],
                    labels[chunk_idx],
                    row_hashes[chunk_idx],
                    bins[:, start:end],
                    keys[chunk_idx],
                )
                yield int(task_ids[start]), trial_id, *(
                    array.tobytes() for array in arrays
                )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in chunk_by_rows(batches, len, _ROWS_PER_PACKED_BATCH):
            if chunks := list(
                split_into_chunks(
                    pa.Table.from_batches(batch_group).combine_chunks().to_batches()[0]
                )
            ):
                yield pa.record_batch(list(map(list, zip(*chunks))), schema=schema)

    # Scalar columns transfer to Python much faster than array columns.
    trial_flags = {f"in_{trial_id}": trials[trial_id].rows for trial_id in loads}
    fit_flags = {f"fitted_{i}": condition for i, condition in enumerate(conditions)}
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))
    partitioned_df = (
        rows.selectExpr(
            "new_export",
            f"xxhash64({CASE_HASH}) AS ticket",
            *([f"{stratified_sort_key('yr')} AS key"] if to_deal else []),
            *(
                f"({condition}) IS TRUE AS {name}"
                for name, condition in (trial_flags | fit_flags).items()
            ),
            *FEATURES,
        )
        .where(f"array_contains(array({', '.join(trial_flags)}), true)")
        .mapInArrow(pack_batches, _CHUNK_SCHEMA)
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions("trial", "fitted")
    )
    with changed_settings(rows.sparkSession, _ARROW_BATCH_CONF):
        return partitioned_df.rdd


def _choose_task_count(rows: DataFrame, total_load: int) -> int:
    """Choose a task count that minimizes task waves, since every pass relaunches all tasks."""
    wave_size = min(
        get_parallelism(rows), rows.sparkSession.sparkContext.defaultParallelism
    )
    return min(
        math.ceil(total_load / MIN_TASK_ROWS),
        wave_size * math.ceil(total_load / (wave_size * MAX_TASK_ROWS)),
    )


def _chunks_to_blocks(pieces: Iterable[Row]) -> Iterator[dict]:
    for (trial_id, member_mask), chunks in groupby(
        pieces, lambda chunk: (chunk.trial, chunk.fitted)
    ):
        for block_chunks in chunk_by_rows(
            chunks, lambda chunk: len(chunk.labels), BLOCK_ROWS
        ):
            arrays = {
                name: _concat_chunk_field(block_chunks, name) for name in _BLOCK_DTYPES
            }
            yield {
                "trial": trial_id,
                "fitted": np.frombuffer(member_mask, bool),
                **arrays,
            }


def _assign_folds(pieces: Sequence[Row], offsets: Sequence[int]) -> Iterator[dict]:
    """Yield per-fold blocks from one task's chunks of a trial, given per-stratum row ``offsets``."""
    arrays = {name: _concat_chunk_field(pieces, name) for name in _BLOCK_DTYPES}
    keys = _concat_chunk_field(pieces, "keys")
    strata = _stratum_ids(arrays["labels"], keys)
    folds = np.empty(len(keys), np.uint8)
    stratum_order = strata.argsort()
    boundaries = np.flatnonzero(np.diff(strata[stratum_order])) + 1
    for row_idx, offset in zip(
        np.split(stratum_order, boundaries), offsets, strict=True
    ):
        # Rows with the same key get the same rank, and therefore the same fold.
        _, inverse_idx, key_counts = np.unique(
            keys[row_idx], return_inverse=True, return_counts=True
        )
        folds[row_idx] = (offset + key_counts.cumsum() - key_counts)[
            inverse_idx
        ] % NUM_FOLDS
    for fold in range(NUM_FOLDS):
        row_idx = np.flatnonzero(folds == fold)
        member_mask = np.arange(NUM_FOLDS) != fold
        for start in range(0, len(row_idx), BLOCK_ROWS):
            block_idx = row_idx[start : start + BLOCK_ROWS]
            block = {
                name: array.take(block_idx, axis=-1) for name, array in arrays.items()
            }
            yield {"trial": pieces[0].trial, "fitted": member_mask, **block}


def _stratum_ids(labels: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return stratum IDs that sort by class, then by year."""
    years = (keys >> RANDOM_BITS).astype(np.int32) + 2 ** (_YEAR_BITS - 1)
    return labels.astype(np.int32) << _YEAR_BITS | years


def _concat_chunk_field(pieces: Sequence[Row], name: str) -> np.ndarray:
    """Decode and concatenate one field across chunks; ``bins`` has shape (features, rows)."""
    shape = (len(FEATURES), -1) if name == "bins" else -1
    dtype = (_BLOCK_DTYPES | {"keys": np.int64})[name]
    return np.hstack(
        [np.frombuffer(chunk[name], dtype).reshape(shape) for chunk in pieces]
    )


def _count_rows_by_cell(rows: DataFrame, moments: Sequence[Mapping]) -> DataFrame:
    """Count rows per trial, feature and histogram ``cell``, which is null for missing z-scores.

    Each row is read once for all its ``trials``, and only per-task counts are shuffled.
    """
    moments_by_trial = {
        row["trial"]: np.array([row["means"], row["scales"]], float) for row in moments
    }
    shape = len(FEATURES), 2 * _MAX_CELL + 2
    cell_offsets = np.arange(shape[0]) * shape[1] + _MAX_CELL

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = defaultdict(lambda: np.zeros(shape, np.int64))
        for batch in batches:
            values = np.column_stack([batch[name].to_numpy(False) for name in FEATURES])
            trial_ids = flatten_values(batch["trials"])
            row_idx = element_row_indices(batch["trials"])
            for trial_id in np.flatnonzero(np.bincount(trial_ids)).tolist():
                means, scales = moments_by_trial[trial_id]
                cells = (
                    _quantize_z_scores(
                        (values[row_idx[trial_ids == trial_id]] - means) / scales
                    )
                    + cell_offsets
                )
                np.add.at(histograms[trial_id].reshape(-1), cells.ravel(), 1)
        for trial_id, counts in histograms.items():
            feature_idx, cell_idx = counts.nonzero()
            cell = pa.array(cell_idx - _MAX_CELL, mask=cell_idx > 2 * _MAX_CELL)
            columns = {
                "feature": feature_idx,
                "cell": cell,
                "count": counts[feature_idx, cell_idx],
            }
            yield build_keyed_batch({"trial": pa.scalar(trial_id)}, columns)

    return (
        rows.select("trials", *FEATURES)
        .mapInArrow(build_histograms, "trial long, feature long, cell long, count long")
        .groupBy("trial", "feature", "cell")
        .agg(F.expr("sum(count) AS count"))
    )


def _quantize_z_scores(z_scores: np.ndarray) -> np.ndarray:
    """Map z-scores to histogram cells; missing values map to ``_MAX_CELL + 1``."""
    log_scaled = _CELLS_PER_STEP * np.copysign(
        np.log1p(_CELL_STRETCH * np.abs(z_scores)), z_scores
    )
    return np.fmin(
        np.floor(0.5 + log_scaled).clip(-_MAX_CELL, _MAX_CELL), _MAX_CELL + 1
    ).astype(int)


def _compute_bin_ranges(counts_df: DataFrame) -> DataFrame:
    """Return the lowest and highest cell of each bin, per trial and feature."""
    running_count = "sum(count) OVER (PARTITION BY trial, feature ORDER BY cell)"
    total_count = "sum(count) OVER (PARTITION BY trial, feature)"
    return (
        counts_df.selectExpr(
            "*",
            f"{BINS} * (2 * {running_count} - count) div (2 * {total_count}) AS bin",
        )
        .groupBy("trial", "feature", "bin")
        .agg(F.expr("min(cell) AS low"), F.expr("max(cell) AS high"))
        .groupBy("trial", "feature")
        .agg(
            *(
                F.expr(f"sort_array(collect_list({bound})) AS {bound}s")
                for bound in ("low", "high")
            )
        )
    )


def _cuts(lows: Sequence[int], highs: Sequence[int]) -> list[float]:
    """Return the z-score cut points midway between adjacent bins."""
    edges = np.array([np.add(highs[:-1], 0.5), np.subtract(lows[1:], 0.5)])
    z_scores = (
        np.sign(edges) * np.expm1(np.abs(edges) / _CELLS_PER_STEP) / _CELL_STRETCH
    )
    return z_scores.mean(axis=0).tolist()
