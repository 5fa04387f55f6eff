"""Mixing sources to target weights, with pivotal rounding of each document's copy count.

Rounding each document independently would miss a source's target by a random amount. The pivotal
method (Deville and Tillé, 1998) instead shifts fractional copies between two documents until one
count is an integer, preserving each document's expected copies and their combined word count. The
remaining fraction moves up a tree with bounded fan-in, regardless of the size of the source.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.corpus import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    select_documents,
    document_key,
    store,
)
from portolan.operators.ordering import cut_points, with_position
from portolan.operators.skew import salted_join

FAN_IN = 1024

_CONTENT_COLUMNS = ("text", "source")
_INTEGER_TOLERANCE = 1e-9


def measure_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``source`` and uncapped word count as ``size``, 0 for null text.

    Repeated rows are deduplicated, and other columns are ignored.
    """
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("bigint")
    doc_sizes = docs.select(
        *document_key(_CONTENT_COLUMNS), "doc_id", "source", word_count.alias("size")
    )
    return store(doc_sizes.distinct())


def assign_cyclic_weights(
    doc_sizes: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the sources in code-point order, nulls last."""
    sources = doc_sizes.select("source").distinct()
    sources = store(
        sources.selectExpr("*", "0 AS whole", "nvl(concat('a', source), 'b') AS name")
    )
    ranked = with_position(
        sources, ["whole"], "name", "at", cut_points(sources, ["whole"], "name")
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        F.col("at") % len(weight_cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Add ``source_size``, ``target`` and integer ``copies`` to the output of `measure_sizes`.

    The budget, ``budget_share`` of the total word count, is split across sources by ``weight``.
    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed
    to the other sources. Each source's planned word count is within half a document of its target,
    and the plan is deterministic for a given seed regardless of partitioning.

    A null source is treated like any other. Sources without a positive weight and documents without
    words get no copies. Empty input gives an empty plan. Documents are never truncated.
    """
    # Wrap the join key in a struct for a null-safe join: structs compare null fields as equal.
    doc_sizes = doc_sizes.withColumn("group", F.struct("source"))
    sources = _compute_source_targets(doc_sizes, weights, budget_share, max_copies)
    joined = salted_join(doc_sizes, sources, "group", "n_docs", DOCUMENT_KEY)
    unrounded = joined.selectExpr(
        *DOCUMENT_KEY,
        *("doc_id", "source", "size", "source_size", "target"),
        f"if(size > 0, least(target / source_size, {max_copies}), 0D) AS copies",
        f"pmod(xxhash64({seed}, id, variant), ceil(n_docs / {fan_in})) AS node",
    )

    rounded_levels = []
    max_source_docs = sources.agg(F.max("n_docs")).first()[0] or 1
    while fan_in ** len(rounded_levels) < max_source_docs:
        level = store(_round_copies_per_node(unrounded, [seed, len(rounded_levels)]))
        rounded_levels.append(level.filter("copies % 1 = 0"))
        unrounded = level.filter("copies % 1 != 0").withColumn(
            "node", F.expr(f"node div {fan_in}")
        )
    # A source's last fractional count cannot be paired, so round it to minimize the target error.
    plan = reduce(DataFrame.unionByName, rounded_levels, unrounded)
    return plan.withColumn("copies", F.expr("int(round(copies))")).drop("node")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as planned, keeping its columns and adding a 1-based ``copy_no``."""
    selected = plan.filter("copies > 0").selectExpr(*DOCUMENT_KEY, "copies AS copy_no")
    copy_numbers = F.expr("explode(sequence(1, copy_no))")
    return select_documents(docs, selected, _CONTENT_COLUMNS).withColumn(
        "copy_no", copy_numbers
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight are increased until the uncapped sources absorb the excess.
    """
    totals = doc_sizes.groupBy("group").agg(
        F.expr("sum(size) AS source_size"), F.expr("count(*) AS n_docs")
    )
    weights_by_source = weights.groupBy(F.struct("source").alias("group"))
    sources = totals.join(
        weights_by_source.agg(F.expr("max(weight) AS weight")), "group", "left"
    )
    sources = store(
        sources.withColumn("weight", F.expr("greatest(double(weight), 0D)"))
    )

    cap = F.col("source_size") * max_copies
    words_per_weight = 0.0
    prev_capped_count = -1
    while True:
        raw_target = F.col("weight") * words_per_weight
        is_capped = raw_target > cap
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(raw_target, cap.cast("double")))
        words_per_weight = (budget_share * total_words - capped_words) / float(
            uncapped_weight
        )
        prev_capped_count = capped_count


def _round_copies_per_node(unrounded: DataFrame, seed: list[int]) -> DataFrame:
    """Round the copy counts within each node to integers, leaving at most one fractional.

    The longest documents are paired first, so the one left fractional tends to be short.
    """

    def round_node(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("size", "descending"), *((name, "ascending") for name in DOCUMENT_KEY)]
        )
        copies = rows["copies"].to_numpy()
        sizes = rows["size"].to_pylist()
        first_key = [rows[name][0].as_py() for name in DOCUMENT_KEY]
        draws = np.random.default_rng(
            [part % 2**64 for part in (*seed, *first_key)]
        ).random(len(rows))
        integer_parts = np.floor(copies + _INTEGER_TOLERANCE)
        fractions = pivotal_rounding(
            np.maximum(copies - integer_parts, 0).tolist(), sizes, draws.tolist()
        )
        copies_idx = rows.schema.get_field_index("copies")
        return rows.set_column(
            copies_idx,
            rows.schema.field(copies_idx),
            pa.array(integer_parts + fractions),
        )

    return unrounded.groupBy("source", "node").applyInArrow(
        round_node, unrounded.schema
    )


def pivotal_rounding(
    fractions: list[float], sizes: list[int], draws: list[float]
) -> list[float]:
    """Round all but one fraction to 0 or 1, preserving expected values and the size-weighted sum."""
    masses = [fraction * size for fraction, size in zip(fractions, sizes)]
    pivot = None
    for current, draw in enumerate(draws):
        if pivot is None:
            pivot = current
        elif 0 < masses[current] < sizes[current]:
            pair_mass = masses[pivot] + masses[current]
            high = min(pair_mass, sizes[pivot])
            low = max(pair_mass - sizes[current], 0)
            pivot_wins = draw * (high - low) < masses[pivot] - low
            winner, loser = (pivot, current) if pivot_wins else (current, pivot)
            masses[winner] = min(pair_mass, sizes[winner])
            masses[loser] = min(pair_mass - masses[winner], sizes[loser])
            pivot = loser if masses[loser] else winner
        if not 0 < masses[pivot] < sizes[pivot]:
            pivot = None
    return [mass / size if size else 0.0 for mass, size in zip(masses, sizes)]
