"""Per-token toxicity log-odds learned from labelled documents, with a lexicon of any size.

The estimates use hierarchical Dirichlet priors: each prefix of a word is shrunk towards the next
shorter one, so rare and unseen forms back off to their stem. Nearly all tokens get the same floor
score. To filter those out early, the frequent entries are broadcast together with a Bloom filter of
the rare entries that could raise a score. The remaining candidate tokens are then scored by a join
with the full lexicon. The broadcast size affects only performance, never the scores.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm import arrays
from portolan.llm.corpus import store
from portolan.llm.sieve import BloomFilter
from portolan.llm.texts import ALPHANUMERIC_WORD_TABLE, Words, map_texts
from portolan.llm.unit_scores import count_units, collect_most_frequent
from portolan.operators.shared import SharedBroadcast
from portolan.operators.skew import salted_join

HEAD_UNITS = 500_000
PREFIX_BYTES = (4, 6, 8)
# Scores are quantized to multiples of this step, so their sums are exact in any order.
QUANTIZATION_STEP = 2.0**-20
# Each token without evidence of toxicity slightly lowers the score of its passage.
FLOOR = -round(0.05 / QUANTIZATION_STEP) * QUANTIZATION_STEP

# The strength of a prefix's prior, in documents, and the log-odds margin treated as noise.
_PRIOR_DOCUMENTS, _NOISE = 6.0, 2.0
_NO_UNIT = 0
_PREFIXES_SCHEMA = (
    "array<struct<start: int, stop: int, place: int, level: int, unit: bigint>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Document frequencies per ``unit``, in all labelled (``count``) and in ``toxic`` documents."""

    entries: DataFrame
    screen: SharedBroadcast["_Screen"]

    @classmethod
    def count(cls, labelled_docs: DataFrame, head_units: int = HEAD_UNITS) -> Self:
        """Build a lexicon from the words and prefixes of texts with a ``label`` column."""
        clean_counts, toxic_counts = (
            count_units(
                labelled_docs.where(f"label = {label}"), _distinct_prefixes
            ).selectExpr("*", f"count * {label} AS toxic")
            for label in (0, 1)
        )
        sum_aggs = F.expr("sum(toxic) AS toxic"), F.expr("sum(count) AS count")
        entries = store(clean_counts.union(toxic_counts).groupBy("unit").agg(*sum_aggs))
        toxic_total, total = (value or 0 for value in entries.agg(*sum_aggs).first())

        frequent = (
            collect_most_frequent(entries, head_units).to_pandas().set_index("unit")
        )
        rare = entries.where(
            F.col("count") < int(frequent["count"].to_numpy().min(initial=total + 1))
        )
        rare_toxic_filter = BloomFilter.of(
            rare.where("toxic > 0"), lambda rows: rows["unit"].to_numpy()
        )
        # Append a column of zeros as the default counts for units missing from the index.
        counts = np.pad(frequent.to_numpy(np.int32).T, [(0, 0), (0, 1)])
        screen = _Screen(
            frequent.index, counts, rare_toxic_filter, (toxic_total + 1) / (total + 2)
        )
        return cls(entries, SharedBroadcast(labelled_docs.sparkSession, screen))

    def score_tokens(self, texts: DataFrame, *, counted: bool = False) -> DataFrame:
        """Replace ``text`` with ``n_tokens`` and the ``tokens`` that score above `FLOOR`.

        Each token has its index in the text (``place``), ``start`` and ``stop`` byte offsets, and
        a ``score``. Set ``counted`` for texts the lexicon was built from: they must include their
        ``label``, and are scored leave-one-out.
        """
        passthrough_columns = texts.drop("text").columns
        base_rate = self.screen.value.base_rate
        # These ids are nondeterministic, but only read once materialized, so task retries are safe.
        with_row_ids = texts.withColumn("row_no", F.monotonically_increasing_id())
        schema = f"{with_row_ids.drop('text').schema.toDDL()}, n_tokens bigint, prefixes {_PREFIXES_SCHEMA}"
        prefiltered = store(
            map_texts(
                with_row_ids,
                partial(_find_candidate_prefixes, self.screen, counted),
                schema,
            )
        )

        own_label_expr = f"{'label' if counted else 0} AS own"
        prefixes = prefiltered.selectExpr("row_no", own_label_expr, "inline(prefixes)")
        unit_counts = prefixes.groupBy("unit").agg(F.expr("count(*) AS uses"))
        matched_entries = store(unit_counts.join(self.entries, "unit"))
        level_expr = (
            f"struct(level, toxic - own AS toxic, count - {int(counted)} AS count)"
        )
        smoothed_expr = f"(one.toxic + {_PRIOR_DOCUMENTS}D * prior) / (one.count + {_PRIOR_DOCUMENTS}D)"
        rate_expr = f"reduce(sort_array(collect_list({level_expr})), {base_rate}D, (prior, one) -> {smoothed_expr})"
        score_expr = f"ln(rate / (1 - rate)) - ({_logit(base_rate) + _NOISE}D)"
        tokens = (
            salted_join(prefixes, matched_entries, "unit", "uses", ["row_no", "place"])
            .repartition("row_no")
            .groupBy("row_no", "place", "start", "stop")
            .agg(F.expr(f"{rate_expr} AS rate"))
            .withColumn(
                "score",
                F.rint(F.expr(score_expr) / QUANTIZATION_STEP) * QUANTIZATION_STEP,
            )
            .where(F.col("score") > FLOOR)
            .groupBy("row_no")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(place, start, stop, score))) AS tokens"
                )
            )
        )
        scored = prefiltered.join(tokens, "row_no", "left")
        return scored.selectExpr(
            *passthrough_columns, "n_tokens", "coalesce(tokens, array()) AS tokens"
        )


@dataclass(frozen=True)
class _Screen:
    """A broadcast prefilter for tokens that may score above the floor.

    It holds the frequent ``units``, their toxic and total counts (``figures``), and a Bloom filter
    of the rare units seen in toxic texts (``raising``).
    """

    units: pd.Index
    figures: np.ndarray
    raising: BloomFilter
    base_rate: float

    def suspects(self, units: np.ndarray, own_labels: np.ndarray | None) -> np.ndarray:
        """Return a mask of the tokens that may score above the floor.

        Rare units seen only in clean texts are safe to ignore, as they can only lower a score.
        """
        rate = self.base_rate
        has_rare_toxic_unit = np.zeros(units.shape[1], bool)
        for level_units in units:
            toxic, count = self.figures.take(
                self.units.get_indexer(level_units), axis=1
            )
            rare = np.flatnonzero((count == 0) & (level_units != _NO_UNIT))
            has_rare_toxic_unit[rare[self.raising.passes(level_units[rare])]] = True
            if own_labels is not None:
                toxic = np.maximum(toxic - own_labels, 0)
                count = np.maximum(count - 1, 0)
            rate = (toxic + _PRIOR_DOCUMENTS * rate) / (count + _PRIOR_DOCUMENTS)
        return has_rare_toxic_unit | (
            _logit(rate) > _logit(self.base_rate) + _NOISE + FLOOR
        )


def _find_candidate_prefixes(
    screen: SharedBroadcast[_Screen],
    counted: bool,
    texts: list[bytes],
    rows: pa.RecordBatch,
) -> dict:
    words = Words.split(texts, ALPHANUMERIC_WORD_TABLE)
    units = _compute_prefix_units(words)
    text_idx = arrays.parent_indices(words.counts)
    own_labels = rows["label"].to_numpy()[text_idx] if counted else None
    candidates = np.flatnonzero(screen.value.suspects(units, own_labels))
    candidate_idx, level = np.nonzero(units.T[candidates] != _NO_UNIT)
    token_idx = candidates[candidate_idx]
    extra_fields = {
        "place": token_idx - words.bounds[text_idx[token_idx]],
        "level": level,
        "unit": units[level, token_idx],
    }
    prefixes = arrays.build_span_lists(
        words.starts[token_idx], words.stops[token_idx], words.offsets, **extra_fields
    )
    passthrough_columns = {name: rows[name] for name in rows.column_names}
    return passthrough_columns | {"n_tokens": words.counts, "prefixes": prefixes}


def _compute_prefix_units(words: Words) -> np.ndarray:
    """Return prefix hashes indexed by level and word, from the shortest prefix to the whole word.

    Levels beyond a word's length hold `_NO_UNIT`. The trailing space counts as a word's last byte,
    which distinguishes a whole word from a prefix.
    """
    sizes = words.stops - words.starts + 1
    units = np.full((len(PREFIX_BYTES) + 1, len(sizes)), _NO_UNIT, np.uint64)
    for level_units, (previous_limit, limit) in zip(
        units, pairwise((0, *PREFIX_BYTES, len(words.data)))
    ):
        present = np.flatnonzero(sizes > previous_limit)
        prefix_sizes = np.minimum(sizes[present], limit)
        level_units[present] = arrays.hash_slices(
            words.data, words.starts[present], prefix_sizes
        )
    return units.view(np.int64)


def _distinct_prefixes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts, ALPHANUMERIC_WORD_TABLE)
    units = _compute_prefix_units(words).T
    present = units != _NO_UNIT
    sizes = np.diff(arrays.sizes_to_offsets(present.sum(axis=1))[words.bounds])
    return arrays.unique_per_sequence(units[present], sizes)


def _logit(rate: np.ndarray | float) -> np.ndarray | float:
    return np.log(rate / (1 - rate))
