"""Toxic passage detection using maximal-scoring segments of per-token log-odds.

The log-odds come from a `Lexicon`. A linear scan (Ruzzo and Tompa, 1999) finds all maximal
segments. In clean text, the top segment score follows a Gumbel distribution whose location grows
with text length (Karlin and Altschul, 1990); this null distribution determines which segments are
significant. The summed segment surprisal and the text length are calibrated into a probability.
Length is a feature because a long text with no significant segments is more likely to be clean.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm import arrays
from portolan.llm.corpus import DOCUMENT_KEY, document_key, store, join_results
from portolan.llm.lexicon import FLOOR, HEAD_UNITS, Lexicon
from portolan.llm.supervision import Logistic, sample_labelled_docs
from portolan.operators.batches import element_row_indices

MAX_LABELLED_ROWS = 100_000

_L2_PENALTY = 0.1


class _Segment(NamedTuple):
    first: int
    last: int
    low: float
    high: float
    lower: int


@dataclass(frozen=True)
class Gumbel:
    """Null model: n clean tokens average ``rate * n * exp(-decay * s)`` segments scoring above s."""

    decay: float
    rate: float

    @classmethod
    def fit(cls, clean_docs: DataFrame) -> "Gumbel":
        """Fit on `with_segments` output for clean texts, with one pseudo-segment of score 1 as a prior."""
        sums = (
            F.sum(F.size("segments")),
            F.sum(_array_sum(F.col("segments.score"))),
            F.sum("n_tokens"),
        )
        n_segments, total_score, n_tokens = (
            value or 0 for value in clean_docs.agg(*sums).first()
        )
        return cls(
            (n_segments + 1) / (total_score + 1), (n_segments + 1) / (n_tokens + 1)
        )

    def surprise(self, segment: Column) -> Column:
        """Return the segment's surprisal: the negative log of its E-value under the null model."""
        return self.decay * segment["score"] - F.log(self.rate * F.col("n_tokens"))

    def evidence(self) -> list[Column]:
        """Return the log-scaled calibration features: summed softplus surprisal and token count."""

        def softplus(x: Column) -> Column:
            return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))

        surprisals = F.transform(F.transform("segments", self.surprise), softplus)
        return [F.log1p(_array_sum(surprisals)), F.log1p("n_tokens")]


@dataclass(frozen=True)
class ToxicityModel:
    """A token lexicon, a null distribution of segment scores, and a probability calibrator."""

    lexicon: Lexicon
    chance: Gumbel
    calibration: Logistic

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_labelled_rows: int = MAX_LABELLED_ROWS,
        head_units: int = HEAD_UNITS,
    ) -> "ToxicityModel":
        """Train on at most ``max_labelled_rows`` documents whose ``label`` is 1 if toxic, else 0.

        The full vocabulary is used; ``head_units`` only limits how much of it is broadcast. A null
        text is treated as empty. With no labels or documents, every text gets a probability of 0.5.
        """
        sample = sample_labelled_docs(docs, labels, max_labelled_rows)
        lexicon = Lexicon.count(sample, head_units)
        segmented = store(with_segments(lexicon.score_tokens(sample, counted=True)))
        null_model = Gumbel.fit(segmented.filter("label = 0"))
        targets, *features = map(
            np.array, segmented.select("label", *null_model.evidence()).toArrow()
        )
        return cls(
            lexicon,
            null_model,
            Logistic.fit(np.column_stack(features), targets, _L2_PENALTY),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.05
) -> DataFrame:
    """Add the ``toxicity`` probability and statistically significant ``passages`` of each ``text``.

    Each passage has ``start`` and ``stop`` UTF-8 byte offsets, a ``score``, and an ``e_value``: the
    expected number of passages scoring at least as high in a clean text of the same length.

    The score depends only on the row's full, untruncated text, so duplicate rows get the same result
    and ids may be null. A null or empty text is scored as having no evidence. Existing ``toxicity``
    and ``passages`` columns are overwritten, and empty input gives empty output.
    """
    null_model = model.chance
    calibration = model.calibration

    def with_e_value(segment: Column) -> Column:
        return segment.withField("e_value", F.exp(-null_model.surprise(segment)))

    scored = model.lexicon.score_tokens(docs.select(*document_key(), "text"))
    terms = (
        feature * weight
        for feature, weight in zip(null_model.evidence(), calibration.weights.tolist())
    )
    toxicity = 1 / (1 + F.exp(-sum(terms, calibration.intercept)))
    significant = F.filter(
        "segments",
        lambda segment: null_model.surprise(segment) >= -math.log(max_e_value),
    )
    new_columns = {
        "toxicity": toxicity,
        "passages": F.transform(significant, with_e_value),
    }
    results = (
        with_segments(scored)
        .withColumns(new_columns)
        .select(*DOCUMENT_KEY, *new_columns)
    )
    return join_results(docs, store(results.distinct()))


def with_segments(scored: DataFrame) -> DataFrame:
    """Replace the ``tokens`` column from `Lexicon.score_tokens` with all maximal ``segments``."""

    @F.arrow_udf("array<struct<start: int, stop: int, score: double>>")
    def find_segments(tokens: pa.Array) -> pa.Array:
        position, start, stop, score = map(np.array, tokens.flatten().flatten())
        counts = np.bincount(element_row_indices(tokens), minlength=len(tokens))
        # Collapse each run of omitted tokens into a single gap penalty.
        gap_penalties = FLOOR * np.maximum(np.diff(position, prepend=0) - 1, 0)
        first, last, total = find_maximal_segments(
            np.column_stack([gap_penalties, score]).ravel(), 2 * counts
        )
        segments = {"start": start[first // 2], "stop": stop[last // 2], "score": total}
        offsets = np.searchsorted(first // 2, arrays.sizes_to_offsets(counts)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(segments).to_struct_array()
        )

    return scored.withColumn("segments", find_segments("tokens")).drop("tokens")


def find_maximal_segments(
    scores: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the first index, last index and sum of each maximal segment in concatenated sequences."""
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    positive_idx = np.flatnonzero(scores > 0)
    segment_bounds = []
    for start, stop in pairwise(
        np.unique(np.searchsorted(positive_idx, arrays.sizes_to_offsets(counts)))
    ):
        # Each entry links to the nearest previous one with a smaller ``low``, keeping the scan linear.
        stack: list[_Segment] = []
        for i in positive_idx[start:stop].tolist():
            first = i
            low = prefix_sums[i]
            high = prefix_sums[i + 1]
            prev_idx = len(stack) - 1
            while prev_idx >= 0:
                prev = stack[prev_idx]
                if prev.low < low:
                    if prev.high >= high:
                        break
                    first, low = prev.first, prev.low
                    del stack[prev_idx:]
                prev_idx = prev.lower
            stack.append(_Segment(first, i, low, high, prev_idx))
        segment_bounds += [(segment.first, segment.last) for segment in stack]
    first, last = np.array(segment_bounds, np.int64).reshape(-1, 2).T
    return first, last, prefix_sums[last + 1] - prefix_sums[first]


def _array_sum(values: Column) -> Column:
    return F.reduce(values, F.lit(0.0), lambda acc, x: acc + x)
