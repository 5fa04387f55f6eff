"""Quality filtering by weak supervision: rules vote, with accuracies estimated from the corpus.

No labels are needed. Text metrics are computed once, using only SQL functions.
Expectation-maximisation then needs only the document count for each vote pattern, and there are at
most 3^n patterns for n rules.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.corpus import WORD_PATTERN, let, store, with_struct_fields

REPEAT_WINDOW = 8
MAX_RULES = 12

# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for with",
    "der die das und von zu den mit ist ein",
    "le les et des un une du est dans qui",
    "el la de que y en los se del las",
)

# Texts that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Prior accuracy of every rule, and the weight of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
_TOLERANCE, _MAX_STEPS = 1e-9, 500


@dataclass(frozen=True)
class QualityRule:
    """SQL conditions on `compute_text_metrics` columns. The rule abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    @property
    def vote(self) -> Column:
        """The rule's vote: -1 for bad, 1 for good, 0 to abstain."""
        return F.expr(
            f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"
        )


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words"),
    QualityRule("punctuation", "n_marks > 0.5 * n_words", "n_marks < 0.3 * n_words"),
    QualityRule(
        "stray_marks", "n_stray_marks > 0.2 * n_words", "n_stray_marks < 0.05 * n_words"
    ),
    QualityRule("capitals", "n_capitals > 0.3 * word_chars"),
    QualityRule(
        "sentence_ends",
        "n_ended_lines < 0.2 * n_lines",
        "n_ended_lines > 0.8 * n_lines",
    ),
    QualityRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_phrases", "n_repeat_words > 0.2 * n_words"),
    QualityRule("vocabulary", "n_distinct_words < 2 * sqrt(n_words)"),
    QualityRule(
        "word_length", "word_chars < 2.5 * n_words OR word_chars > 12 * n_words"
    ),
    QualityRule("function_words", "n_stop_words < 2", "n_stop_words > 5"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: dict[QualityRule, float]

    @property
    def posterior(self) -> Column:
        """The probability that a document is good, assuming independent rule errors."""
        weighted_votes = (
            rule.vote * _logit(accuracy) for rule, accuracy in self.accuracies.items()
        )
        return 1 / (1 + F.exp(-sum(weighted_votes, F.lit(_logit(self.good_share)))))


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the rules, computed on the full ``text``. Null is treated as empty.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts lines that contain a word and
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated 8-gram.
    """
    text = F.coalesce("text", F.lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        patterns = {
            "n_symbols": r"[#*$%&|<>]",
            "n_marks": r"[\p{P}\p{S}]",
            "n_stray_marks": r"([!-/:-@\[-`{-~])(?:\1++|(?<!\S.)(?!\S))",
            "n_capitals": r"\p{Lu}",
        }
        stop_words = F.split(F.lit(" ".join(STOP_WORDS)), " ")
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in patterns.items()
            },
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_ended_lines": F.size(F.filter(lines, _ends_sentence)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_stop_words": F.size(F.array_intersect(words, stop_words)),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics_col = let(
        all_words,
        lambda words: let(lines_with_words, lambda lines: build_metrics(words, lines)),
    )
    return with_struct_fields(docs, metrics_col)


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> LabelModel:
    """Estimate rule accuracies from the agreement between rules across all documents.

    Accuracies are clipped to at least 0.5, so the good and bad labels cannot be switched.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"at most {MAX_RULES} rules can vote; join related ones with OR"
        )
    patterns = (
        metrics_df.groupBy(F.array(*(rule.vote for rule in rules))).count().collect()
    )
    table = np.reshape(
        sorted([*votes, count] for votes, count in patterns), (-1, len(rules) + 1)
    )
    votes, counts = table[:, :-1], table[:, -1]
    n_votes = counts @ (votes != 0)

    def smooth_rate(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return (successes + _PRIOR_VOTES * _PRIOR_ACCURACY) / (trials + _PRIOR_VOTES)

    good_share = _PRIOR_ACCURACY
    accuracies = np.full(len(rules), _PRIOR_ACCURACY)
    for _ in range(_MAX_STEPS):
        p_good = 1 / (
            1
            + np.exp(
                -_logit(good_share) - votes @ np.log(accuracies / (1 - accuracies))
            )
        )
        n_correct = (counts * p_good) @ (votes > 0) + (counts * (1 - p_good)) @ (
            votes < 0
        )
        prev_accuracies = accuracies
        accuracies = np.maximum(smooth_rate(n_correct, n_votes), 0.5)
        good_share = smooth_rate(counts @ p_good, counts.sum())
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            break
    return LabelModel(float(good_share), dict(zip(rules, accuracies.tolist())))


def score_quality(
    metrics_df: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``base_failed``, ``quality_probability`` and ``kept`` to `compute_text_metrics` output.

    The input is materialized, so drop the text first unless it is needed. Every row is used for
    fitting and is scored, including duplicates and null ids. An empty text fails the base check,
    ``min_probability`` is inclusive, and an empty input gives an empty result.
    """
    metrics_df = store(metrics_df)
    probability = fit_label_model(metrics_df, rules).posterior
    base_failed = F.expr(BASE_FAILURE_CONDITION)
    is_kept = ~base_failed & (probability >= min_probability)
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "quality_probability": probability,
            "kept": is_kept,
        }
    )


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that `score_quality` keeps, with only the input columns."""
    metrics_df = compute_text_metrics(
        docs.select(F.struct("*").alias("row"), "text")
    ).drop("text")
    return score_quality(metrics_df, **options).filter("kept").select("row.*")


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _ends_sentence(line: Column) -> Column:
    return F.substring(line, -6, 6).rlike(r"[^.!?][.!?。][\"')”»]?\s*$")


def _build_word_windows(words: Column) -> Column:
    """Return all n-grams of `REPEAT_WINDOW` words as strings, built by doubling 1-, 2- and 4-grams."""

    def double_ngrams(width: int, ngrams: Column) -> Column:
        count = F.size(ngrams) - width
        halves = F.slice(ngrams, 1, count), F.slice(ngrams, width + 1, count)
        return F.zip_with(
            *halves, lambda first, second: F.concat(first, F.lit(" "), second)
        )

    for width in (1, 2, 4):
        words = let(words, partial(double_ngrams, width))
    return words


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Only texts with duplicates need a sort."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_phrase, next_phrase = (
                F.get(sorted_windows, i + step)["phrase"] for step in (-1, 1)
            )
            return (entry["phrase"] == prev_phrase) | (entry["phrase"] == next_phrase)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeats(windows: Column) -> Column:
        indexed = F.transform(
            windows, lambda w, i: F.struct(w.alias("phrase"), i.alias("start"))
        )
        n_repeated = let(
            let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), n_repeated
        ).otherwise(0)

    return F.when(
        F.size(words) > REPEAT_WINDOW, let(_build_word_windows(words), count_repeats)
    ).otherwise(0)
