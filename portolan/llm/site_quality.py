"""Document quality scoring from a text classifier and a hierarchical empirical Bayes site prior.

The fraction of good documents varies between hosts and between the paths of a host. Both variances
are estimated from the corpus. A document's prior is the leave-one-out mean of its path, shrunk
towards the rest of its host, which is in turn shrunk towards the corpus mean. The classifier's
likelihood ratio updates that prior. Sites are only aggregated with sums, so skew from a site that
dominates the corpus adds no cost.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.arrays import parent_indices, find_run_boundaries, splitmix64
from portolan.llm.corpus import store
from portolan.llm.supervision import Logistic, sample_labelled_docs
from portolan.llm.texts import Words, map_texts
from portolan.operators.batches import to_list_array, flatten_values
from portolan.operators.skew import salted_join

MAX_LABELLED_ROWS = 50_000

# Pool letters and digits into classes so the classifier learns text structure, not language.
_POOLED_BYTES = bytes(
    [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]
)
_BYTE_CLASSES = list(
    bytes.maketrans(_POOLED_BYTES, b"0" * 10 + b"A" * 26 + b"a" * (26 + 128))
)
_BYTE_CLASS_ONE_HOT = np.equal.outer(_BYTE_CLASSES, np.unique(_BYTE_CLASSES)).astype(
    float
)
_NUM_FEATURES = _BYTE_CLASS_ONE_HOT.shape[1] + 6
_L2_PENALTY = 0.1
# Lower bound on between-site variance, as a fraction of the maximum possible variance.
_MIN_SPREAD = 1e-9


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression on structural text features, with its training set's positive rate."""

    regression: Logistic
    good_share: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled_rows: int = MAX_LABELLED_ROWS,
    ) -> "QualityClassifier":
        """Fit on at most ``max_labelled_rows`` documents whose ``label`` is 1 for good, 0 for bad.

        With no labels, the classifier is uninformative: every text gets log-odds of zero.
        """

        def featurize(texts: list[bytes], batch: pa.RecordBatch) -> dict:
            return {
                "features": to_list_array(_extract_features(texts)),
                "label": batch["label"],
            }

        sample = sample_labelled_docs(docs, labels, max_labelled_rows)
        table = map_texts(
            sample, featurize, "features array<double>, label int"
        ).toArrow()
        features = flatten_values(table["features"].combine_chunks()).reshape(
            -1, _NUM_FEATURES
        )
        targets = table["label"].to_numpy()
        return cls(
            Logistic.fit(features, targets, _L2_PENALTY),
            float(targets.sum() + 1) / (len(targets) + 2),
        )

    def log_odds(self, texts: list[bytes]) -> np.ndarray:
        """Return the log-odds that each text is good, before applying the site prior."""
        return self.regression.log_odds(_extract_features(texts))


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Return the lowercased host and first path segment of a URL, or nulls if it is malformed."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.lower(host), F.regexp_extract(path, "^/([^/]*)/", 1)


def score_site_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_probability``, ``site_prior`` and posterior ``quality``.

    ``kept`` is true if ``quality`` is at least ``min_probability``. A null text is treated as empty,
    and a null host or path as a regular site. Duplicate rows are each counted and get the same
    result. Other columns are ignored, texts are never truncated, and empty input gives empty output.
    """

    def classify(texts: list[bytes], batch: pa.RecordBatch) -> dict:
        key_columns = {name: batch[name] for name in ("doc_id", "host", "path")}
        return key_columns | {"log_odds": classifier.log_odds(texts)}

    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(host).alias("host"),
        F.xxhash64(F.xxhash64(host), path).alias("path"),
        "text",
    )
    schema = "doc_id bigint, host bigint, path bigint, log_odds double"
    scored = store(map_texts(keyed_docs, classify, schema))
    scored = scored.withColumn("good", F.expr("1 / (1 + exp(-log_odds))"))
    priors = _estimate_path_priors(scored)

    prior = F.expr("(strength * centre + total - good) / (strength + size - 1)")
    base_rate = classifier.good_share
    log_likelihood_ratio = F.col("log_odds") - math.log(base_rate / (1 - base_rate))
    quality = prior / (prior + (1 - prior) * F.exp(-log_likelihood_ratio))
    return salted_join(scored, priors, "path", "size", ["doc_id", "log_odds"]).select(
        "doc_id",
        F.col("good").alias("text_probability"),
        prior.alias("site_prior"),
        quality.alias("quality"),
        (quality >= min_probability).alias("kept"),
    )


def _estimate_path_priors(scored: DataFrame) -> DataFrame:
    """Return each path's ``size``, ``total``, prior mean ``centre`` and pseudo-count ``strength``."""
    agg_exprs = "count(*) AS size", "sum(good) AS total", "sum(good * good) AS squares"
    path_stats = store(scored.groupBy("host", "path").agg(*map(F.expr, agg_exprs)))
    global_mean = path_stats.selectExpr(
        "coalesce((sum(total) + 1) / (sum(size) + 2), 0.5)"
    ).first()[0]
    host_strength, path_strength = _estimate_prior_strengths(path_stats, global_mean)

    # Between-path variance limits how informative one path is about its host, so down-weight large ones.
    weighted_paths = path_stats.withColumn(
        "weight", path_strength / (path_strength + F.col("size"))
    )
    host_stats = weighted_paths.groupBy("host").agg(
        F.expr("count(*) AS paths"),
        F.expr("sum(weight * size) AS host_size"),
        F.expr("sum(weight * total) AS host_total"),
    )
    effective_size = host_strength + F.expr("host_size - weight * size")
    prior_mean = (
        host_strength * global_mean + F.expr("host_total - weight * total")
    ) / effective_size
    strength = 1 / (1 / effective_size + 1 / path_strength)
    priors = salted_join(weighted_paths, store(host_stats), "host", "paths", ["path"])
    return store(
        priors.select(
            "path",
            "size",
            "total",
            prior_mean.alias("centre"),
            strength.alias("strength"),
        )
    )


def _estimate_prior_strengths(
    path_stats: DataFrame, mean: float
) -> tuple[float, float]:
    """Estimate the strengths of the host and path Beta priors by the method of moments.

    The covariance of documents on different paths of a host equals the between-host variance. For
    documents on the same path, it also includes the between-path variance. Each site is weighted by
    its document count rather than its pair count.
    """
    size = F.col("size").cast("double")
    residual_sum = F.col("total") - size * mean
    residual_sq_sum = F.col("squares") - 2 * mean * F.col("total") + size * mean**2
    host_moments = path_stats.groupBy("host").agg(
        F.sum((residual_sum**2 - residual_sq_sum) / size).alias("along"),
        F.sum(size - 1).alias("along_pairs"),
        ((F.sum(residual_sum) ** 2 - F.sum(residual_sum**2)) / F.sum(size)).alias(
            "across"
        ),
        (F.sum(size) - F.sum(size**2) / F.sum(size)).alias("across_pairs"),
    )
    cov_exprs = (
        f"try_divide(sum({name}), sum({name}_pairs))" for name in ("across", "along")
    )
    cross_path_cov, same_path_cov = (
        max(value or 0, 0) for value in host_moments.selectExpr(*cov_exprs).first()
    )
    variance_ratios = (
        variance / (mean * (1 - mean))
        for variance in (cross_path_cov, same_path_cov - cross_path_cov)
    )
    host_strength, path_strength = (
        max(1 / max(r, _MIN_SPREAD) - 1, 1.0) for r in variance_ratios
    )
    return host_strength, path_strength


def _extract_features(texts: list[bytes]) -> np.ndarray:
    """Compute character class, length and word repetition features for each text."""
    histograms = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    ]
    class_counts = np.array(histograms) @ _BYTE_CLASS_ONE_HOT
    n_bytes = np.maximum(class_counts.sum(1), 1)

    words = Words.split(texts)
    text_idx = parent_indices(words.counts)
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    next_hashes = np.roll(hashes, -1)
    next_hashes[find_run_boundaries(text_idx)[1:] - 1] = 0

    def distinct_ratio(values: np.ndarray) -> np.ndarray:
        packed = np.sort(text_idx << 40 | (values >> 24).view(np.int64))
        return (
            np.bincount(
                packed[find_run_boundaries(packed)[:-1]] >> 40, minlength=len(texts)
            )
            / n_words
        )

    return np.column_stack(
        [
            np.sqrt(class_counts / n_bytes[:, None]),
            np.log(n_words) / 10,
            1 / np.sqrt(n_words),
            np.log(n_bytes / n_words),
            distinct_ratio(hashes),
            distinct_ratio(splitmix64(hashes) + next_hashes),
            np.bincount(text_idx, hashes == next_hashes, len(texts)) / n_words,
        ]
    )
