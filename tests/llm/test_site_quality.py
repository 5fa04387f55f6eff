"""Test the quality classifier on held-out labels and the shrinkage of scores toward site priors."""

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from portolan.llm import queries
from portolan.llm.site_quality import (
    QualityClassifier,
    score_site_quality,
    parse_url_site,
)
from portolan.llm.supervision import Logistic, sample_labelled_docs
from tests.helpers import collect_sorted_rows, table
from tests.llm.helpers import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    read_table_rows,
    add_conflicting_columns,
    write_table,
)

LABELS_SCHEMA = "doc_id bigint, label int"


class StubLogOddsClassifier:
    """Stub classifier that parses each text as its log-odds value."""

    good_share = 0.5

    def log_odds(self, texts: list[bytes]) -> np.ndarray:
        return np.array(list(map(float, texts)))


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(6)
    features = rng.normal(size=(20_000, 2))
    model = Logistic.fit(
        features, features @ [2, -1] + 0.5 > rng.logistic(size=20_000), 0.1
    )
    assert [*model.weights, model.intercept] == approx([2, -1, 0.5], abs=0.08)


def test_sample_respects_size_limit_and_skips_invalid_labels(spark):
    docs_df = table(
        spark,
        DOCS_SCHEMA,
        [*((n, f"text {n}") for n in range(50)), (1, "other"), (None, "x")],
    )
    labels_df = table(
        spark, LABELS_SCHEMA, [(0, 0), (0, 1), (1, 0), (2, None), (None, 1), (99, 1)]
    )
    assert collect_sorted_rows(sample_labelled_docs(docs_df, labels_df, 10)) == [
        ("other", 0),
        ("text 0", 1),
    ]
    assert (
        sample_labelled_docs(
            docs_df, table(spark, LABELS_SCHEMA, [(n, 1) for n in range(50)]), 7
        ).count()
        == 7
    )


def test_neutral_text_shrinks_toward_site_prior_according_to_site_evidence(spark):
    site_log_odds = {
        "good.example/a": [5] * 200,
        "bad.example/a": [-5] * 60,
        "thin.example/a": [-5],
    }
    site_log_odds |= {
        "good.example/b": [5] * 20,
        "bad.example/b": [-5] * 20,
        "new.example/a": [],
    }
    site_log_odds |= {"good.example/spam": [-5] * 20, "bad.example/new": []}
    rows = [
        (None, str(log_odds), site)
        for site, values in site_log_odds.items()
        for log_odds in values
    ]
    rows += [(i, "0", site) for i, site in enumerate(site_log_odds)] + [
        (99, "12", "bad.example/a")
    ]
    docs_df = add_conflicting_columns(
        table(spark, f"{DOCS_SCHEMA}, site string", rows), "host", "path", "quality"
    )
    site_cols = parse_url_site(F.format_string("https://%s/page", "site"))
    scored_df = score_site_quality(docs_df, StubLogOddsClassifier(), *site_cols)
    assert scored_df.count() == len(rows)
    rows_with_id = collect_sorted_rows(
        scored_df.filter("doc_id IS NOT NULL"), "doc_id", "quality"
    )
    quality = dict(zip([*site_log_odds, "clear"], (value for _, value in rows_with_id)))
    expected_order = [
        "bad.example/a",
        "thin.example/a",
        "new.example/a",
        "good.example/a",
    ]
    assert sorted(expected_order, key=quality.get) == expected_order
    assert quality["new.example/a"] == approx(225 / 330, abs=0.02)
    assert quality["bad.example/new"] < quality["new.example/a"]
    assert quality["good.example/spam"] < 0.5 < quality["clear"]


def test_posteriors_match_pairwise_reference(spark):
    rng = np.random.default_rng(11)
    host = rng.zipf(1.5, 400) % 12
    path = rng.integers(3, size=400)
    path += 3 * host
    log_odds = (
        rng.normal(size=12)[host] + rng.normal(size=36)[path] + rng.normal(size=400)
    )
    probs = 1 / (1 + np.exp(-log_odds))
    mean = (probs.sum() + 1) / 402
    off_diagonal = ~np.eye(400, dtype=bool)
    same_host = np.equal.outer(host, host)
    same_path = np.equal.outer(path, path)

    def covariance(pair_mask: np.ndarray, same_site: np.ndarray) -> float:
        return np.average(
            np.outer(probs - mean, probs - mean),
            weights=pair_mask / same_site.sum(axis=1),
        )

    cross_path_cov = covariance(same_host & ~same_path, same_host)
    within_path_cov = covariance(same_path & off_diagonal, same_path)
    host_strength, path_strength = (
        mean * (1 - mean) / variance - 1
        for variance in (cross_path_cov, within_path_cov - cross_path_cov)
    )
    weights = (
        (same_host & ~same_path)
        * path_strength
        / (path_strength + same_path.sum(axis=1))
    )
    host_weight = host_strength + weights.sum(axis=1)
    host_mean = (host_strength * mean + weights @ probs) / host_weight
    prior_strength = 1 / (1 / host_weight + 1 / path_strength)
    neighbours = same_path & off_diagonal
    prior = (prior_strength * host_mean + neighbours @ probs) / (
        prior_strength + neighbours.sum(axis=1)
    )
    quality = prior * probs / (prior * probs + (1 - prior) * (1 - probs))

    rows = zip(range(400), map(str, log_odds.tolist()), host.tolist(), path.tolist())
    docs_df = table(spark, f"{DOCS_SCHEMA}, host int, path int", rows)
    scored_df = score_site_quality(
        docs_df, StubLogOddsClassifier(), docs_df.host, docs_df.path
    )
    actual = np.array(
        collect_sorted_rows(scored_df, "doc_id", "site_prior", "quality", "kept")
    )[:, 1:]
    np.testing.assert_allclose(actual.T, [prior, quality, quality >= 0.5])
    assert np.count_nonzero((quality >= 0.5) != (probs >= 0.5)) > 10


def test_predictions_agree_with_held_out_labels(spark, medium_dir):
    docs_df = queries.read_corpus(spark, medium_dir)
    labels_df = queries.read_corpus(spark, medium_dir, "labels")
    train_labels_df = labels_df.filter("doc_id % 2 = 0").withColumnRenamed(
        "quality", "label"
    )
    scored_df = score_site_quality(
        docs_df,
        QualityClassifier.train(docs_df, train_labels_df),
        docs_df.source,
        docs_df.lang,
    )
    kept_by_id = dict(collect_sorted_rows(scored_df, "doc_id", "kept"))
    held_out_labels = [
        row
        for row in read_table_rows(medium_dir, "labels", "doc_id quality")
        if row[0] % 2
    ]
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, is_good in held_out_labels if is_good])
        > 0.99
    )
    assert (
        np.mean(
            [kept_by_id[doc_id] for doc_id, is_good in held_out_labels if not is_good]
        )
        < 0.1
    )


def test_handles_unlabelled_edge_case_rows_and_empty_input(spark, tmp_path):
    rows = [(i // 2, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS * 2)]
    write_table(tmp_path, "labels", "doc_id quality", [])
    for input_rows in (rows, []):
        data_dir = write_table(
            tmp_path, "documents", "doc_id text lang source", input_rows
        )
        actual = collect_sorted_rows(
            queries.site_quality(spark, data_dir), "quality", "kept"
        )
        assert actual == [(0.5, True)] * len(input_rows)
