"""Test text metrics against a Python reference and the label model against known accuracies."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from portolan.llm import queries
from portolan.llm import quality_rules as rules
from tests.helpers import collect_sorted_rows, table
from tests.llm.helpers import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\nx\n \n \nx\r\nX",
        f"{generate_text(1, 9000)} " * 2,
    ]
    texts += ["".join(rng.choices(["a ", "<é> ", "\n"], k=80)) for _ in range(40)]
    metrics_df = rules.compute_text_metrics(
        add_conflicting_columns(make_documents_df(spark, texts), "n_words", "words")
    )
    assert collect_sorted_rows(metrics_df, "doc_id", *COUNT_COLUMNS) == [
        (i, *counts(text)) for i, text in enumerate(texts)
    ]


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    labeling_rules = [
        rules.QualityRule(str(i), f"votes[{i}] < 0", f"votes[{i}] > 0")
        for i in range(5)
    ]
    votes_df = table(spark, "votes array<int>", zip(votes.tolist()))
    model = rules.fit_label_model(votes_df, labeling_rules)
    assert list(model.accuracies.values()) == approx(accuracies, abs=0.02)
    assert model.good_share == approx(0.7, abs=0.02)
    outvoted_df = table(spark, "votes array<int>", [([1, 0, -1, -1, 0],)])
    assert outvoted_df.select(model.posterior).first()[0] > 0.9
    with pytest.raises(ValueError, match="at most"):
        rules.fit_label_model(votes_df, labeling_rules * 3)


def test_quality_scores_match_reference_expectation_maximization(spark):
    def likelihood(votes: list[int], label: int) -> float:
        vote_probs = (
            acc if v == label else 1 - acc for v, acc in zip(votes, accuracies) if v
        )
        return math.prod(vote_probs) * (prior if label == 1 else 1 - prior)

    rng = random.Random(7)
    vote_matrix = [
        [label * rng.choices([1, -1, 0], [weight, 2, 3])[0] for weight in (12, 7, 4, 1)]
        for label in rng.choices([1, 1, -1], k=300)
    ]
    prior, accuracies = 0.8, [0.8] * 4
    for _ in range(500):
        posteriors = [
            likelihood(v, 1) / (likelihood(v, 1) + likelihood(v, -1))
            for v in vote_matrix
        ]
        correct_probs = [
            [p if v > 0 else 1 - p for v, p in zip(votes, posteriors) if v]
            for votes in zip(*vote_matrix)
        ]
        prior, *accuracies = (
            (sum(probs) + 16) / (len(probs) + 20)
            for probs in (posteriors, *correct_probs)
        )
        accuracies = [max(accuracy, 0.5) for accuracy in accuracies]

    labeling_rules = [
        rules.QualityRule(str(i), f"votes[{i}] < 0", f"votes[{i}] > 0")
        for i in range(4)
    ]
    rows = [(i, 0, votes) for i, votes in enumerate(vote_matrix)]
    metrics_df = table(
        spark, "n_words bigint, n_repeat_words bigint, votes array<int>", rows
    )
    actual = collect_sorted_rows(
        rules.score_quality(metrics_df, labeling_rules),
        "n_words",
        "quality_probability",
        "kept",
    )
    assert actual == [
        (n, approx(p, abs=1e-6), n >= 20 and p >= 0.5) for n, p in enumerate(posteriors)
    ]


def test_filter_drops_junk_but_tolerates_single_rule_violation(spark):
    good_texts = [generate_text(seed, 100) for seed in range(60)] + [
        generate_text(61, 200) + "\nSo it is." * 3
    ]
    junk_texts = [
        generate_text(1, 60).replace(" ", sep) + sep for sep in (" | ", "$$$ ", "!! ")
    ]
    rows = [
        (None, good_texts[0]),
        *enumerate([*good_texts, *junk_texts, "spam " * 50, *EDGE_CASE_TEXTS]),
        (0, good_texts[0]),
    ]
    docs_df = add_conflicting_columns(
        table(spark, DOCS_SCHEMA, rows), "kept", "n_words"
    )
    filtered_df = rules.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 0, *range(len(good_texts)))
    ]


def test_empty_input_returns_no_rows(spark):
    assert rules.filter_by_quality(make_documents_df(spark, [])).isEmpty()


def test_predictions_on_stored_corpus_agree_with_unseen_labels(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_votes(spark, medium_dir).collect()
    }
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id text"):
        expected = counts(text)
        base_failed = expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        assert rows_by_id[doc_id][1:7] == (*expected, base_failed) and not (
            base_failed and rows_by_id[doc_id].kept
        )
    labels = read_table_rows(medium_dir, "labels", "doc_id quality")
    confusion_matrix = Counter(
        (label, rows_by_id[doc_id].kept)
        for doc_id, label in labels
        if not rows_by_id[doc_id].base_failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
    )
