"""Test maximal segments against a brute-force reference and toxicity scores on held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portolan.llm import queries
from portolan.llm.supervision import Logistic, sigmoid
from portolan.llm.toxicity import ToxicityModel, find_maximal_segments, score_toxicity
from tests.helpers import pairwise_auc, collect_sorted_rows, table
from tests.llm.helpers import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
    write_table,
)

LABELS_SCHEMA = "doc_id bigint, label int"
# Made-up words used as placeholders for abusive language.
TOXIC_TEXT = "wuxwhelp vex qyzzard"


def best_segments(scores: list[int], offset: int) -> list[tuple[int, int, int]]:
    """Find the shortest maximum-sum segment, then recurse on the scores to its left and right."""
    spans = [
        (start, stop)
        for start in range(len(scores))
        for stop in range(start + 1, len(scores) + 1)
    ]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:stop]) <= 0:
        return []
    best = (offset + start, offset + stop - 1, sum(scores[start:stop]))
    return [
        *best_segments(scores[:start], offset),
        best,
        *best_segments(scores[stop:], offset + stop),
    ]


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.lists(st.integers(-5, 5), max_size=16), max_size=3))
def test_find_maximal_segments_matches_reference(doc_scores):
    sizes = np.array(list(map(len, doc_scores)), int)
    actual = find_maximal_segments(np.array(sum(doc_scores, []), float), sizes)
    assert list(zip(*actual)) == sum(
        map(best_segments, doc_scores, np.cumsum(sizes) - sizes), []
    )


def reference_toxicity(
    train_examples: list[tuple[str, int]], texts: list[str | None]
) -> np.ndarray:
    """Train the model and score texts using in-memory prefix counts and brute-force segments."""

    def extract_prefixes(text: str | None) -> list[list[bytes]]:
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        return [
            list(dict.fromkeys((word + b" ")[:n] for n in (4, 6, 8, None)))
            for word in words
        ]

    def score_segments(
        text: str | None, label: int | None = None
    ) -> tuple[list[float], int]:
        scores = []
        for prefixes in extract_prefixes(text):
            rate = base_rate
            for prefix in prefixes:
                other_doc_count = doc_counts[prefix] - (label is not None)
                rate = (toxic_counts[prefix] - (label or 0) + 6 * rate) / (
                    other_doc_count + 6
                )
            scores.append(
                max(
                    math.log(rate / (1 - rate) * (1 - base_rate) / base_rate) - 2, -0.05
                )
            )
        return [total for *_, total in best_segments(scores, 0)], len(scores)

    def build_features(totals: list[float], n_words: int) -> list[float]:
        excess = sum(
            np.logaddexp(0, decay * total - math.log(density * n_words))
            for total in totals
        )
        return [math.log1p(excess), math.log1p(n_words)]

    doc_counts, toxic_counts = Counter(), Counter()
    for text, label in train_examples:
        for prefix in set().union(*extract_prefixes(text)):
            doc_counts[prefix] += 1
            toxic_counts[prefix] += label
    base_rate = (toxic_counts.total() + 1) / (doc_counts.total() + 2)
    clean_segments = [
        score_segments(text, 0) for text, label in train_examples if not label
    ]
    background_scores = [
        1,
        *(total for totals, _ in clean_segments for total in totals),
    ]
    decay = len(background_scores) / sum(background_scores)
    density = len(background_scores) / (
        sum(n_words for _, n_words in clean_segments) + 1
    )
    train_features = np.array(
        [build_features(*score_segments(*example)) for example in train_examples]
    )
    calibration = Logistic.fit(
        train_features, np.array([label for _, label in train_examples]), 0.1
    )
    return sigmoid(
        calibration.log_odds(
            np.array([build_features(*score_segments(text)) for text in texts])
        )
    )


def test_scores_match_reference_regardless_of_broadcast_size(spark):
    rare_texts = [
        f"{generate_text(i, 6)} {'x' * (i % 3)}grobnik{i % 4} {generate_text(i + 9, 3)}"
        for i in range(9)
    ]
    toxic_texts = [
        *(f"{generate_text(i, 9)} {TOXIC_TEXT}" for i in range(20, 26)),
        *rare_texts,
    ]
    clean_texts = [
        *(generate_text(i, 25) + " vex" * (i % 40 == 0) for i in range(100, 220)),
        *EDGE_CASE_TEXTS[1:],
    ]
    train_examples = [(text, 1) for text in toxic_texts] + [
        (text, 0) for text in clean_texts
    ]
    texts = [
        *toxic_texts,
        *clean_texts,
        None,
        "xgrobnik1 of the Xgrobniks",
        f"vex {generate_text(7, 30)} {TOXIC_TEXT}",
    ]
    docs_df = make_documents_df(spark, texts)
    labels_df = table(
        spark, LABELS_SCHEMA, enumerate([*(label for _, label in train_examples), 0])
    )
    results = [
        collect_sorted_rows(
            score_toxicity(
                docs_df,
                ToxicityModel.train(docs_df, labels_df, head_units=broadcast_size),
            )
        )
        for broadcast_size in (0, 100, 100_000)
    ]
    scores = np.array([[row[2] for row in rows] for rows in results])
    np.testing.assert_allclose(
        scores[0], reference_toxicity(train_examples, texts), atol=1e-5
    )
    assert np.ptp(scores, axis=0).max() < 1e-12 and scores[0, -2] > 0.5
    assert len({str([row[3] for row in rows]) for rows in results}) == 1


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows = [
        (i, f"{generate_text(i, 20)} {TOXIC_TEXT * (i % 5 == 0)}") for i in range(60)
    ]
    data_dir = write_table(tmp_path, "documents", "doc_id text", rows)
    results = []
    for flip_held_out in (False, True):
        flips = [flip_held_out and zlib.crc32(b"%d" % i) % 3 == 1 for i in range(60)]
        labels = [(i, int((i % 5 == 0) != flip)) for i, flip in enumerate(flips)]
        write_table(tmp_path, "labels", "doc_id toxic", labels)
        results.append(
            collect_sorted_rows(
                queries.toxicity_scores(spark, data_dir), "doc_id", "score"
            )
        )
    np.testing.assert_allclose(*results, rtol=1e-12)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts = [
        f"{generate_text(i, 40)} {TOXIC_TEXT * (i % 8 == 0)} {generate_text(i + 999, 9)}"
        for i in range(400)
    ]
    labels_df = table(spark, LABELS_SCHEMA, [(i, int(i % 8 == 0)) for i in range(400)])
    return ToxicityModel.train(make_documents_df(spark, texts), labels_df)


def test_detects_all_toxic_passages_in_long_text(spark, model):
    text = f"É {TOXIC_TEXT} {generate_text(500, 20_000)} {TOXIC_TEXT.upper()}, {generate_text(501, 400)} wuxwhelpish"
    (row,) = score_toxicity(make_documents_df(spark, [text]), model).collect()
    passages = [text.encode()[span.start : span.stop].decode() for span in row.passages]
    assert passages[:2] == [TOXIC_TEXT, TOXIC_TEXT.upper()] and row.toxicity > 0.7
    (inflected_row,) = score_toxicity(
        make_documents_df(spark, ["wuxwhelpish qyzzards"]), model
    ).collect()
    assert inflected_row.passages and inflected_row.toxicity > 0.7


def test_edge_case_and_clean_rows_score_low(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(502, 20_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, DOCS_SCHEMA, rows), "toxicity", "passages"
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 < row.toxicity < 0.1 and not row.passages and row.id == "mine"
        for row in scored_rows
    )
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_model_trained_without_labels_returns_neutral_scores(spark):
    docs_df = make_documents_df(spark, [TOXIC_TEXT, None])
    unlabelled_model = ToxicityModel.train(docs_df, table(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(
        score_toxicity(docs_df, unlabelled_model), "toxicity"
    ) == [(0.5,), (0.5,)]


def test_predictions_agree_with_held_out_labels(spark, data_root):
    labels = dict(read_table_rows(data_root / "sf0.1", "labels", "doc_id toxic"))
    scored_pdf = (
        queries.toxicity_scores(spark, f"{data_root}/sf0.1")
        .where("held_out")
        .toPandas()
    )
    scored_pdf = scored_pdf.assign(toxic=scored_pdf.doc_id.map(labels)).dropna()
    flag_rates = scored_pdf.groupby("toxic").predicted.mean()
    assert flag_rates[0] < 0.005 and flag_rates[1] > 0.9
    assert pairwise_auc(scored_pdf.toxic, scored_pdf.score) > 0.97
