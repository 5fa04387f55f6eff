"""Test the distributed language models against a reference PPM model and unigram counts."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pytest import approx

from portolan.llm import queries
from portolan.llm.language_models import PpmModel
from portolan.llm.unit_scores import collect_most_frequent, score_texts
from tests.helpers import collect_sorted_rows, table
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    write_table,
)


class ReferencePpm:
    """Reference PPM (escape method D, update exclusion) that trains and scores one symbol at a time."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.trie = defaultdict(Counter)
        for context, symbol in (step for text in texts for step in self.steps(text)):
            for start in range(order + 1):
                self.trie[context[start:]][symbol] += 1
                if self.trie[context[start:]][symbol] > 1:
                    break

    def steps(self, text: str | None) -> list[tuple[bytes, int]]:
        padded = b"\xff" * self.order + (text or "").encode().lower() + b"\xff"
        return [
            (padded[pos - self.order : pos], padded[pos])
            for pos in range(self.order, len(padded))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for node in filter(
            None, (self.trie[context[start:]] for start in range(self.order + 1))
        ):
            total = len(node) / 2 + sum(
                node[other] - 0.5 for other in node.keys() - excluded
            )
            if symbol in node:
                return escape_prob * (node[symbol] - 0.5) / total
            escape_prob, excluded = (
                escape_prob * len(node) / 2 / total,
                excluded | node.keys(),
            )
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        step_counts = Counter(self.steps(text))
        return sum(
            count * math.log10(self.probability(*step))
            for step, count in step_counts.items()
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePpm([generate_text(1, 200)], 3)
    for context in (b"the", b"zhe", b"???"):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == approx(1)


@pytest.mark.parametrize(("order", "head_units"), [(0, 5), (3, 100), (6, 0)])
def test_scores_match_reference_regardless_of_broadcast_size(spark, order, head_units):
    training_texts = [generate_text(seed, 80) for seed in range(6)] + [
        None,
        "Abracadabra",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        training_texts[0],
        generate_text(9, 80),
        "ABRACADABRA cadabra!",
    ]
    model = PpmModel.train(make_documents_df(spark, training_texts), order)
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts), "n_units", "unit"
    )
    actual = score_texts(docs_df, model, head_units).orderBy("doc_id").collect()
    expected = list(map(ReferencePpm(training_texts, order).score, texts))
    assert [row.log10_prob for row in actual] == approx(expected)
    assert [row.n_units for row in actual] == [
        len((text or "").encode()) + 1 for text in texts
    ]
    assert {row.unit for row in actual} == {"mine"}


def test_report_holds_out_one_seventh_and_preserves_duplicate_rows(spark, tmp_path):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(seed % 20, 30 + seed) for seed in range(30)),
            ]
        )
    ]
    rows += [rows[9], (None, "No id")]

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    training_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    counts = Counter(token for text in training_texts for token in tokenize(text))
    ppm = ReferencePpm(training_texts, 5)
    expected = []
    for doc_id, text in [rows[-1], *sorted(rows[:-1], key=lambda row: row[0])]:
        token_freqs = [counts[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_freqs
        )
        token_stats = len(token_freqs), sum(map(bool, token_freqs)), counts.total()
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                *token_stats,
                approx(unigram_score),
                approx(ppm.score(text)),
            )
        )
    data_dir = write_table(tmp_path, "documents", "doc_id text", rows)
    assert len(training_texts) < len(rows)
    assert (
        collect_sorted_rows(
            queries.language_model_scores(spark, data_dir).drop("bits_per_byte")
        )
        == expected
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    model = PpmModel.train(make_documents_df(spark, []))
    assert collect_sorted_rows(
        score_texts(make_documents_df(spark, ["ab"]), model)
    ) == [(0, 3, 0, approx(-7.22472))]
    assert score_texts(make_documents_df(spark, []), model).isEmpty()


def test_collect_most_frequent_respects_broadcast_limit(spark):
    units_df = table(
        spark, "unit bigint, count bigint", enumerate([900, 50, 50, 1, 1, 1])
    )
    assert [len(collect_most_frequent(units_df, limit)) for limit in (0, 2, 5, 6)] == [
        0,
        1,
        3,
        6,
    ]
