"""Test the bidirectional index, phrase counts and collocations against brute-force n-gram counts."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portolan.llm import queries
from portolan.llm.bidirectional import BREAK_SYMBOL, LEFT, RIGHT, BidirectionalIndex
from portolan.llm.collocations import mine_collocations, score_phrases
from portolan.llm.phrases import PhraseIndex, _generate_candidates
from tests.helpers import assert_tables_equal, collect_sorted_rows, table
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    run_sql_definition_on_documents,
    add_conflicting_columns,
)

TEXTS_SCHEMA = "lang string, text string"
RESULT_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "total",
    "score",
)


def generate_text_with_phrases(seed: int, num_terms: int) -> str:
    """Generate random text from a small vocabulary, some fixed phrases and every separator type."""
    rng = random.Random(seed)
    terms = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "😀",
        "￮",
        "x-y",
        "\x00",
        "red wine",
        "in spite of it",
    ]
    separators = [" "] * 20 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
    ]
    return "".join(rng.choice(terms) + rng.choice(separators) for _ in range(num_terms))


ROWS = [
    *(
        (lang, generate_text_with_phrases(seed, 150))
        for seed, lang in enumerate(["en", "de", None, "und", ""] * 4)
    ),
    *(("en", text) for text in EDGE_CASE_TEXTS),
    *[
        ("fr", "la " * 500),
        ("silent", "..."),
        ("en", generate_text_with_phrases(99, 3000)),
    ],
    *[("de", "Zum Wohl")] * 12,
]


def count_ngrams(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for n in range(1, max_words + 1):
                ngrams = zip(*(words[offset:] for offset in range(n)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def brute_force_collocations(
    rows: list[tuple], max_words: int, min_count: int, top_k: int
) -> list[tuple]:
    counts = count_ngrams(rows, max_words)
    results = []
    for lang in sorted({lang for lang, _ in counts}):
        freq = {
            words: count
            for (ngram_lang, words), count in counts.items()
            if ngram_lang == lang
        }
        total = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            " ".join(words): words
            for words in freq
            if words[1:] and freq[words] >= min_count
        }
        scored = []
        for phrase, words in candidates.items():
            containing_phrases = (
                other
                for text, other in candidates.items()
                if f" {phrase} " in f" {text} "
            )
            if not any(
                other != words and 2 * freq[other] >= freq[words]
                for other in containing_phrases
            ):
                split_counts = [
                    (freq[words[:i]], freq[words[i:]]) for i in range(1, len(words))
                ]
                scores = [
                    1_000_000 * freq[words] ** 2 // (left * right)
                    for left, right in split_counts
                ]
                min_score_split = split_counts[scores.index(min(scores))]
                scored.append(
                    (phrase, freq[words], *min_score_split, total, min(scores))
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return results


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sampled_from([BREAK_SYMBOL, 1, 1, 2, 3, 70_000]), max_size=60),
    st.lists(st.sampled_from([LEFT, RIGHT]), min_size=1, max_size=6),
)
def test_index_extends_phrases_left_and_right_in_any_order(symbols, directions):
    index = BidirectionalIndex.build(
        np.array([*symbols, BREAK_SYMBOL]), len(directions)
    )
    index = BidirectionalIndex.from_bytes(index.bits.tobytes(), index.size)
    phrases = index.empty_phrase()
    for n, direction in enumerate(directions, 1):
        phrases = index.extend(phrases, direction)
        ngram_counts = Counter(zip(*(symbols[offset:] for offset in range(n))))
        actual = sorted(
            zip(map(tuple, phrases.symbols.T.tolist()), phrases.counts.tolist())
        )
        assert actual == sorted(
            item for item in ngram_counts.items() if BREAK_SYMBOL not in item[0]
        )


def test_candidates_require_prefix_and_suffix_to_pass_filter():
    index = BidirectionalIndex.build(
        np.array([1, 2, 3, 1, 2, 1, BREAK_SYMBOL, 2, 2, BREAK_SYMBOL]), 2
    )
    stub_filter = SimpleNamespace(passes=lambda codes: codes != 3)
    bigrams = _generate_candidates(index, np.arange(4, dtype=np.uint64), [stub_filter])
    assert sorted(zip(*bigrams.symbols, bigrams.counts)) == [
        (1, 2, 2),
        (2, 1, 1),
        (2, 2, 1),
    ]


@pytest.mark.parametrize(
    ("shard_bytes", "sieve_words"), [(1 << 20, 1 << 20), (90, 9), (700, 1)]
)
def test_counts_are_independent_of_shard_and_filter_size(
    spark, shard_bytes, sieve_words
):
    index = PhraseIndex.build(table(spark, TEXTS_SCHEMA, ROWS), 4, shard_bytes)
    counts = count_ngrams(ROWS, 4)
    expected = [
        (lang, " ".join(words), len(words), n) for (lang, words), n in counts.items()
    ]
    actual = collect_sorted_rows(index.frequent_phrases(3, sieve_words))
    assert actual == sorted(row for row in expected if row[-1] >= 3)
    totals = Counter(lang for lang, _ in count_ngrams(ROWS, 1).elements())
    assert dict(collect_sorted_rows(index.word_totals())) == totals


@pytest.mark.parametrize(
    ("max_words", "min_count", "top"), [(3, 10, 2000), (4, 4, 25), (2, 1, 7)]
)
def test_collocations_match_brute_force_on_edge_cases(spark, max_words, min_count, top):
    docs_df = add_conflicting_columns(
        table(spark, TEXTS_SCHEMA, ROWS), "phrase", "score", "words"
    )
    result_df = mine_collocations(
        docs_df, max_words=max_words, min_count=min_count, top=top
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_collocations(
        ROWS, max_words, min_count, top
    )


def test_text_spanning_multiple_shards_is_fully_counted(spark):
    result_df = mine_collocations(
        table(spark, TEXTS_SCHEMA, [("en", "a b " * 800_000)])
    )
    assert collect_sorted_rows(result_df, "phrase", "count", "total") == [
        ("a b a", 799_999, 1_600_000),
        ("b a b", 799_999, 1_600_000),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**14 - 1
    left_count = 10**14
    right_count = 10**14 - 1
    rows = [
        ("en", "x y", 2, phrase_count),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
    ]
    phrases_df = table(
        spark, "lang string, phrase string, n_words int, count bigint", rows
    )
    assert collect_sorted_rows(score_phrases(phrases_df), "score") == [(999_999,)]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "too rare")]])
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    assert mine_collocations(table(spark, TEXTS_SCHEMA, rows)).isEmpty()


def test_query_matches_sql_definition(spark, medium_dir):
    expected = run_sql_definition_on_documents("collocations", medium_dir)
    assert expected.num_rows > 1000
    assert_tables_equal(queries.collocations(spark, medium_dir), expected)
