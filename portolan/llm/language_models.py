"""Language models for `score_texts`: prediction by partial matching and a unigram baseline."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.arrays import sizes_to_offsets, sliding_uint64, concat_ranges
from portolan.llm.corpus import store
from portolan.llm.texts import Words
from portolan.llm.unit_scores import UnitExtractor, count_units
from portolan.operators.skew import salted_join

MAX_ORDER = 6
ALPHABET_SIZE = 256

# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
_BOUNDARY = b"\xff"
_END_TOKEN = 0
# A trie string is encoded as an integer: a leading 1, then its bytes. This keeps the last {1} bytes.
_SUFFIX_SQL_TEMPLATE = "{0} & (shiftleft(1L, 8 * ({1})) - 1) | shiftleft(1L, 8 * ({1}))"


@dataclass(frozen=True)
class PpmModel:
    """A pretrained PPM model of lower-cased bytes (Cleary and Witten, 1984; escape method D).

    The context trie is stored in two tables of arbitrary size. ``edges`` holds a context and its
    next byte as ``unit``, with the context length ``order``, a ``count`` and a ``log10_prob``.
    ``nodes`` holds each ``context`` with its ``log10_escape``.

    A byte not seen in its context escapes to the next shorter context, down to a uniform
    distribution. Each escape excludes the bytes seen in the longer context. Since the shorter
    context has seen all of those too, the exclusion factor depends only on the node and is folded
    into its ``log10_escape``. The probabilities of all texts sum to 1.
    """

    order: int
    edges: DataFrame
    nodes: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = 5) -> "PpmModel":
        """Train on the byte n-grams of ``text``. Empty input gives a uniform distribution."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")
        top_order_counts = store(
            count_units(docs, partial(_extract_byte_ngrams, order))
        )
        # Update exclusion: a context counts a byte once per longer context in which it was seen.
        suffixes = top_order_counts.selectExpr(
            "unit", f"explode(sequence(0, {order})) AS order"
        )
        lower_order_counts = (
            suffixes.selectExpr(
                "order", _SUFFIX_SQL_TEMPLATE.format("unit", "order + 1") + " AS unit"
            )
            .filter("order > 0")
            .distinct()
            .selectExpr(
                "order - 1 AS order",
                _SUFFIX_SQL_TEMPLATE.format("unit", "order") + " AS unit",
            )
            .groupBy("order", "unit")
            .count()
        )
        counts = lower_order_counts.unionByName(
            top_order_counts.withColumn("order", F.lit(order))
        )
        prob_expr = (
            "(count - 0.5D) / sum(count) OVER (PARTITION BY shiftright(unit, 8))"
        )
        edges = store(counts.selectExpr("*", f"log10({prob_expr}) AS log10_prob"))

        backoff_probs = edges.filter(f"order < {order}").selectExpr(
            "unit AS suffix", "log10_prob AS below"
        )
        nodes = (
            edges.withColumn(
                "suffix", F.expr(_SUFFIX_SQL_TEMPLATE.format("unit", "order"))
            )
            .join(backoff_probs, "suffix", "left")
            .groupBy(F.expr("shiftright(unit, 8) AS context"))
            .agg(
                F.expr("count(*) / (2 * sum(count)) AS escape"),
                F.expr(
                    f"sum(coalesce(pow(10, below), 1D / {ALPHABET_SIZE})) AS excluded"
                ),
            )
            .selectExpr(
                "context", "log10(try_divide(escape, 1 - excluded)) AS log10_escape"
            )
        )
        return cls(order, edges, store(nodes))

    @property
    def units_of(self) -> UnitExtractor:
        """The extractor of a text's bytes and end marker, each with ``order`` bytes of context."""
        return partial(_extract_byte_ngrams, self.order)

    @property
    def seen(self) -> DataFrame:
        """The highest-order n-grams seen in training, which need no escape."""
        return self.edges.filter(f"order = {self.order}").drop("order")

    def price_unseen(self, units: DataFrame) -> DataFrame:
        """Score unseen n-grams by backing off to the longest match and adding the escape terms."""
        suffixes = units.selectExpr(
            "unit AS asked", f"explode(sequence(0, {self.order})) AS order"
        )
        suffixes = suffixes.withColumn(
            "unit", F.expr(_SUFFIX_SQL_TEMPLATE.format("asked", "order + 1"))
        )
        suffix_counts = suffixes.groupBy("unit").agg(F.expr("count(*) AS uses"))
        suffix_probs = (
            suffix_counts.join(self.edges.select("unit", "log10_prob"), "unit", "left")
            .withColumn("context", F.expr("shiftright(unit, 8)"))
            .join(self.nodes, "context", "left")
        )
        match_expr = "max_by(log10_prob, order) FILTER (WHERE log10_prob IS NOT NULL)"
        escape_expr = "sum(log10_escape) FILTER (WHERE log10_prob IS NULL)"
        log_prob_expr = f"coalesce({match_expr}, -log10({ALPHABET_SIZE})) + coalesce({escape_expr}, 0) AS log10_prob"
        joined = salted_join(suffixes, store(suffix_probs), "unit", "uses", ["asked"])
        return units.join(
            joined.groupBy(F.col("asked").alias("unit")).agg(F.expr(log_prob_expr)),
            "unit",
        )


@dataclass(frozen=True)
class WordModel:
    """A unigram model of lower-cased words and an end-of-text token, with add-one smoothing.

    Words are identified by a 64-bit hash.
    """

    counts: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def train(cls, docs: DataFrame) -> "WordModel":
        """Train on the word counts of ``text``."""
        counts = store(count_units(docs, _tokenize_words))
        return cls(
            counts, *counts.selectExpr("coalesce(sum(count), 0)", "count(*)").first()
        )

    @property
    def units_of(self) -> UnitExtractor:
        """The extractor of a text's words and end-of-text token."""
        return _tokenize_words

    @property
    def seen(self) -> DataFrame:
        """The training vocabulary, with each word's ``log10_prob``."""
        return self.counts.withColumn(
            "log10_prob", F.log10(F.col("count") + 1) + self._floor
        )

    def price_unseen(self, units: DataFrame) -> DataFrame:
        """Score out-of-vocabulary words as one unknown token with a pseudocount of 1."""
        return units.withColumn("log10_prob", F.lit(self._floor))

    @property
    def _floor(self) -> float:
        return -math.log10(self.tokens + self.distinct + 1)


def _extract_byte_ngrams(
    order: int, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.array([len(text) + 1 for text in texts])
    data = b"".join(_BOUNDARY * order + text.lower() + _BOUNDARY for text in texts)
    ngrams = sliding_uint64(data, ">") >> 8 * (7 - order) | 1 << 8 * (order + 1)
    starts = concat_ranges(sizes_to_offsets(counts + order)[:-1], counts)
    return ngrams.view(np.int64)[starts], counts


def _tokenize_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts)
    return (
        np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN),
        words.counts + 1,
    )
