"""Mine collocations: phrases whose parts occur together far more often than separately."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.corpus import store
from portolan.llm.phrases import PhraseIndex
from portolan.operators.sizing import broadcast_if_small, get_parallelism
from portolan.operators.skew import salted_join

_PHRASE_KEY = ["lang", "phrase"]
_FAN_IN = 32
# With counts of up to 15 digits, all products are exact within the 38-digit decimal precision.
_COHESION_EXPR = """
    1000000 * count::decimal(15) * count::decimal(15)
    div (left_count::decimal(15) * right_count::decimal(15))
"""


def mine_collocations(
    docs: DataFrame,
    *,
    max_words: int = 3,
    min_count: int = 10,
    absorbed_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` collocations per ``lang`` by `score_phrases`, with a 1-based ``rank``.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is
    dropped as a fragment if a longer one containing it accounts for at least ``absorbed_percent``
    of its occurrences. Ties are broken by higher count, then by UTF-8 phrase order. The result also
    includes the statistics from `count_extensions` and the language's ``total`` word count.

    A null language becomes 'und'. Null and empty texts have no words, and long texts are not
    truncated. Duplicate rows are each counted. Columns other than ``text`` and ``lang`` are
    ignored, and empty input gives empty output. See `PhraseIndex.build` for tokenization rules.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError(
            "a collocation has two words or more, and occurs at least once"
        )
    index = PhraseIndex.build(docs, max_words)
    phrases = index.frequent_phrases(min_count)
    # One-word extensions suffice: if any longer candidate subsumes a phrase, one of them does too.
    collocations = (
        score_phrases(phrases)
        .join(count_extensions(phrases.filter("n_words > 2")), _PHRASE_KEY, "left")
        .fillna(0)
        .filter(
            f"best_extension = 0 OR 100 * best_extension < {absorbed_percent} * count"
        )
    )
    return _top_k_per_language(collocations, top).join(
        broadcast_if_small(index.word_totals()), "lang"
    )


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Compute the cohesion ``score`` of each multi-word phrase in `PhraseIndex.frequent_phrases`.

    For a split into two parts that occur ``left_count`` and ``right_count`` times, the score is the
    squared phrase count divided by their product, in millionths and rounded down. The split with
    the lowest score is used, with ties going to the earliest.
    """
    counts = phrases.selectExpr("struct(lang, phrase) AS part", "count AS part_count")
    splits = phrases.filter("n_words > 1").selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    )
    for count_col, words_expr in {
        "left_count": "cut",
        "right_count": "cut - n_words",
    }.items():
        join_key = F.expr(
            f"struct(lang, substring_index(phrase, ' ', {words_expr}) AS phrase)"
        )
        joined = salted_join(
            splits.withColumn("part", join_key),
            counts,
            "part",
            "part_count",
            _PHRASE_KEY,
        )
        splits = joined.drop("part").withColumnRenamed("part_count", count_col)
    min_split = F.expr(
        f"min(struct({_COHESION_EXPR} AS score, cut, left_count, right_count)) AS weakest"
    )
    return (
        splits.groupBy(*_PHRASE_KEY, "count")
        .agg(min_split)
        .select(*_PHRASE_KEY, "count", "weakest.*")
    )


def count_extensions(phrases: DataFrame) -> DataFrame:
    """Count the extensions of each subphrase that an input phrase extends by one word.

    Returns the number of ``left_extensions`` and ``right_extensions`` found in ``phrases``, and
    the count of the most frequent extension as ``best_extension``.
    """
    subphrases_expr = """
        stack(2, true, substring_index(phrase, ' ', 1 - n_words),
                 false, substring_index(phrase, ' ', n_words - 1)) AS (on_left, phrase)
    """
    return (
        phrases.selectExpr("lang", "count", subphrases_expr)
        .groupBy(_PHRASE_KEY)
        .agg(
            F.expr("count_if(on_left) AS left_extensions"),
            F.expr("count_if(NOT on_left) AS right_extensions"),
            F.expr("max(count) AS best_extension"),
        )
    )


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Select the top phrases in stages over hash buckets, so no task sorts an entire language."""
    num_buckets = get_parallelism(scored)
    while True:
        partition_by = f"PARTITION BY lang, pmod(xxhash64(phrase), {num_buckets})"
        rank = F.expr(
            f"bigint(row_number() OVER ({partition_by} ORDER BY score DESC, count DESC, phrase))"
        )
        scored = scored.withColumn("rank", rank).filter(F.col("rank") <= top)
        if num_buckets == 1:
            return store(scored)
        num_buckets = math.ceil(num_buckets / _FAN_IN)
