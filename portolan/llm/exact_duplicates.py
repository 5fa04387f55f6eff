"""Exact text deduplication by progressive refinement.

Texts are grouped by length, groups of two or more are split further by a prefix hash, and only the
remaining duplicate candidates are hashed in full with SHA-256. Each step passes its duplicate keys
to the next as a Bloom filter of bounded size, so no text is shuffled for comparison. A Bloom filter
false positive costs one unnecessary hash and does not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.corpus import store, flatten_structs
from portolan.operators.bloom import KeyBloomFilter
from portolan.operators.keys import find_duplicate_keys
from portolan.operators.skew import salted_join

PREFIX_CHARS = 256


def text_prefilter_keys(prefix_chars: int = PREFIX_CHARS) -> list[Column]:
    """Return the default prefilter keys: the byte length of ``text`` and a hash of its prefix."""
    return [
        F.octet_length(_text_or_empty()),
        F.xxhash64(F.substring(_text_or_empty(), 1, prefix_chars)),
    ]


def find_exact_duplicates(
    docs: DataFrame, prefilter_keys: Sequence[Column] | None = None
) -> DataFrame:
    """Group identical texts and replace ``text`` with ``group_size``, ``keep_id`` and ``kept``.

    The row with the largest ``doc_id`` in each group is kept. Null ids sort lowest, and all rows
    tied on the id are marked as kept. ``hashed`` indicates whether the text was hashed in full.
    Null text is treated as empty, and texts are never truncated. Every input row is returned,
    including repeated rows; empty input gives empty output. Result columns overwrite input columns
    of the same name.

    ``prefilter_keys`` are cheap expressions on which identical texts agree, coarsest first. Parquet
    cannot read part of a value, so the default `text_prefilter_keys` are computed in a single scan.
    Pass precomputed columns, if available, to avoid reading any text during prefiltering.
    """
    row_without_text = F.struct("*").withField("text", F.lit(""))
    rows = store(_with_digest(docs, row_without_text, prefilter_keys))
    hashed = rows.filter("digest IS NOT NULL")
    group_aggs = F.expr("max(doc_id) AS keep_id"), F.expr("count(*) AS group_size")
    groups = store(hashed.groupBy("digest").agg(*group_aggs))
    singletons = rows.filter("digest IS NULL").selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size"
    )
    indexed = hashed.selectExpr("*", "_metadata.row_index AS place")
    grouped = salted_join(
        indexed, groups, "digest", "group_size", ["doc_id", "place"]
    ).drop("place")
    result_expr = "struct(keep_id, group_size, doc_id <=> keep_id AS kept, isnotnull(digest) AS hashed)"
    return flatten_structs(
        grouped.unionByName(singletons).selectExpr("row", f"{result_expr} AS added")
    ).drop("text")


def drop_exact_duplicates(
    docs: DataFrame, prefilter_keys: Sequence[Column] | None = None
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns and one row per tie.

    Only fully hashed texts are shuffled, and partial aggregation limits each task to one row per
    digest.
    """
    rows = _with_digest(docs, F.struct("*"), prefilter_keys)
    max_id_row = F.expr("max_by(row, struct(doc_id)) AS row")
    deduplicated = rows.filter("digest IS NOT NULL").groupBy("digest").agg(max_id_row)
    return (
        rows.filter("digest IS NULL")
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _with_digest(
    docs: DataFrame, row: Column, prefilter_keys: Sequence[Column] | None
) -> DataFrame:
    """Return ``row``, ``doc_id`` and the text's ``digest``, null if prefiltering rules out a match."""
    keys_by_name = {
        f"probe{step}": key
        for step, key in enumerate(prefilter_keys or text_prefilter_keys())
    }
    key_names = list(keys_by_name)
    key_columns = [key.alias(name) for name, key in keys_by_name.items()]
    candidates = store(docs.select(*key_columns))
    for step in range(1, len(key_names) + 1):
        duplicate_keys = store(
            find_duplicate_keys(candidates, key_names[:step]).drop("rows")
        )
        bloom_filter = KeyBloomFilter.of(duplicate_keys, duplicate_keys.count())
        candidates = bloom_filter.sift(candidates, key_names[:step])
    texts = docs.select(
        row.alias("row"), "doc_id", _text_or_empty().alias("content"), *key_columns
    )
    digest_expr = "CASE WHEN survives THEN unhex(sha2(content, 256)) END AS digest"
    return bloom_filter.mark(texts, key_names, "survives").selectExpr(
        "row", "doc_id", digest_expr
    )
