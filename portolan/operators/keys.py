"""Key-based operators: deduplication, prefiltering, constraint checks and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators import bloom

# At this multiple of its capacity, a Bloom filter has a false positive rate of about one third.
_MAX_OVERLOAD = 4


def keep_latest_by_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` per key. Hot keys are reduced map-side."""
    value_cols = (name for name in df.columns if name not in key)
    latest_aggs = (
        F.expr(f"max_by({name}, {order_col}) AS {name}") for name in value_cols
    )
    return df.groupBy(*key).agg(*latest_aggs)


def likely_matches(df: DataFrame, keys_df: DataFrame, num_keys: int) -> DataFrame:
    """Prefilter rows against about ``num_keys`` keys; an exact join must drop the false positives.

    A Bloom filter of at most 64 MB drops rows during the scan, so that the join need not shuffle
    them all. If there are too many keys for the filter to be selective, all rows are returned.
    """
    if num_keys > _MAX_OVERLOAD * bloom.CAPACITY:
        return df
    return bloom.KeyBloomFilter.of(keys_df, num_keys).sift(df, keys_df.columns)


def count_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``key``, with their row counts in ``rows``."""
    return df.groupBy(*key).agg(F.expr("count(*) AS rows"))


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return primary key violations, with their row counts in ``rows``."""
    return count_by_key(df, key).filter("rows > 1")


def find_orphan_keys(
    df: DataFrame, key: Sequence[str], parent_df: DataFrame
) -> DataFrame:
    """Return foreign key violations, with their row counts in ``rows``.

    ``parent_df`` must have exactly the key columns, in the same order.
    """
    return count_by_key(df, key).join(parent_df.toDF(*key), list(key), "left_anti")


def sample_by_key(
    df: DataFrame,
    key: Sequence[str],
    size: int,
    seed: int,
    population: int | None = None,
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    Rows are selected by a hash of their unique key, so input order does not matter. If the total
    row count is given as ``population``, hashes too large to be selected are filtered out early.
    """
    key_hash = F.expr(f"shiftrightunsigned(xxhash64({seed}, {', '.join(key)}), 1)")
    if population:
        df = df.filter(key_hash <= (2 * size + 200) / population * 2.0**63)
    return df.orderBy(key_hash, *key).limit(size)
