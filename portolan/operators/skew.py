"""Salted joins of rows to their group's aggregates, for skewed data where one key may dominate."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.operators.sizing import get_parallelism

SALT_BUCKETS_PER_TASK = 4


def salted_join(
    df: DataFrame,
    groups_df: DataFrame,
    key: str,
    size_col: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's row, splitting hot keys into salt buckets by ``salt_cols``.

    ``groups_df`` has one row per ``key`` with the group size in ``size_col``. It is read up to
    three times, so it should be persisted. Only keys that exceed one bucket are collected to the
    driver, and there are fewer of those than buckets, regardless of data size.
    """
    total_size, max_size = groups_df.agg(F.sum(size_col), F.max(size_col)).first()
    bucket_size = max(
        (total_size or 0) / (SALT_BUCKETS_PER_TASK * get_parallelism(df)), 1.0
    )
    hot_keys = []
    if (max_size or 0) > bucket_size:
        hot_keys = (
            groups_df.filter(F.col(size_col) > bucket_size)
            .select(F.xxhash64(key), size_col)
            .collect()
        )
    num_buckets = _salt_bucket_count(
        key, [(key_hash, count / bucket_size) for key_hash, count in hot_keys]
    )
    salted_df = df.withColumn("_piece", F.pmod(F.xxhash64(*salt_cols), num_buckets))
    replicated_df = groups_df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_piece"], how).drop("_piece")


def _salt_bucket_count(
    key: str, required_buckets: Sequence[tuple[int, float]]
) -> Column:
    """Return each key's salt bucket count, given the hashes of the keys that need more than one.

    Counts are rounded up to powers of two, so each row needs only a few set lookups and no join.
    """
    hashes_by_count = defaultdict(list)
    for key_hash, min_buckets in required_buckets:
        hashes_by_count[2 ** math.ceil(math.log2(min_buckets))].append(f"{key_hash}L")
    num_buckets = F.lit(1).cast("bigint")
    for count in sorted(hashes_by_count):
        matches_hash = F.expr(
            f"xxhash64(`{key}`) IN ({', '.join(hashes_by_count[count])})"
        )
        num_buckets = F.when(matches_hash, count).otherwise(num_buckets)
    return num_buckets
