"""Compact hash fingerprints for wide rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("print_a", "print_b")


def compute_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes of the given columns, treating nulls as equal.

    These 16 bytes can be shuffled or stored instead of kilobytes of descriptions. Among 10^12
    distinct rows, the probability of any collision is about 10^-15. Spark's hash functions skip
    nulls, so each column is preceded by a null indicator.
    """
    hash_args = ", ".join(f"isnull({name}), {name}" for name in columns)
    return [
        F.expr(f"xxhash64('{hash_col}', {hash_args})").alias(hash_col)
        for hash_col in FINGERPRINT_COLUMNS
    ]
