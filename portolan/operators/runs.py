"""Integer sets stored as bitmaps, and detection of consecutive runs (gaps and islands).

A set is a table with one ``word`` of ``bits`` per range of 60 integers. Building a set is an
aggregation that is reduced map-side, and comparing two sets is a join on ``word``. Neither needs a
sort, and both distribute even a single huge set across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Leave a few bits unused so that adding 1 to a word cannot overflow.
WORD_BITS = 60


def build_bitmaps(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build a bitmap of the integers in ``value_col`` per group. Nulls produce a null word."""
    bit_offset = f"pmod({value_col}, {WORD_BITS})"
    word_index = F.expr(f"({value_col} - {bit_offset}) div {WORD_BITS} AS word")
    return df.groupBy(*group_cols, word_index).agg(
        F.expr(f"bit_or(shiftleft(1L, int({bit_offset}))) AS bits")
    )


def find_consecutive_runs(
    bitmaps_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the ``first`` and ``last`` value of each group's maximal runs, given `build_bitmaps`.

    Runs inside a word are extracted without a shuffle. Only those that touch a word boundary, at
    most two per word, are sorted and merged. ``bitmaps_df`` is read twice.
    """
    interior_runs_df = _find_runs_within_words(bitmaps_df, group_cols).filter(
        f"first_bit > 0 AND first_bit + length < {WORD_BITS}"
    )
    boundary_words_df = bitmaps_df.filter(f"bits & {1 + 2 ** (WORD_BITS - 1)} != 0")
    segments_df = _find_runs_within_words(boundary_words_df, group_cols).filter(
        f"first_bit IN (0, {WORD_BITS} - length)"
    )
    # Segments of the same run have the same number of uncovered values before them.
    run_id_expr = (
        f"last - sum(length) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY first)"
    )
    merged_runs_df = (
        segments_df.selectExpr("*", f"{run_id_expr} AS run")
        .groupBy(*group_cols, "run")
        .agg(F.expr("min(first) AS first"), F.expr("max(last) AS last"))
    )
    return interior_runs_df.select(*group_cols, "first", "last").union(
        merged_runs_df.drop("run")
    )


def _find_runs_within_words(
    bitmaps_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return (
        bitmaps_df.filter("bits != 0")
        .selectExpr("*", f"explode(sequence(0, {WORD_BITS - 1})) AS first_bit")
        .filter("getbit(bits & ~(bits << 1), first_bit) = 1")
        .selectExpr(
            *group_cols,
            "first_bit",
            "bit_count((bits >> first_bit) & ~((bits >> first_bit) + 1)) AS length",
            f"word * {WORD_BITS} + first_bit AS first",
            "first + length - 1 AS last",
        )
    )
