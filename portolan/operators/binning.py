"""Assign values to bins defined by sorted cut points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantile_cuts(value_col: str, num_cuts: int, accuracy: int) -> Column:
    """Aggregate to the medians of ``num_cuts`` equal-frequency bins, within 1/accuracy in rank."""
    quantiles = ",".join(str((i + 0.5) / num_cuts) for i in range(num_cuts))
    return F.expr(
        f"percentile_approx({value_col}, split('{quantiles}', ',')::array<double>, {accuracy})"
    )


def with_count_below(
    df: DataFrame,
    output_col: str,
    cuts_col: str,
    value_col: str,
    max_size: int,
    *,
    or_equal: bool = False,
) -> DataFrame:
    """Add the number of elements in the sorted array ``cuts_col`` that are below ``value_col``.

    Uses an unrolled binary search with one projection per step, which supports code generation,
    unlike a higher-order function.
    """
    position, steps = "0", []
    for bit in reversed(range(max(max_size, 1).bit_length())):
        is_below = f"get({cuts_col}, {position} + {2**bit - 1}) {'<=' if or_equal else '<'} {value_col}"
        steps.append(f"{position} + if({is_below}, {2**bit}, 0) AS _step{bit}")
        position = f"_step{bit}"
    return df.selectExpr("*", *steps).selectExpr(
        *df.columns, f"{position} AS {output_col}"
    )


def with_bin(
    df: DataFrame, output_col: str, cuts_col: str, value_col: str, max_size: int
) -> DataFrame:
    """Add a bin index monotonic in ``value_col``: even between cut points, odd exactly on one."""
    counted_df = with_count_below(df, output_col, cuts_col, value_col, max_size)
    return counted_df.withColumn(
        output_col,
        F.expr(
            f"2 * {output_col} + if(get({cuts_col}, {output_col}) = {value_col}, 1, 0)"
        ),
    )
