"""Parse, normalize and format string columns."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_DECIMAL_PATTERN = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"


def is_digits(text: str, min_length: int = 1, max_length: int = 18) -> Column:
    """Check whether the string consists only of ``min_length`` to ``max_length`` digits."""
    return F.expr(rf"{text} RLIKE r'^[0-9]{{{min_length},{max_length}}}\z'")


def try_cast_digits(text: str, data_type: str) -> Column:
    """Cast a digit string to ``data_type``; null if it is not all digits or could overflow."""
    max_length = {"int": 9, "bigint": 18}[data_type]
    return F.when(
        is_digits(text, 1, max_length), F.expr(f"try_cast({text} AS {data_type})")
    )


def parse_finite_double(text: str) -> Column:
    """Parse the string as a double; null unless it is a finite decimal number."""
    parsed = f"try_cast({text} AS double)"
    is_finite = f"{text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({parsed}) < double('inf')"
    return F.expr(f"CASE WHEN {is_finite} THEN {parsed} END")


def strip_code_prefix(title: str) -> Column:
    """Extract the name from a ``<code> - <name>`` title; titles with no separator are unchanged."""
    separator_pos = f"instr({title}, ' - ')"
    return F.expr(
        f"if({separator_pos} > 0, substring({title}, {separator_pos} + 3), {title})"
    )


@F.pandas_udf(StringType())
def ascii_fold(names: pd.Series) -> pd.Series:
    """Apply NFKD normalization and drop non-ASCII characters; Spark has no built-in for this."""
    return names.str.normalize("NFKD").str.replace(r"[^\x00-\x7f]", "", regex=True)


def to_search_key(name: Column) -> Column:
    """Normalize a name for search by lowercasing it and removing whitespace."""
    return F.regexp_replace(F.lower(name), r"(?U)\s+", "")


def format_name_list(names: str) -> Column:
    """Format an array of names as ``A, B and C``; null for an empty array."""
    leading = f"array_join(slice({names}, 1, size({names}) - 1), ', ')"
    last = f"try_element_at({names}, -1)"
    return F.expr(f"if(size({names}) > 1, concat({leading}, ' and ', {last}), {last})")
