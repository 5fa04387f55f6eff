"""Extract query parameters from logged request URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = "%2C"


def extract_query_parameter(url: str, name: str) -> Column:
    """Return a query parameter's value without URL decoding, or null if it is absent or empty."""
    return F.expr(f"nullif(regexp_extract({url}, '(?:^|[?&]){name}=([^&]*)'), '')")


def extract_requested_codes(url: str) -> Column:
    """Return the requested product codes as an array of strings."""
    return F.split(extract_query_parameter(url, "cc"), LIST_SEPARATOR)
