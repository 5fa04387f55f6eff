"""Parse and format call log timestamps such as ``Wed Mar  1 08:05:09 2017`` (no time zone)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = (
    r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[ 0-3][0-9] [0-2][0-9]:[0-5][0-9]:[0-5][0-9] [0-9]{4}\z"
)


def parse_timestamp_hour(timestamp: str) -> Column:
    """Parse a log timestamp and truncate it to the hour; null if malformed or not a valid date."""
    month = f"instr('JanFebMarAprMayJunJulAugSepOctNovDec', substring({timestamp}, 5, 3)) div 3 + 1"
    day, hour, year = (
        f"try_cast(substring({timestamp}, {start}, {length}) AS int)"
        for start, length in ((9, 2), (12, 2), (21, 4))
    )
    hour_start = f"try_make_timestamp_ntz({year}, {month}, {day}, {hour}, 0, 0)"
    return F.expr(
        f"CASE WHEN {timestamp} RLIKE r'{_TIMESTAMP_PATTERN}' THEN {hour_start} END"
    )


def format_log_timestamp(timestamp: str) -> Column:
    """Format a ``timestamp_ntz`` in the log format, regardless of the session time zone."""
    date_expr = f"date({timestamp})"
    return F.expr(
        f"concat_ws(' ', dayname({date_expr}), monthname({date_expr}), lpad(day({date_expr}), 2), "
        f"substring(string({timestamp}), 12, 8), year({date_expr}))"
    )
