"""Parse JSON responses from the trade API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.sources.records import FIELDS, Field


def parse_payload_records(payload_col: str, fields: Sequence[Field] = FIELDS) -> Column:
    """Parse a payload's ``dataset`` into an array of typed structs.

    The array is empty unless the payload is a single well-formed JSON object whose dataset is an
    array of objects. A value of the wrong type becomes null without affecting other values.
    """
    source_schema = ", ".join(
        f"{field.source_name}: {field.data_type}" for field in fields
    )
    target_schema = ", ".join(f"{field.name}: {field.data_type}" for field in fields)
    # from_json stops after the first value and tolerates malformed input, so validate all the text.
    is_valid_json = f"json_array_length(concat('[', {payload_col}, ',0]')) = 2"
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    dataset = f"from_json({payload_col}, 'dataset array<struct<{source_schema}>>', {strict_options}).dataset"
    candidates = f"array(CASE WHEN {is_valid_json} THEN {dataset} END)"
    records = (
        f"flatten(filter({candidates}, found -> forall(found, one -> one IS NOT NULL)))"
    )
    return F.expr(f"cast({records} AS array<struct<{target_schema}>>)")


def count_payload_records(payload_col: str) -> Column:
    """Count the records that `parse_payload_records` returns, converting only one field."""
    return F.size(parse_payload_records(payload_col, FIELDS[:1])).cast("bigint")


def explode_records(
    responses: DataFrame, fields: Sequence[Field] = FIELDS
) -> DataFrame:
    """Explode ``payload`` to one row per record: the other columns, ``record_no`` and fields."""
    other_cols = responses.drop("payload").columns
    records = F.posexplode(parse_payload_records("payload", fields)).alias(
        "record_no", "record"
    )
    return responses.select(*other_cols, records).select(
        *other_cols, "record_no", "record.*"
    )
