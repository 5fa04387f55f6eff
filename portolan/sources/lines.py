"""Read, write and parse raw trade files: 35 tab-separated fields per line, headers optional."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.sizing import get_parallelism
from portolan.sources.folders import Folder
from portolan.sources.records import FIELDS, FLOW_FIELDS, Field

MALFORMED_STATUSES = ("bad_width", "bad_number")


def write_landing_folder(lines: DataFrame, folder: Folder) -> None:
    """Restore archived lines (``file_name``, ``line_id``, ``line_text``) to a landing folder.

    Each file becomes a ``file_name=<name>`` partition of numbered part files, so that large files
    are written in parallel.
    """
    sort_cols = ["file_name", "line_id"]
    sorted_df = lines.repartitionByRange(
        get_parallelism(lines), *sort_cols
    ).sortWithinPartitions(sort_cols)
    sorted_df.drop("line_id").write.partitionBy("file_name").text(
        folder.path, lineSep="\n"
    )


def read_landing_folder(folder: Folder) -> DataFrame:
    """Read the lines of all non-hidden files, along with the file name and modification time.

    The folder contains either plain files or the partitions written by `write_landing_folder`.
    Filtering on ``file_name`` lets Spark prune the other files.
    """
    is_partitioned = any(name.startswith("file_name=") for name in folder.names())
    schema = "value string, file_name string" if is_partitioned else "value string"
    lines = folder.spark.read.schema(schema).text(folder.path, lineSep="\n")
    if is_partitioned:
        name_sql = "file_name"
        part_sql = "int(split_part(_metadata.file_name, '-', 2))"
    else:
        name_sql = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
        part_sql = "0"
    return lines.selectExpr(
        f"{name_sql} AS file_name",
        "cast(_metadata.file_modification_time AS timestamp_ntz) AS fetched_at",
        f"{part_sql} AS part_no",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )


def with_line_position(lines: DataFrame) -> DataFrame:
    """Add a ``position`` sort key that orders `read_landing_folder` lines within each file."""
    line_no = F.monotonically_increasing_id().alias("line_no")
    position = F.struct("part_no", "block_start", line_no).alias("position")
    return lines.select("file_name", "fetched_at", position, "line_text")


def parse_lines(lines: DataFrame, fields: Sequence[Field] = FLOW_FIELDS) -> DataFrame:
    """Parse ``line_text`` into a ``status`` and, where the status is 'ok', the typed ``fields``.

    The other statuses are 'blank', 'header', 'bad_width' and 'bad_number'. Lines are parsed
    independently, so an unbalanced quote cannot corrupt subsequent lines. Only numeric fields
    required by the load can cause 'bad_number'; other unparseable numbers become null.
    """
    line_sql = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    split_df = lines.selectExpr("*", rf"split({line_sql}, '\t') AS cells")
    typed_df = split_df.selectExpr(
        "*", *(f"{_typed_field_sql(field)} AS {field.name}" for field in fields)
    )
    bad_number_sql = " OR ".join(
        f"({field.name} IS NULL AND {_raw_field_sql(field)} != '')"
        for field in fields
        if field in FLOW_FIELDS and field.data_type != "string"
    )
    status_sql = f"""
        CASE WHEN array_max(cells) = '' THEN 'blank'
             WHEN cells[0] = '{FIELDS[0].source_name}' THEN 'header'
             WHEN size(cells) != {len(FIELDS)} THEN 'bad_width'
             WHEN {bad_number_sql} THEN 'bad_number'
             ELSE 'ok' END AS status
    """
    field_exprs = (
        f"CASE WHEN status = 'ok' THEN {f.name} END AS {f.name}" for f in fields
    )
    return typed_df.selectExpr("*", status_sql).selectExpr(
        *lines.columns, "status", *field_exprs
    )


def _raw_field_sql(field: Field) -> str:
    return f"get(cells, {FIELDS.index(field)})"


def _typed_field_sql(field: Field) -> str:
    cell = _raw_field_sql(field)
    if field.data_type == "double":
        return f"try_cast(nullif({cell}, '') AS double)"
    if field.data_type != "string":
        # Files exported from a spreadsheet or DataFrame may format integers as 2014.0.
        integer_sql = f"try_cast(substring_index({cell}, '.', 1) AS {field.data_type})"
        return rf"CASE WHEN {cell} RLIKE r'^-?[0-9]+(\.0)?\z' THEN {integer_sql} END"
    unquoted = f"""replace(substring({cell}, 2, length({cell}) - 2), '""', '"')"""
    return f"""CASE WHEN {cell} LIKE '"%"' THEN {unquoted} WHEN {cell} != '' THEN {cell} END"""
