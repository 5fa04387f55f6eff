"""Read and write UTF-8 TSV files with a header, using options that round-trip every value."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an empty field as null regardless of nullValue. With the default nullValue it would
# also read a quoted empty string as null, so the option is set to a Unicode noncharacter.
_NO_NULL_MARKER = "\uffff"


def tsv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that preserves whitespace, quotes as needed and leaves null fields empty."""
    return df.write.format("csv").options(**_TSV_OPTIONS)


def tsv_reader(spark: SparkSession, schema: str) -> DataFrameReader:
    """Return a reader for `tsv_writer` output that fails on rows not matching the schema."""
    options = {"multiLine": True, "nullValue": _NO_NULL_MARKER, "mode": "FAILFAST"}
    return spark.read.format("csv").schema(schema).options(**_TSV_OPTIONS, **options)
