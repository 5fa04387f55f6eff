"""Shared helpers for corpus operators: document keys and joining results back to input rows.

A document table has an integer ``doc_id`` and a ``text``, both nullable. Rows that match on both
are duplicates of the same document. Documents are ordered by ID (nulls last), then by a hash of
their text. A result column replaces any input column with the same name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.session import changed_settings
from portolan.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ["id", "variant"]
NULL_ID_SENTINEL = 2**63 - 1

_STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def document_key(content_cols: Sequence[str] = ("text",)) -> list[Column]:
    """Return the two non-null `DOCUMENT_KEY` columns that identify and order documents."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return [doc_id.alias("id"), F.xxhash64(*content_cols).alias("variant")]


def store(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up its shuffle files."""
    with changed_settings(rows.sparkSession, _STORE_SETTINGS):
        return materialize(rows)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body reads it in a loop."""
    return F.transform(F.array(value), body)[0]


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, without downstream filters re-evaluating the struct."""
    added = F.explode(F.array(struct_col)).alias("added")
    return flatten_structs(docs.select(F.struct("*").alias("row"), added))


def rewrite_texts(
    docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace ``text`` with the output of a row-wise operator, keeping only the input columns."""
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    rewritten = rewrite(docs.select(passthrough, "text"))
    return rewritten.withColumn(
        "row", F.col("row").withField("text", F.col("text"))
    ).select("row.*")


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results``, which must have at most one row per `DOCUMENT_KEY`, onto ``docs``."""
    return flatten_structs(_join_on_document_key(docs, results, "left", ["text"]))


def select_documents(
    docs: DataFrame, selected: DataFrame, content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Inner-join ``docs`` with ``selected`` on `DOCUMENT_KEY`, keeping one row per document."""
    return flatten_structs(
        _join_on_document_key(docs, selected, "inner", content_cols).dropDuplicates(
            DOCUMENT_KEY
        )
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Return a text's UTF-8 bytes with the sorted, disjoint [``start``, ``stop``) spans removed."""

    def remove_from_bytes(data: Column) -> Column:
        keep_starts = F.array_prepend(spans["stop"], 0)
        keep_stops = F.array_append(spans["start"], F.length(data))
        segments = F.zip_with(
            keep_starts,
            keep_stops,
            lambda a, b: data.substr(a + 1, b - a).cast("string"),
        )
        return F.array_join(segments, "").cast("binary")

    return F.when(text.isNotNull(), let(text.cast("binary"), remove_from_bytes))


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``added`` structs into columns, preferring ``added`` on conflicts."""
    columns = {
        name.lower(): F.col(struct_name)[name].alias(name)
        for struct_name in ("row", "added")
        for name in df.schema[struct_name].dataType.names
    }
    return df.select(*columns.values())


def _join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str, content_cols: Sequence[str]
) -> DataFrame:
    keyed_docs = docs.select(*document_key(content_cols), F.struct("*").alias("row"))
    added = F.struct(*results.drop(*DOCUMENT_KEY).columns).alias("added")
    return keyed_docs.join(results.select(*DOCUMENT_KEY, added), DOCUMENT_KEY, how)
