"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan import definitions
from tests.helpers import table

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c ", "one", "É é 😀 \x00 x", "z" * 30_000]
CONFLICTING_COLUMN_NAMES = (
    "id",
    "variant",
    "row",
    "added",
    "size",
    "count",
    "start",
    "c0",
    "a.b",
)

_COLUMN_TYPES = {"text": pa.string(), "lang": pa.string(), "source": pa.string()}


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words mixed with English stop words.

    Texts from different seeds have no long word sequence in common.
    """
    rng = random.Random(seed)
    stop_words = "the of and to in is that it for with".split()

    def generate_word(position: int) -> str:
        random_word = "".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(4, 8)))
        ends_sentence = position % 12 == 11 or position == num_words - 1
        return (
            rng.choice(stop_words) if position % 3 == 1 else random_word
        ) + "." * ends_sentence

    return " ".join(map(generate_word, range(num_words)))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, DOCS_SCHEMA, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns set to 'mine' that collide with operator-internal names, plus ``extra_names``."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def write_table(
    data_dir: Path, name: str, columns: str, rows: Sequence[Sequence]
) -> str:
    """Write a Parquet table of string and integer columns to ``data_dir`` and return the directory."""
    schema = pa.schema(
        [(column, _COLUMN_TYPES.get(column, pa.int64())) for column in columns.split()]
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str | Path, name: str, columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as a list of tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=columns.split())
    return list(zip(*arrow_table.to_pydict().values()))


def run_sql_definition_on_documents(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL definition in DuckDB against the documents table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(definitions.build_statement(name)).arrow())
