"""Utilities for processing texts with NumPy in size-bounded chunks and tokenizing them into words."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from portolan.llm.arrays import sizes_to_offsets, hash_slices, find_run_boundaries
from portolan.llm.corpus import WORD_PATTERN

CHUNK_BYTES = 1 << 20
SPANS_TYPE = "array<struct<start: int, stop: int>>"

# Takes a chunk's texts (UTF-8 bytes, null as empty) and its record batch; returns columns by name.
ChunkFunction = Callable[[list[bytes], pa.RecordBatch], Mapping[str, object]]


def build_word_translation(pattern: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps non-word bytes to spaces."""
    lowered = bytes(range(256)).lower()
    return bytes(code if re.match(pattern, chr(code)) else ord(" ") for code in lowered)


WHITESPACE_WORD_TABLE = build_word_translation(WORD_PATTERN)
ALPHANUMERIC_WORD_TABLE = build_word_translation(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class Words:
    """The lowercased words of a list of texts, stored as slices of one space-joined buffer."""

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def split(cls, texts: list[bytes], table: bytes = WHITESPACE_WORD_TABLE) -> "Words":
        """Tokenize the texts. The translation ``table`` defines which bytes are word characters."""
        data = b" ".join([b"", *texts, b""]).translate(table)
        is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        return cls(
            data,
            sizes_to_offsets([len(text) + 1 for text in texts]) + 1,
            edges[::2],
            edges[1::2],
        )

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.stops - self.starts)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        edges = np.append(0, np.column_stack([self.starts, self.stops]))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(edges) - 1, buffers
        )
        encoded = gaps_and_words[1::2].dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of the batch whose total size exceeds ``limit`` by at most one row."""
    for start, stop in pairwise(
        find_run_boundaries(sizes_to_offsets(sizes)[:-1] // limit)
    ):
        yield batch.slice(start, stop - start)


def to_utf8_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Yield texts and their rows in chunks of about ``chunk_bytes``, without splitting a text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for chunk in split_batch_by_size(batch, sizes, chunk_bytes):
            yield to_utf8_bytes(chunk["text"]), chunk


def map_texts(
    df: DataFrame,
    func: ChunkFunction,
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of texts and return its output rows with the given schema."""
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    column_names = df.columns
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        renamed_batches = (batch.rename_columns(column_names) for batch in batches)
        for texts, chunk in iter_text_chunks(renamed_batches, chunk_bytes):
            yield pa.RecordBatch.from_pydict(func(texts, chunk), arrow_schema)

    # Use placeholder names because Spark parses a dot in a column name as struct field access.
    return df.toDF(*(f"c{i}" for i in range(len(column_names)))).mapInArrow(
        map_batches, output_schema
    )


def annotate_texts(
    df: DataFrame,
    func: ChunkFunction,
    added_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns returned by ``func``, which must produce one value per text."""
    added_fields = StructType.fromDDL(added_schema)
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in added_fields.names
    ]

    def add_columns(texts: list[bytes], chunk: pa.RecordBatch) -> dict:
        return {field.name: chunk[field.name] for field in passthrough_fields} | dict(
            func(texts, chunk)
        )

    return map_texts(
        df, add_columns, StructType([*passthrough_fields, *added_fields]), chunk_bytes
    )
