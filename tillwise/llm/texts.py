"""Chunking and Arrow UDF helpers for processing text in size-bounded batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillwise.functions.columns import ColumnOrName, as_column, unique_column_name
from tillwise.runtime.workers import ship_package

Item = TypeVar("Item")
BytesFunction = Callable[[list[bytes]], Sequence]

# Intermediate arrays are tens of times larger than the text, so these limits bound task memory.
BATCH_BYTES = 2**21
CHUNK_BYTES = 2**16

# All Unicode whitespace characters; the ideographic space has the highest code point.
_WHITESPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)
_SPACE_AFTER_WORD = r"[ \t-\r]" + "".join(f"(?<!{space}.)" for space in _WHITESPACE)
# Punctuation after an ASCII letter or digit, or after an ideograph from U+5000 to U+8FFF.
_PUNCTUATION_AFTER_LETTER = (
    r'[!",./:;?](?<=[0-9A-Za-z].)|(?:。|，|、)(?<=[\xe5-\xe8].{5})'
)

# Split points that preserve words, and split points that preserve pre-tokens (runs of letters,
# digits, punctuation or whitespace). The latter also work for texts without spaces.
WORD_BOUNDARY = re.compile(_SPACE_AFTER_WORD.encode(), re.DOTALL)
PRETOKEN_BOUNDARY = re.compile(
    f"{_SPACE_AFTER_WORD}|{_PUNCTUATION_AFTER_LETTER}".encode(), re.DOTALL
)


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Encode a column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def split_into_chunks(
    text: bytes,
    size: int = CHUNK_BYTES,
    boundary: re.Pattern[bytes] = PRETOKEN_BOUNDARY,
) -> Iterator[bytes]:
    """Yield non-empty chunks, each ending at the first ``boundary`` match after ``size`` bytes."""
    start = 0
    while match := boundary.search(text, start + size):
        yield text[start : match.start()]
        start = match.start()
    if text:
        yield text[start:]


def batch_by_size(
    items: Iterable[Item],
    size_of: Callable[[Item], int] = len,
    limit: int = BATCH_BYTES,
) -> Iterator[list[Item]]:
    """Batch items in order, yielding each batch as soon as its total size reaches ``limit``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def iter_chunk_batches(
    texts: Iterable[tuple[int, bytes]],
) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Split (index, text) pairs into chunks and yield batches of (text indices, decoded chunks)."""
    indexed_chunks = (
        (index, chunk) for index, text in texts for chunk in split_into_chunks(text)
    )
    for batch in batch_by_size(indexed_chunks, lambda item: len(item[1])):
        indices, chunks = zip(*batch)
        yield np.array(indices), [chunk.decode(errors="replace") for chunk in chunks]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def bytes_udf(
    spark: SparkSession, func: BytesFunction, return_type: str
) -> Callable[[ColumnOrName], Column]:
    """Create an Arrow UDF that applies ``func`` to batches from a non-null binary column."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for batch in batch_by_size(value.as_py() for value in array):
                yield pa.array(func(batch), arrow_type)

    # Mark as nondeterministic, or Spark inlines the UDF into downstream filters and runs it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def with_computed_columns(
    df: DataFrame, source: Column, func: BytesFunction, schema: str
) -> DataFrame:
    """Add the columns in ``schema``. ``func`` must return one tuple per ``source`` value."""
    struct_col = unique_column_name(df, "computed")
    with_struct = df.withColumn(
        struct_col, bytes_udf(df.sparkSession, func, schema)(source)
    )
    fields = {
        field: col(struct_col)[field] for field in StructType.fromDDL(schema).names
    }
    return with_struct.withColumns(fields).drop(struct_col)
