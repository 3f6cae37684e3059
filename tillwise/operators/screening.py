"""Bloom-style prefilters that exclude non-matching rows before a shuffle.

A prefilter is a predicate on a bitmap of key hashes. It allows false positives but no false
negatives, so the exact join or deduplication still follows, on far fewer rows. The bitmap size is
capped: more keys raise the false positive rate but never change a result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, count, expr, get, lit, shiftright

from tillwise.functions.columns import as_column, quoted
from tillwise.operators.combine import union_all
from tillwise.operators.joins import is_broadcastable

# Bitmaps are sized at BITS_PER_KEY bits per key, capped at MOST_WORDS 64-bit words (8 MB).
MOST_WORDS = 2**20
BITS_PER_KEY = 64


def may_match(keys: DataFrame) -> Column:
    """Build a null-safe prefilter for rows that match a row of ``keys`` on all its columns."""
    key_hash = F.hash(*(as_column(name).try_cast(dtype) for name, dtype in keys.dtypes))
    return _bitmap_contains(
        key_hash, keys.select(F.hash(*map(quoted, keys.columns)).alias("hash"))
    )


def may_be_duplicate(keys: DataFrame, across: str | None = None) -> Column:
    """Build a prefilter for duplicate keys, or keys with multiple ``across`` values if given."""
    key_hash = F.hash(*(quoted(name) for name in keys.columns if name != across))
    is_duplicate = F.min(across) < F.max(across) if across else count("*") > 1
    hashes = keys.groupBy(key_hash.alias("hash")).agg(is_duplicate.alias("repeats"))
    return _bitmap_contains(key_hash, hashes.filter("repeats"))


def resolve_duplicates(
    df: DataFrame, columns: Sequence[str], resolver: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``resolver`` to potential duplicates on ``columns`` and pass other rows through.

    Only the hashes of the other rows are shuffled, and columns added by ``resolver`` are null for
    them. ``df`` is scanned three times, the first time eagerly, so it should be file-backed.
    """
    if is_broadcastable(df):
        return resolver(df)
    is_candidate = may_be_duplicate(df.select(*map(quoted, columns)))
    return union_all([df.filter(~is_candidate), resolver(df.filter(is_candidate))])


def _bitmap_contains(key_hash: Column, hashes: DataFrame) -> Column:
    sparse_words = (
        hashes.groupBy(expr(f"shiftright(hash, 6) & {MOST_WORDS - 1}").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, hash & 63))").alias("bits"))
        .toArrow()
    )
    if not sparse_words.num_rows:
        return lit(False)
    num_words = min(
        MOST_WORDS, 2 ** (sparse_words.num_rows * BITS_PER_KEY // 64).bit_length()
    )
    words = np.zeros(num_words, np.int64)
    np.bitwise_or.at(
        words,
        sparse_words["word"].to_numpy() % num_words,
        sparse_words["bits"].to_numpy(),
    )
    # Use a scalar subquery: a literal would inline the whole bitmap in every query plan string.
    bitmap_table = pa.table({"words": pa.ListArray.from_arrays([0, num_words], words)})
    bitmap = hashes.sparkSession.createDataFrame(bitmap_table).scalar()
    word = get(bitmap, shiftright(key_hash, 6).bitwiseAND(num_words - 1))
    return bit_get(word, key_hash.bitwiseAND(63)) == 1
