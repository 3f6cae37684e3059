"""Helpers for joining results computed on narrow tables back to the full document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, xxhash64

from tillwise.functions.columns import as_column, unique_column_name


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate ids."""
    digest = F.hex(xxhash64(*map(as_column, (id_col, *content_cols))))
    return concat_ws(":", digest, as_column(id_col).cast("string"))


def select_rows_by_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one row of ``docs`` per ``key`` found in the ``row`` column of ``selected_keys``."""
    key_col = unique_column_name(docs, "row")
    matched = docs.withColumn(key_col, key).join(
        selected_keys.select("row").toDF(key_col), key_col, "left_semi"
    )
    return matched.dropDuplicates([key_col]).drop(key_col)


def join_column_by_key(
    docs: DataFrame, key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` by left-joining ``lookup``, a (key, value) table with unique keys."""
    key_col = unique_column_name(docs, "row")
    return (
        docs.withColumn(key_col, key)
        .join(lookup.toDF(key_col, output_col), key_col, "left")
        .drop(key_col)
    )
