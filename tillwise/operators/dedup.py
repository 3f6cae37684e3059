"""Deduplication by key or by full row.

With ``screened``, a first pass finds candidate duplicates and only those rows are shuffled. This
helps when full rows are written next, but not when a downstream join would reuse the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, row_number

from tillwise.operators.screening import resolve_duplicates
from tillwise.schemas import SOURCE_ROW


def dedup_by_key(
    df: DataFrame, key: str, order_col: str = SOURCE_ROW, screened: bool = False
) -> DataFrame:
    """Keep the row with the lowest ``order_col`` for each key; null keys form one group.

    Spark plans this as a window group limit before and after the shuffle, so each task emits one
    row per key regardless of skew.
    """
    if screened:
        return resolve_duplicates(
            df, [key], lambda candidates_df: dedup_by_key(candidates_df, key, order_col)
        )
    row_num = row_number().over(
        Window.partitionBy(key).orderBy(asc_nulls_last(order_col))
    )
    return df.withColumn("_place", row_num).filter("_place = 1").drop("_place")


def dedup_rows(df: DataFrame, screened: bool = False) -> DataFrame:
    """Deduplicate rows on all data columns, treating nulls as equal."""
    data_df = df.drop(SOURCE_ROW)
    return (
        resolve_duplicates(data_df, data_df.columns, dedup_rows)
        if screened
        else data_df.distinct()
    )
