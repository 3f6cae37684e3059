"""Distributed global ranks and running totals.

An unpartitioned window runs in a single task. This module range-partitions the rows, processes
each partition independently, and adds the total of the preceding partitions as an offset. Range
boundaries are sampled, so the partitioned rows are materialized before they are read twice;
the boundaries then affect balance but never results.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillwise.functions.columns import ColumnOrName
from tillwise.runtime.scratch import materialize


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, ranked from 1. Each task emits at most ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def assign_row_numbers(
    df: DataFrame, block_col: str, sequence_col: str, output_col: str, start: int = 1
) -> DataFrame:
    """Number materialized rows from ``start``, ordered by ``block_col`` and ``sequence_col``.

    A block is a set of consecutive rows in one partition, such as a file block. ``sequence_col``
    must have no gaps within a block.
    """
    blocks = df.groupBy(block_col).agg(
        count("*").alias("rows"), F.max(sequence_col).alias("last")
    )
    last_row_number = F.sum("rows").over(Window.orderBy(block_col)) + (start - 1)
    # One row per block. Once materialized, Spark broadcasts it if it is small enough.
    offsets = materialize(
        blocks.select(block_col, (last_row_number - col("last")).alias(output_col))
    )
    return df.join(offsets, block_col).withColumn(
        output_col, col(sequence_col) + col(output_col)
    )


def ordinal_rank(
    df: DataFrame, order_by: Sequence[ColumnOrName], rank_col: str
) -> DataFrame:
    """Add a 1-based global row number. End ``order_by`` with a unique key to break ties."""
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    # Collects only one row per shuffle partition, regardless of data size.
    partitions = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.max("_serial")).collect()
    )

    offsets = np.zeros(partitions[-1][0] + 1 if partitions else 1, np.int64)
    running_count = 0
    for partition_id, row_count, max_row_id in partitions:
        running_count += row_count
        offsets[partition_id] = running_count - max_row_id
    return sorted_df.withColumn(
        rank_col, col("_serial") + get(lit(offsets), "_range")
    ).drop(*id_cols)


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_through`` and ``<column>_total`` for each of the non-null ``columns``.

    The first is the cumulative sum within the ``by`` group, sorted by ``order_by`` and including
    the current row; the second is the group total. A large group can span multiple partitions.
    """
    partition_key = struct(spark_partition_id().alias("_range"), *by)
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_piece", partition_key)
    )

    group_window = Window.partitionBy(*(f"_piece.{name}" for name in by))
    prior_window = group_window.orderBy("_piece._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy("_piece").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = subtotals.select(
        "_piece",
        *(F.sum(name).over(prior_window).alias(f"{name}_through") for name in columns),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in columns),
    )

    local_window = Window.partitionBy("_piece").orderBy(*order_by)
    cumulative_sums = {
        f"{name}_through": zeroifnull(f"{name}_through")
        + F.sum(name).over(local_window)
        for name in columns
    }
    return (
        partitioned.join(offsets, "_piece").withColumns(cumulative_sums).drop("_piece")
    )
