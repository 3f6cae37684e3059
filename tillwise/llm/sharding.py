"""Sharding by weighted rendezvous hashing, using only built-in DataFrame functions.

Each shard is scored by hashing the record's key with the shard id, and the record is assigned to
the highest-scoring shard. Scores are independent of the other shards, so adding a shard only moves
records into it, and removing or reweighting one never moves records between two others.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    ln,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from tillwise.functions.columns import ColumnOrName, as_column, unique_column_name
from tillwise.runtime.session import get_shuffle_partitions

# Either the number of equally weighted shards, with ids from 0, or a map of shard id to weight.
Shards = int | Mapping[int, float]

_RANGES_PER_TASK = 8


def shard_for_key(key: ColumnOrName, shards: Shards) -> Column:
    """Return the shard id for a key. Keys are distributed in proportion to the shard weights.

    Keys are hashed as strings, so the width of an integer column does not matter. All nulls map to
    the same shard. Ties go to the higher shard id.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and each needs a positive weight"
        )
    key_str = as_column(key).cast("string")

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key_str, shard), 12) + 0.5) / 2.0**52
        return struct((-weight / ln(uniform)).alias("bid"), shard.alias("shard"))

    shard_ids = lit(np.array(list(weights), np.int32))
    shard_weights = lit(np.array(list(weights.values()), np.float64))
    return array_max(zip_with(shard_ids, shard_weights, score_shard))["shard"]


def assign_shards(
    df: DataFrame, shards: Shards, id_col: str = "doc_id", key: str | None = None
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    ``key`` (by default the id) determines the shard, and the id's hash determines the order. To
    keep a whole shard or hot key from landing in one task, shards are split into buckets by id hash
    range. Each bucket is numbered independently, then offset by the row count of earlier buckets.

    Rows with duplicate or null ids get adjacent slots in arbitrary order. Texts are never read.
    The two output columns are overwritten, others are preserved; empty input gives empty output.
    """
    num_shards = shards if isinstance(shards, int) else len(shards)
    sharded = df.withColumn("shard", shard_for_key(key or id_col, shards))
    id_hash = xxhash64(as_column(id_col))
    bucket_bits = math.ceil(
        _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession) / num_shards
    ).bit_length()
    bucket_col = unique_column_name(df, "stretch")
    offset_col = unique_column_name(df, "start")
    bucketed = sharded.withColumn(bucket_col, shiftright(id_hash, 64 - bucket_bits))

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    bucket_counts = bucketed.groupBy("shard", bucket_col).count()
    offsets = bucket_counts.select(
        "shard", bucket_col, (running_count - col("count")).alias(offset_col)
    )
    bucket_window = Window.partitionBy("shard", bucket_col).orderBy(
        id_hash, as_column(id_col)
    )
    slot = col(offset_col) + row_number().over(bucket_window) - 1
    other_cols = map(as_column, sharded.drop("slot").columns)
    return bucketed.join(offsets, ["shard", bucket_col]).select(
        *other_cols, slot.alias("slot")
    )


def find_reassigned_records(
    df: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the records moved by resharding, with their ``old_shard`` and ``new_shard``."""
    assignments = df.withColumns(
        {
            "old_shard": shard_for_key(key, old_shards),
            "new_shard": shard_for_key(key, new_shards),
        }
    )
    return assignments.filter("old_shard != new_shard")


def write_shards(df: DataFrame, path: str, shards: Shards, key: str = "doc_id") -> None:
    """Write a new Parquet dataset partitioned by shard. Large shards are split across tasks."""
    sharded = df.withColumn("shard", shard_for_key(key, shards)).hint(
        "rebalance", "shard"
    )
    sharded.write.partitionBy("shard").parquet(path)
