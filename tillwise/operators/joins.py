"""Skew-tolerant many-to-one joins.

Adaptive query execution splits a skewed join only if both sides read directly from a shuffle. A
side that was just deduplicated or aggregated on the join key does not, so hot keys are salted here.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwise.functions.columns import as_column, quoted
from tillwise.runtime.figures import create_small_dataframe
from tillwise.runtime.session import get_shuffle_partitions

# A key is hot if it would fill over half of an average join task. It is split into salt buckets.
SALT_BUCKETS_PER_TASK = 8
# Sample one row in this many to estimate key counts. Estimates affect balance, never results.
ROWS_PER_PROBE = 64
_MIN_SAMPLES_PER_SALT_BUCKET = 2


def join_to_one(
    many: DataFrame,
    one: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: Literal["inner", "left", "right"] = "inner",
) -> DataFrame:
    """Return the rows of ``many.join(one, key, how)``, salting hot keys to reduce skew.

    ``one`` must have at most one row per key. A plain join is used if a side can be broadcast or
    there are no hot keys. Otherwise, rows with a hot key are salted by a hash of ``salt_columns``,
    which should distinguish them, and the matching row of ``one`` is replicated for each salt.
    Unlike a random salt, the hash is deterministic when a task is recomputed.
    """
    broadcastable = is_broadcastable(many) or (how != "right" and is_broadcastable(one))
    hot_keys = None if broadcastable else _find_hot_keys(many, key, salt_columns)
    if hot_keys is None:
        return many.join(one, key, how)

    num_buckets = coalesce("_slices", lit(1))
    salted = (
        many.join(hot_keys, as_column(key).eqNullSafe(col("_hot_key")), "left")
        .withColumns(
            {"_salt": pmod(_row_hash(salt_columns), num_buckets), "_present": lit(True)}
        )
        .drop("_hot_key", "_slices")
    )
    replicated = one.join(
        hot_keys, as_column(key) == col("_hot_key"), "left"
    ).withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    # A hot key always has matches in ``many``, so drop its unmatched replicas from a right join.
    return (
        salted.join(replicated, [key, "_salt"], how)
        .filter(col("_present") | col("_slices").isNull())
        .drop("_salt", "_present", "_hot_key", "_slices")
    )


def estimate_max_key_share(
    df: DataFrame, key: str, hash_columns: Sequence[str]
) -> float:
    """Estimate the fraction of rows that have the most frequent key."""
    counts = _sample_key_counts(df, key, hash_columns)
    (share,) = counts.agg((F.max("count") - 1) / F.sum("count")).first()
    return share or 0.0


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe key equality."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    conditions = [
        as_column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _row_hash(columns: Sequence[str]) -> Column:
    return xxhash64(*map(quoted, columns))


def _sample_key_counts(
    df: DataFrame, key: str, hash_columns: Sequence[str]
) -> DataFrame:
    """Count the rows per key in a hash-based sample.

    Spark pushes the hash filter below a deduplication, which keeps this pass cheap.
    """
    sample = df.filter(pmod(_row_hash(hash_columns), lit(ROWS_PER_PROBE)) == 0)
    return sample.groupBy(as_column(key).alias("_hot_key")).count()


def _find_hot_keys(
    df: DataFrame, key: str, hash_columns: Sequence[str]
) -> DataFrame | None:
    """Return hot keys and their salt bucket counts with a broadcast hint, or None if none exist.

    There are fewer than two hot keys per shuffle partition, regardless of data size.
    """
    spark = df.sparkSession
    total_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    counts = _sample_key_counts(df, key, hash_columns)
    bucket_size = counts.agg(
        greatest(F.sum("count") / total_buckets, lit(_MIN_SAMPLES_PER_SALT_BUCKET))
    )
    buckets = counts.select(
        "_hot_key", ceil(col("count") / bucket_size.scalar()).alias("_slices")
    )
    hot_keys = buckets.filter(col("_slices") > SALT_BUCKETS_PER_TASK / 2).collect()
    return (
        broadcast(create_small_dataframe(spark, hot_keys, buckets.schema))
        if hot_keys
        else None
    )
