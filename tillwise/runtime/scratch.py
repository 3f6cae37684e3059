"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwise.runtime import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Snappy, the default, cannot compress the hexadecimal IDs that dominate these tables' size.
PARQUET_CODEC = "zstd"

_setup_lock = threading.Lock()
_get_session_temp_dir = functools.cache(storage.new_temporary_folder)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tillwise-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_session_temp_dir(spark, get_shared_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    Use this for DataFrames that are reused or non-deterministic. Downstream reads benefit from
    column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, "rows")
    df.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitioning and row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
