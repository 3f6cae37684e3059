"""Write-once Parquet folders with optional hash bucketing."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.runtime import storage
from tillwise.runtime.scratch import PARQUET_CODEC

_SUCCESS_MARKER = "_SUCCESS"

_written_paths: set[str] = set()


class BucketSpec(NamedTuple):
    """Bucketing layout that allows joins and aggregations on ``column`` without a shuffle."""

    number: int
    column: str


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit.

    Spark only supports bucketing through the catalog. Dropping the table leaves its files intact.
    """
    name = f"tillwise_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_folder(
    rows: DataFrame, path: str, buckets: BucketSpec | None = None, complete: bool = True
) -> None:
    """Write a new Parquet folder. ``complete=False`` leaves the success marker to the caller."""
    output_df = rows.repartition(*buckets) if buckets else rows
    writer = output_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", complete
    )
    writer = writer.option("compression", PARQUET_CODEC)
    # The catalog would resolve a relative path against its own warehouse directory.
    path = storage.qualify_path(rows.sparkSession, path)
    if storage.exists(rows.sparkSession, path):
        raise FileExistsError(path)
    if buckets is None:
        writer.parquet(path)
    else:
        with _temp_catalog_table(rows.sparkSession) as name:
            writer.bucketBy(*buckets).sortBy(buckets.column).saveAsTable(
                name, "parquet", path=path
            )
    _written_paths.add(path)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the success marker to indicate that the folder is complete."""
    storage.touch(spark, f"{path}/{_SUCCESS_MARKER}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has a success marker."""
    return storage.exists(spark, f"{path}/{_SUCCESS_MARKER}")


def delete_folder_if_owned(spark: SparkSession, path: str) -> None:
    """Delete the folder only if ``write_folder`` created it in this run."""
    path = storage.qualify_path(spark, path)
    if path in _written_paths:
        _written_paths.remove(path)
        file_system, hadoop_path = storage.resolve(spark, path)
        file_system.delete(hadoop_path, True)


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Read a folder written by ``write_folder``. ``buckets`` must match the written layout."""
    if buckets is None:
        return spark.read.schema(schema).parquet(path)
    with _temp_catalog_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({buckets.column}) SORTED BY ({buckets.column}) "
            f"INTO {buckets.number} BUCKETS LOCATION {storage.qualify_path(spark, path)!r}"
        )
        return spark.table(name)
