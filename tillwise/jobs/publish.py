"""Publish reports as Parquet, with one subfolder per report."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillwise.runtime import storage
from tillwise.runtime.threads import parallel_map


def publish_reports(
    spark: SparkSession,
    reports_folder: str,
    reports: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Compute the reports in parallel, overwrite their folders and return the persisted results.

    Nothing is written if any target folder contains anything other than a previous job's output.
    """
    for name in reports:
        storage.require_replaceable(spark, f"{reports_folder}/{name}")

    def write_report(name: str) -> DataFrame:
        df = reports[name]()
        path = f"{reports_folder}/{name}"
        df.write.parquet(path, mode="overwrite")
        return spark.read.schema(df.schema).parquet(path)

    return parallel_map(spark, reports, write_report)
