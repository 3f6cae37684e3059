"""Read raw Parquet exports from a folder with one ``raw_<source>.parquet`` per source."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillwise.schemas import RECORD_TEXT_SCHEMA, SOURCES


def read_export(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read one source's raw records using its declared schema."""
    return spark.read.schema(SOURCES[source].schema).parquet(
        f"{folder}/raw_{source}.parquet"
    )


def read_exports(
    spark: SparkSession, folder: str, sources: Iterable[str] = SOURCES
) -> dict[str, DataFrame]:
    """Read the raw records of several sources, keyed by source name."""
    return {source: read_export(spark, folder, source) for source in sources}


def read_review_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read reviews delivered as unparsed CSV text, one record per row."""
    return spark.read.schema(RECORD_TEXT_SCHEMA).parquet(
        f"{folder}/review_csv_records.parquet"
    )
