"""Helpers for small, fixed-size results, such as one row per model or per table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger("tillwise")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def report(title: str, df: DataFrame) -> DataFrame:
    """Collect a fixed-size result, log each row and return the collected rows as a DataFrame."""
    rows = df.collect()
    for row in rows:
        log.info(
            "%s: %s", title, ", ".join(f"{k}={v}" for k, v in row.asDict().items())
        )
    return create_small_dataframe(df.sparkSession, rows, df.schema)
