"""Compact warehouse tables into plain Parquet folders that external tools can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.runtime.figures import report, create_small_dataframe
from tillwise.runtime.threads import parallel_map
from tillwise.sources.warehouse import Warehouse

_REPORT_SCHEMA = "table_name string, folder string, superseded array<string>"


def compact_warehouse(
    spark: SparkSession, warehouse_folder: str, remove_superseded: bool = False
) -> DataFrame:
    """Compact every changed table and report the ``folder`` holding each table's current data.

    If ``remove_superseded`` is set, delete the superseded folders written by this application.
    Folders from earlier runs are never deleted; ``superseded`` lists what remains for cleanup.
    """
    warehouse = Warehouse(spark, warehouse_folder)

    def compact_table(table: str) -> tuple:
        folder = warehouse.compact(table)
        if remove_superseded:
            warehouse.expire(table)
        return table, folder, warehouse.superseded(table)

    rows = parallel_map(spark, warehouse.tables(), compact_table).values()
    return report("table", create_small_dataframe(spark, rows, _REPORT_SCHEMA))
