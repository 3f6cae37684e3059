"""Resumable write steps that let a restarted load skip completed outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwise.runtime import storage
from tillwise.schemas import SOURCE_ROW
from tillwise.sources.csv_files import write_csv
from tillwise.sources.parquet_folders import BucketSpec
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def log_step(output: str) -> None:
    """Log the table or folder that is about to be written."""
    log.info("Writing %s", output)


@dataclass(frozen=True)
class StepRunner:
    """Writes outputs and marks them with ``tag`` so that a rerun can skip completed steps.

    Without a tag, nothing is skipped. ``before_step`` is called with the table name or path
    before each write.
    """

    tag: str | None = None
    before_step: Callable[[str], None] = log_step

    def has_table(self, warehouse: Warehouse, table: str) -> bool:
        """Return whether the table was last written with this runner's tag."""
        return self.tag is not None and warehouse.last_tag(table) == self.tag

    def table(
        self,
        warehouse: Warehouse,
        table: str,
        df: DataFrame,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Overwrite the table. Check ``has_table`` first to avoid building ``df`` unnecessarily."""
        self.before_step(table)
        warehouse.replace(table, df, self.tag, buckets)

    def csv(self, df: DataFrame, path: str) -> None:
        """Overwrite ``path`` with the data columns as CSV with a header, unless already tagged."""
        spark = df.sparkSession
        marker = f"{path}/_TAG_{self.tag}"
        if self.tag and storage.exists(spark, marker):
            return
        self.before_step(path)
        write_csv(df.drop(SOURCE_ROW), path)
        if self.tag:
            storage.touch(spark, marker)
