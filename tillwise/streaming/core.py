"""Shared streaming utilities: file sources, per-key history and idempotent updates to totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.joins import join_null_safe
from tillwise.runtime import storage
from tillwise.runtime.figures import create_small_dataframe
from tillwise.runtime.session import settings
from tillwise.sources.warehouse import Warehouse

# State grows with the number of ids, so keep it on disk in RocksDB and checkpoint only changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's warehouse, checkpoint location and trigger settings.

    With an ``interval`` such as ``"1 minute"``, the job runs until stopped; otherwise it processes
    all available files and exits. Restarting with the same ``checkpoint_folder`` resumes the job.
    The checkpoint must stay paired with the job's tables. ``state_partitions`` defaults to the
    session's shuffle partitions and cannot change after the first run.
    """

    warehouse: Warehouse
    checkpoint_folder: str
    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None

    def read(self, inbox: str, schema: str) -> DataFrame:
        """Stream records from the Parquet files that arrive in ``inbox``."""
        # By default Spark ignores files modified more than a week before the newest one.
        reader = self.warehouse.spark.readStream.schema(schema).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(inbox)

    def start(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch and its id. Failed batches are replayed."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        spark = self.warehouse.spark
        conf = {
            name: spark.conf.get(name, default)
            for name, default in _STATE_DEFAULTS.items()
        }
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with settings(spark, conf):
            return writer.start(checkpointLocation=self.checkpoint_folder)

    def create_totals(self, table: str, schema: str) -> None:
        """Create a totals table if needed. Fail if it has committed batches but no checkpoint."""
        has_checkpoint = storage.exists(
            self.warehouse.spark, f"{self.checkpoint_folder}/offsets"
        )
        if self.warehouse.last_tag(table) and not has_checkpoint:
            raise ValueError(
                f"A new checkpoint would count the records in {table} a second time"
            )
        self.warehouse.create(table, schema)

    def add_to_totals(
        self, table: str, key: str, increments: DataFrame, batch_id: int
    ) -> None:
        """Add a batch's increments to the stored totals for each key, exactly once.

        Increments may be negative. A key's row is deleted when all its totals reach zero.
        """
        warehouse = self.warehouse
        tag = f"batch-{batch_id}"
        stored_totals = warehouse.read(table)
        measures = stored_totals.drop(key).dtypes
        is_nonzero = expr(" OR ".join(f"{name} != 0" for name, _ in measures))
        deltas = _sum_by_period(increments, key, measures).filter(is_nonzero)
        if deltas.isEmpty() or warehouse.last_tag(table) == tag:
            return
        totals = _sum_by_period(stored_totals.unionByName(deltas), key, measures)
        if totals.filter(~is_nonzero).isEmpty():
            warehouse.upsert(
                table, totals.join(deltas, key, "left_semi").coalesce(1), key, tag
            )
        else:
            # A full overwrite is cheap because a totals table has one row per day or month.
            warehouse.replace(table, totals.filter(is_nonzero).coalesce(1), tag)

    def restate_totals(
        self, table: str, key: str, contributions: DataFrame, batch_id: int
    ) -> None:
        """Replace each order's previous contribution to the totals with its new one, exactly once.

        Contributions with a null ``key`` are excluded from the totals. A hidden ledger table tracks
        applied contributions. It is written last, so a replayed batch gets the same deltas or none.
        """
        ledger_table = f"_{table}_shares"
        self.warehouse.create(ledger_table, contributions.schema)
        with computed(contributions):
            previous = self.warehouse.read(
                ledger_table,
                lambda df: join_null_safe(df, contributions, ["order_id"], "left_semi"),
            )
            measures = self.warehouse.read(table).drop(key).dtypes
            # A plan that references the batch twice hits the cache only once and recomputes it.
            added = _sum_by_period(contributions, key, measures)
            retracted = previous.select(
                key, *((-col(name)).alias(name) for name, _ in measures)
            )
            self.add_to_totals(
                table, key, added.unionByName(retracted).dropna(subset=key), batch_id
            )
            self.warehouse.upsert(ledger_table, contributions, "order_id")


def _sum_by_period(
    df: DataFrame, key: str, measures: Sequence[tuple[str, str]]
) -> DataFrame:
    """Sum the ``(name, type)`` measures per day or month and materialize the result."""
    sums = df.groupBy(key).agg(
        *(F.sum(name).cast(dtype).alias(name) for name, dtype in measures)
    )
    return create_small_dataframe(df.sparkSession, sums.collect(), sums.schema)


@contextmanager
def computed(batch_df: DataFrame) -> Iterator[int]:
    """Evaluate and cache a micro-batch, which also commits its state, and yield its row count."""
    try:
        yield batch_df.persist().count()
    finally:
        batch_df.unpersist()


def with_history(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Union each micro-batch's records with a running aggregate row for each key in the batch.

    Comparing the running aggregate with the batch's records reveals prior state, such as whether
    the key is new. Partial aggregation before the shuffle limits a hot key to one row per task,
    and the state is one fixed-size row per key.
    """
    return df.unionByName(df.groupBy(key).agg(*aggregates), allowMissingColumns=True)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, regardless of how far apart the duplicates arrive.

    Streaming ``dropDuplicates`` has no map-side step, so a heavily duplicated record would
    overload one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
