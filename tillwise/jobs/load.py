"""Clean the seven sources, stage them as CSV and overwrite the star schema tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.ingest import Ingestion, Manifest, ingest_sources
from tillwise.jobs.steps import StepRunner
from tillwise.operators.joins import estimate_max_key_share
from tillwise.operators.profiling import table_shape
from tillwise.plans.cleaning import CLEANERS, categorize_products, undated_items
from tillwise.runtime import storage
from tillwise.runtime.figures import report, create_small_dataframe
from tillwise.runtime.threads import parallel_map
from tillwise.schemas import SOURCES, STAR_TABLES
from tillwise.sources.csv_files import count_records, read_csv
from tillwise.sources.parquet_folders import BucketSpec
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Cleaning loses track of imputed product measurements and the raw text of invalid item deadlines.
# Incremental loads need both, so hidden tables store the records that these functions select.
AUXILIARY_TABLES = {
    "products": ("_unfilled_products", categorize_products),
    "order_items": ("_undated_order_items", undated_items),
}

_REPORT_SCHEMA = (
    "source string, table_name string, raw_rows bigint, staged_rows bigint, loaded_rows bigint, "
    "column_count int, null_values bigint"
)


class MissingSourcesError(RuntimeError):
    """Raised before any data is written when required sources are missing or unreadable.

    ``problems`` maps each failed source to its error; ``report`` profiles those that were read.
    """

    def __init__(self, problems: Mapping[str, str], report: DataFrame | None = None):
        self.problems, self.report = problems, report
        reasons = "".join(
            f"\n  {source}: {reason}" for source, reason in problems.items()
        )
        super().__init__(
            f"Missing or unreadable sources: {', '.join(problems)}{reasons}"
        )


def resolve_star_source_paths(
    spark: SparkSession, raw_folder: str, manifest: Manifest
) -> list[str]:
    """Validate that all seven required sources exist and return their paths."""
    paths = {
        name: f"{raw_folder}/{manifest[name]}"
        for name in STAR_TABLES
        if name in manifest
    }
    missing = [
        n for n in STAR_TABLES if n not in paths or not storage.exists(spark, paths[n])
    ]
    if missing:
        raise MissingSourcesError(
            {n: f"there is no {paths.get(n, 'entry')}" for n in missing}
        )
    return list(paths.values())


def ingest_required(
    spark: SparkSession, raw_folder: str, manifest: Manifest, required: Iterable[str]
) -> Ingestion:
    """Run ``ingest_sources`` with row numbers and raise if a ``required`` source is unreadable."""
    ingestion = ingest_sources(spark, raw_folder, manifest, number_from=1)
    missing = [name for name in required if name not in ingestion.sources]
    if missing:
        problems = {
            name: ingestion.problems.get(name, "there is no entry") for name in missing
        }
        raise MissingSourcesError(problems, ingestion.report)
    return ingestion


def staged_path(staging_folder: str, source: str) -> str:
    """Return the staging path for a source's cleaned data."""
    return f"{staging_folder}/staged_{source}"


def read_staged(spark: SparkSession, staging_folder: str, source: str) -> DataFrame:
    """Read a source's staged CSV files using its declared schema."""
    return read_csv(spark, staged_path(staging_folder, source), SOURCES[source].columns)


def _plan_order_buckets(
    source: str, raw: DataFrame, num_buckets: int | None
) -> BucketSpec | None:
    """Return an ``order_id`` bucket spec, or None if disabled or the key is absent or skewed."""
    columns = SOURCES[source].columns
    key = SOURCES[source].key
    if not num_buckets or "order_id" not in columns:
        return None
    max_share = estimate_max_key_share(raw, "order_id", [key] if key else list(columns))
    if max_share > 1 / num_buckets:
        log.warning(
            "Storing %s without buckets: one order has %.0f%% of it",
            source,
            100 * max_share,
        )
        return None
    return BucketSpec(num_buckets, "order_id")


def load_sources(
    warehouse: Warehouse,
    raw: Mapping[str, DataFrame | None],
    staging_folder: str | None = None,
    runner: StepRunner = StepRunner(),
    buckets: int | None = None,
) -> dict[str, DataFrame]:
    """Clean and load the sources in parallel, and return the loaded tables keyed by source.

    Staging files are written from the loaded table, so each source is cleaned only once. A ``raw``
    entry may be None if ``runner`` has already written its table. If ``buckets`` is set, orders
    and their fact tables use that many buckets to avoid downstream shuffles on ``order_id``.
    """

    def load_source(source: str) -> DataFrame:
        table = STAR_TABLES[source]
        if not runner.has_table(warehouse, table):
            if source in AUXILIARY_TABLES:
                auxiliary_table, select_records = AUXILIARY_TABLES[source]
                warehouse.replace(auxiliary_table, select_records(raw[source]))
            bucket_spec = _plan_order_buckets(source, raw[source], buckets)
            runner.table(
                warehouse,
                table,
                CLEANERS[source](raw[source], screened=True),
                bucket_spec,
            )
        loaded_df = warehouse.read(table)
        if staging_folder:
            runner.csv(loaded_df, staged_path(staging_folder, source))
        return loaded_df

    return parallel_map(
        warehouse.spark, (name for name in raw if name in STAR_TABLES), load_source
    )


def read_star_tables(warehouse: Warehouse, *sources: str) -> list[DataFrame]:
    """Read the star schema tables for the given sources, in argument order."""
    tables = (STAR_TABLES[source] for source in sources)
    return list(parallel_map(warehouse.spark, tables, warehouse.read).values())


def load_warehouse(
    spark: SparkSession,
    manifest: Manifest,
    raw_folder: str,
    staging_folder: str,
    warehouse_folder: str,
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite the staging files and star schema tables from the CSV sources.

    If any of the seven sources are missing or corrupt, nothing is written and the error lists them.
    Returns a report with the raw, staged and loaded row counts for each source.
    """
    ingestion = ingest_required(spark, raw_folder, manifest, STAR_TABLES)
    warehouse = Warehouse(spark, warehouse_folder)
    loaded_tables = load_sources(
        warehouse, ingestion.sources, staging_folder, buckets=buckets
    )
    raw_counts = dict(ingestion.report.select("source", "row_count").collect())

    def collect_load_stats(source: str) -> tuple:
        staged_count = count_records(spark, staged_path(staging_folder, source))
        shape = table_shape(loaded_tables[source]).first()
        return source, STAR_TABLES[source], raw_counts[source], staged_count, *shape

    load_stats = parallel_map(spark, loaded_tables, collect_load_stats).values()
    return report("table", create_small_dataframe(spark, load_stats, _REPORT_SCHEMA))
