"""Run the marketplace jobs from a shell or a scheduler. Folders may be on any Spark file system."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import (
    build,
    business,
    churn_risk,
    compact,
    incremental,
    ingest,
    load,
    master,
    models,
)
from tillwise.jobs import queries as job_queries
from tillwise.ml import queries as model_queries
from tillwise.plans import queries as plan_queries
from tillwise.runtime import storage
from tillwise.runtime.session import build_session
from tillwise.schemas import STAR_TABLES
from tillwise.sources.csv_lines import UnreadableSourceError
from tillwise.sources.warehouse import MissingTableError, Warehouse
from tillwise.streaming import orders, payments, reviews
from tillwise.streaming.core import StreamJob

log = logging.getLogger("tillwise")

Arguments = argparse.Namespace
MAX_DISPLAY_ROWS = 40

_INPUT_ERRORS = (
    load.MissingSourcesError,
    churn_risk.MissingModelError,
    MissingTableError,
    UnreadableSourceError,
    FileExistsError,
)


def get_export_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions that run directly on a folder of raw exports, keyed by name."""
    return {
        name: function
        for module in (plan_queries, model_queries, job_queries)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the CSV sources and report their rows, nulls and copies."""
    return ingest.ingest_sources(spark, args.raw, args.manifest).report


def _infer_types(spark: SparkSession, args: Arguments) -> DataFrame:
    """Work out the type of every CSV column from its values."""
    return ingest.infer_source_types(spark, args.raw, args.manifest)


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean the CSV sources, stage them and replace the star schema."""
    folders = args.raw, args.staging, args.warehouse
    return load.load_warehouse(spark, args.manifest, *folders, args.buckets)


def _master(spark: SparkSession, args: Arguments) -> None:
    """Derive the master table from the stored star schema."""
    master.build_master_dataset(spark, args.warehouse)


def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run load and master as one job that resumes after a stop."""
    folders = args.raw, args.staging, args.warehouse
    return build.build_warehouse(
        spark, args.manifest, *folders, args.buckets, args.run_id
    )


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the business reports and show the executive summary."""
    measures_df = business.write_business_reports(spark, args.warehouse, args.reports)
    return measures_df.filter("report = 'executive_summary'").select("measure", "value")


def _models(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the churn, demand, delay and lifetime-value analyses."""
    return models.model_summary(
        spark, args.warehouse, args.reports, cross_validate=args.cross_validate
    )


def _merge_orders(spark: SparkSession, args: Arguments) -> None:
    """Merge a further CSV delivery of orders into the stored orders and the master table."""
    warehouse = Warehouse(spark, args.warehouse)
    incremental.merge_orders(
        warehouse, incremental.read_delivery(warehouse, args.orders, "orders")
    )


def _refresh_master(spark: SparkSession, args: Arguments) -> None:
    """Add late CSV payments and reviews, and rebuild their orders' master rows."""
    warehouse = Warehouse(spark, args.warehouse)
    incremental.refresh_master_dataset(
        warehouse,
        incremental.read_delivery(warehouse, args.payments, "payments"),
        incremental.read_delivery(warehouse, args.reviews, "reviews"),
    )


def _deliver(spark: SparkSession, args: Arguments) -> None:
    """Merge the CSV sources that a further delivery holds into all eight tables."""
    warehouse = Warehouse(spark, args.warehouse)
    paths = {name: f"{args.raw}/{file}" for name, file in args.manifest.items()}
    batch = {
        name: incremental.read_delivery(warehouse, path, name)
        for name, path in paths.items()
        if name in STAR_TABLES and storage.exists(spark, path)
    }
    if not batch:
        raise UnreadableSourceError(f"{args.raw} holds none of the sources")
    incremental.apply_delivery(warehouse, batch)


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Leave each table in one plain Parquet folder, and list the folders that can be deleted."""
    return compact.compact_warehouse(spark, args.warehouse)


def _train_churn(spark: SparkSession, args: Arguments) -> None:
    """Learn who bought nothing in the 180 days from a date, and store the model."""
    churn_risk.train_churn_model(
        Warehouse(spark, args.warehouse), args.model, args.date
    )


def _score_churn(spark: SparkSession, args: Arguments) -> None:
    """Replace the table churn_risk with a stored model's scores as of a date."""
    churn_risk.score_churn_risk(Warehouse(spark, args.warehouse), args.model, args.date)


def _create_stream_job(spark: SparkSession, args: Arguments) -> StreamJob:
    warehouse = Warehouse(spark, args.warehouse, keep_superseded=args.keep_superseded)
    return StreamJob(warehouse, args.checkpoint, args.interval, args.files_per_batch)


def _stream_reviews(spark: SparkSession, args: Arguments) -> None:
    """Keep a clean review table current from arriving CSV records."""
    reviews.start_review_ingest(
        _create_stream_job(spark, args), args.reviews
    ).awaitTermination()


def _stream_payments(spark: SparkSession, args: Arguments) -> None:
    """Keep each order's payment summary current."""
    payments.start_payment_summary(
        _create_stream_job(spark, args), args.payments
    ).awaitTermination()


def _stream_orders(spark: SparkSession, args: Arguments) -> None:
    """Keep the order counts per day current."""
    start = (
        orders.start_daily_orders_unordered
        if args.unordered
        else orders.start_daily_orders
    )
    start(_create_stream_job(spark, args), args.orders).awaitTermination()


def _stream_revenue(spark: SparkSession, args: Arguments) -> None:
    """Keep monthly revenue current from separate order and payment streams."""
    job = _create_stream_job(spark, args)
    orders.start_monthly_revenue(job, args.orders, args.payments).awaitTermination()


def _tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the stored tables with their row counts."""
    return Warehouse(spark, args.warehouse).inventory()


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a Spark SQL statement over the stored tables."""
    Warehouse(spark, args.warehouse).register_views()
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute one result straight from raw Parquet exports."""
    return get_export_queries()[args.name](spark, args.exports)


def _read_manifest(path: str) -> ingest.Manifest:
    return json.loads(Path(path).read_text(encoding="utf-8"))


_STREAM_OPTIONS = (
    "--warehouse --checkpoint --interval --files-per-batch --keep-superseded"
)
_COMMANDS = {
    "ingest": (_ingest, "--raw --manifest"),
    "infer-types": (_infer_types, "--raw --manifest --output"),
    "load": (_load, "--raw --manifest --staging --warehouse --buckets"),
    "master": (_master, "--warehouse"),
    "build": (_build, "--raw --manifest --staging --warehouse --buckets --run-id"),
    "report": (_report, "--warehouse --reports"),
    "models": (_models, "--warehouse --reports --cross-validate"),
    "merge-orders": (_merge_orders, "--warehouse --orders"),
    "refresh-master": (_refresh_master, "--warehouse --payments --reviews"),
    "deliver": (_deliver, "--raw --manifest --warehouse"),
    "compact": (_compact, "--warehouse --output"),
    "train-churn": (_train_churn, "--warehouse --model --date"),
    "score-churn": (_score_churn, "--warehouse --model --date"),
    "stream-reviews": (_stream_reviews, f"{_STREAM_OPTIONS} --reviews"),
    "stream-payments": (_stream_payments, f"{_STREAM_OPTIONS} --payments"),
    "stream-orders": (_stream_orders, f"{_STREAM_OPTIONS} --orders --unordered"),
    "stream-revenue": (_stream_revenue, f"{_STREAM_OPTIONS} --orders --payments"),
    "tables": (_tables, "--warehouse"),
    "sql": (_sql, "statement --warehouse --output"),
    "query": (_query, "name --exports --output"),
}

_OPTIONS = {
    "--raw": {"required": True, "help": "folder of the CSV sources"},
    "--staging": {"required": True, "help": "folder for the cleaned sources as CSV"},
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--reports": {"required": True, "help": "folder for the results"},
    "--exports": {"required": True, "help": "folder of raw_<source>.parquet exports"},
    "--orders": {"required": True, "help": "where the order records arrive"},
    "--payments": {"required": True, "help": "where the payment records arrive"},
    "--reviews": {"required": True, "help": "where the review records arrive"},
    "--checkpoint": {
        "required": True,
        "help": "folder for the stream's progress and state",
    },
    "--model": {"required": True, "help": "folder of the stored model's versions"},
    "--date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "such as 2018-07-01",
    },
    "--manifest": {
        "type": _read_manifest,
        "default": ingest.DEFAULT_MANIFEST,
        "help": "JSON file that maps source names to file names (default: <source>.csv)",
    },
    "--buckets": {
        "type": int,
        "help": "store orders and their facts in this many buckets",
    },
    "--run-id": {
        "default": "build",
        "help": "change it to rebuild from unchanged sources",
    },
    "--cross-validate": {
        "action": "store_true",
        "help": "also cross-validate the churn models",
    },
    "--interval": {"help": "such as '1 minute'; without it, stop once caught up"},
    "--files-per-batch": {
        "type": int,
        "help": "most files to take into one micro-batch",
    },
    "--keep-superseded": {
        "type": int,
        "help": "remove this run's old folders but for so many",
    },
    "--unordered": {
        "action": "store_true",
        "help": "files may arrive out of position order",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet, instead of showing it"
    },
    "statement": {"help": "the SQL statement"},
    "name": {
        "choices": sorted(get_export_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except _INPUT_ERRORS as error:
        log.error("%s", error)
        return 1
    if args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
