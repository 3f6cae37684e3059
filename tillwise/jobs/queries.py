"""Run warehouse jobs as one-off queries on a folder of raw Parquet exports.

Each function loads the required sources into a temporary warehouse on the session's shared
storage and returns the job's main result. The warehouse exists for the application's lifetime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import business, models
from tillwise.jobs.load import load_sources, read_staged, staged_path
from tillwise.jobs.steps import StepRunner
from tillwise.ml.churn_outlook import LATER_CUTOFF, TODAY
from tillwise.plans.cleaning import load_cleaned
from tillwise.runtime.scratch import new_scratch_dir
from tillwise.schemas import MASTER_TABLE, STAR_TABLES
from tillwise.sources.exports import read_exports
from tillwise.sources.warehouse import Warehouse

_MODEL_SOURCES = ("orders", "payments", "reviews", "order_items")


def _build_temp_warehouse(spark: SparkSession, folder: str, *sources: str) -> str:
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    load_sources(warehouse, read_exports(spark, folder, sources))
    return warehouse.folder


def _create_temp_reports_folder(spark: SparkSession) -> str:
    return new_scratch_dir(spark, "reports")


def stage_reviews_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the cleaned reviews as CSV and read them back, preserving free-text fields."""
    staging = new_scratch_dir(spark, "staging")
    StepRunner().csv(
        *load_cleaned(spark, folder, "reviews"), staged_path(staging, "reviews")
    )
    return read_staged(spark, staging, "reviews")


def compare_churn_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return test metrics and CV accuracy for the three churn models, flagging the best one."""
    warehouse = _build_temp_warehouse(spark, folder, *_MODEL_SOURCES)
    return models.run_churn_analysis(
        spark, warehouse, _create_temp_reports_folder(spark)
    )["churn_models"]


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly delivered orders with linear and random forest forecasts.

    The forecasts cover the last three months.
    """
    warehouse = _build_temp_warehouse(spark, folder, "orders")
    return models.run_demand_analysis(
        spark, warehouse, _create_temp_reports_folder(spark)
    )["demand_forecasts"]


def delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a random forest on a training split and score each delivered order's delay risk."""
    warehouse = _build_temp_warehouse(spark, folder, "orders")
    return models.run_delay_analysis(
        spark, warehouse, _create_temp_reports_folder(spark)
    )["delay_scores"]


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key metrics of the churn, demand, delay and lifetime-value analyses."""
    warehouse = _build_temp_warehouse(spark, folder, *_MODEL_SOURCES)
    return models.model_summary(spark, warehouse, _create_temp_reports_folder(spark))
