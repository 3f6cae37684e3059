"""Run the churn, demand, delay and lifetime-value analyses on the warehouse tables.

Each analysis overwrites its outputs in the reports folder and returns them, keyed by report name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tillwise.jobs.load import read_star_tables
from tillwise.jobs.publish import publish_reports
from tillwise.ml import churn, delay, demand
from tillwise.ml.classifiers import Forest, Learner
from tillwise.ml.evaluation import fit_holdout
from tillwise.ml.examples import stratified_split
from tillwise.ml.regressors import RegressionForest
from tillwise.operators.combine import combine_summaries
from tillwise.plans.customers import clv_segments, clv_summary, customer_lifetime_value
from tillwise.plans.orders import paid_orders
from tillwise.runtime.figures import report
from tillwise.runtime.threads import run_concurrently
from tillwise.sources.warehouse import Warehouse

Results = dict[str, DataFrame]


def run_churn_analysis(
    spark: SparkSession,
    warehouse_folder: str,
    reports_folder: str,
    learners: Mapping[str, Learner] = churn.LEARNERS,
    cross_validate: bool = True,
) -> Results:
    """Fit and compare the churn models. Cross-validation adds five fits per model."""
    orders, payments, reviews, items = read_star_tables(
        Warehouse(spark, warehouse_folder),
        "orders",
        "payments",
        "reviews",
        "order_items",
    )
    features = churn.churn_features(paid_orders(orders, payments), reviews, items)
    examples = stratified_split(features, churn.CHURN)
    if cross_validate:
        holdout, folds, metrics = churn.compare_churn_models(examples, learners)
        comparison = {"churn_models": lambda: metrics, "churn_folds": lambda: folds}
    else:
        holdout = fit_holdout(examples, learners)
        comparison = {"churn_models": holdout.report_metrics}
    reports = {
        **comparison,
        "churn_summary": lambda: churn.churn_summary(examples.rows),
        "churn_scores": lambda: holdout.scored,
        "churn_roc_curves": holdout.roc_curves,
        "churn_feature_importance": lambda: holdout.importance(churn.FOREST),
    }
    return publish_reports(spark, reports_folder, reports)


def run_demand_analysis(
    spark: SparkSession,
    warehouse_folder: str,
    reports_folder: str,
    forest: RegressionForest = RegressionForest(),
    leakage: bool = True,
) -> Results:
    """Forecast the last three months' delivered orders with both models and evaluate the errors."""
    (orders,) = read_star_tables(Warehouse(spark, warehouse_folder), "orders")
    features = demand.demand_features(demand.monthly_demand(orders), leakage)
    forecasts = demand.forecast_vs_actual(features, forest)
    reports = {
        "demand_forecasts": lambda: forecasts,
        "demand_models": lambda: demand.demand_forecast_metrics(forecasts),
    }
    return publish_reports(spark, reports_folder, reports)


def run_delay_analysis(
    spark: SparkSession,
    warehouse_folder: str,
    reports_folder: str,
    forest: Forest = delay.DELAY_FOREST,
) -> Results:
    """Fit the late-delivery random forest, score delivered orders and evaluate on the test set."""
    (orders,) = read_star_tables(Warehouse(spark, warehouse_folder), "orders")
    holdout = delay.delay_model(delay.delay_features(orders), forest)
    reports = {
        "delay_models": holdout.report_metrics,
        "delay_scores": lambda: holdout.scores(delay.FOREST),
        "delay_classes": lambda: report(
            "delay class", holdout.class_report(delay.FOREST)
        ),
        "delay_feature_importance": lambda: holdout.importance(delay.FOREST),
        "delay_examples": lambda: holdout.examples.rows.groupBy(
            "split", "is_late"
        ).count(),
    }
    return publish_reports(spark, reports_folder, reports)


def run_lifetime_value_analysis(
    spark: SparkSession, warehouse_folder: str, reports_folder: str
) -> Results:
    """Compute customer lifetime value (CLV), with per-segment and overall summaries."""
    paid_df = paid_orders(
        *read_star_tables(Warehouse(spark, warehouse_folder), "orders", "payments")
    )
    clv_df = customer_lifetime_value(paid_df)
    reports = {
        "customer_lifetime_value": lambda: clv_df,
        "clv_segments": lambda: clv_segments(clv_df),
        "clv_summary": lambda: clv_summary(clv_df),
    }
    return publish_reports(spark, reports_folder, reports)


def model_summary(
    spark: SparkSession,
    warehouse_folder: str,
    reports_folder: str,
    learners: Mapping[str, Learner] = churn.LEARNERS,
    cross_validate: bool = False,
) -> DataFrame:
    """Run all four analyses concurrently and return their key metrics in a single row.

    Metrics are null for any model with insufficient training data.
    """
    common_args = spark, warehouse_folder, reports_folder
    churn_results, demand_results, delay_results, clv_results = run_concurrently(
        spark,
        lambda: run_churn_analysis(*common_args, learners, cross_validate),
        lambda: run_demand_analysis(*common_args),
        lambda: run_delay_analysis(*common_args),
        lambda: run_lifetime_value_analysis(*common_args),
    )

    def select_as(df: DataFrame, **columns: str) -> DataFrame:
        return df.select(*columns.values()).toDF(*columns)

    best_churn = churn_results["churn_models"].filter("is_best")
    top_feature = churn_results["churn_feature_importance"].filter(
        "importance_rank = 1"
    )
    forest_demand = demand_results["demand_models"].filter(
        col("model") == demand.FOREST
    )
    summary_df = combine_summaries(
        select_as(churn_results["churn_summary"], churn_customers="total_customers"),
        select_as(
            best_churn,
            churn_best_model="model",
            churn_accuracy="accuracy",
            churn_auc="auc",
        ),
        select_as(top_feature, churn_top_feature="feature"),
        demand_results["demand_forecasts"].agg(count("*").alias("demand_months")),
        select_as(forest_demand, demand_mae="mae", demand_r2="r2"),
        delay_results["delay_examples"].agg(
            zeroifnull(F.sum("count")).alias("delay_orders")
        ),
        select_as(
            delay_results["delay_models"], delay_accuracy="accuracy", delay_auc="auc"
        ),
        clv_results["clv_summary"].select("avg_clv"),
    )
    reports = {"model_summary": lambda: report("models", summary_df)}
    return publish_reports(spark, reports_folder, reports)["model_summary"]
