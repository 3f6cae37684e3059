"""Feature, model and evaluation queries that run directly on a folder of raw Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.ml import churn, churn_outlook, delay, demand, metrics
from tillwise.ml.churn import CHURN, CHURN_WITHOUT_RECENCY
from tillwise.ml.delay import DELAY
from tillwise.ml.evaluation import fit_holdout, fit_on_train_split
from tillwise.ml.examples import SplitDataset, ZScoreScaler, stratified_split
from tillwise.ml.fitting import feature_importance
from tillwise.plans.cleaning import categorize_products, load_cleaned
from tillwise.plans.orders import paid_orders
from tillwise.sources.exports import read_export


def _load_paid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return paid_orders(*load_cleaned(spark, folder, "orders", "payments"))


def _load_churn_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        _load_paid_orders(spark, folder),
        *load_cleaned(spark, folder, "reviews", "order_items"),
    ]


def _load_churn_labels(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_labels(_load_paid_orders(spark, folder))


def _load_churn_dataset(spark: SparkSession, folder: str) -> SplitDataset:
    return stratified_split(churn_features(spark, folder), CHURN)


def _churn_scores(dataset: SplitDataset, model: str) -> DataFrame:
    holdout = fit_holdout(dataset, {model: churn.LEARNERS[model]})
    holdout.report_metrics()
    return holdout.scores(model)


def churn_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return six features and the 180-day churn label per customer."""
    return churn.churn_features(*_load_churn_inputs(spark, folder))


def churn_features_without_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Return churn features without join fan-out, counting each payment and review once."""
    return churn.churn_features(*_load_churn_inputs(spark, folder), fanout=False)


def churn_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest churn at the start and middle of 2018, with a forest fitted on the first cutoff."""
    return churn_outlook.churn_backtest(
        churn_outlook.OrderHistory(*_load_churn_inputs(spark, folder))
    )


def churn_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers with no purchase for more than 180 days."""
    return churn.churn_summary(_load_churn_labels(spark, folder))


def churn_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign customers to an 80/20 train/test split and five folds, stratified by churn label."""
    return stratified_split(_load_churn_labels(spark, folder), CHURN).rows


def churn_standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return churn features as z-scores, with the scaler fitted on the training split only."""
    dataset = _load_churn_dataset(spark, folder)
    scaler = ZScoreScaler.fit(dataset.training, CHURN.features)
    scaled_df = scaler.stage().transform(dataset.rows)
    return scaled_df.select(CHURN.key, CHURN.label, "split", *scaler.outputs)


def churn_logistic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict churn probability per customer with logistic regression and log test metrics."""
    return _churn_scores(_load_churn_dataset(spark, folder), churn.LOGISTIC)


def churn_forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict churn probability per customer with a random forest and log test metrics."""
    return _churn_scores(_load_churn_dataset(spark, folder), churn.FOREST)


def churn_boosted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict churn probability per customer with gradient-boosted trees and log test metrics."""
    return _churn_scores(_load_churn_dataset(spark, folder), churn.BOOSTING)


def churn_scores_without_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Predict churn probability with a random forest, excluding recency to avoid label leakage."""
    features_df = churn_features_without_fanout(spark, folder)
    return _churn_scores(
        stratified_split(features_df, CHURN_WITHOUT_RECENCY), churn.FOREST
    )


def churn_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return ranked feature importances for the churn random forest."""
    forest = fit_on_train_split(
        _load_churn_dataset(spark, folder), churn.LEARNERS[churn.FOREST]
    )
    return feature_importance(spark, forest)


def churn_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accuracy of the three churn classifiers on each of five stratified folds."""
    return churn.churn_cross_validation(_load_churn_dataset(spark, folder))


def delay_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return five features and the late-delivery label per delivered order."""
    return delay.delay_features(*load_cleaned(spark, folder, "orders"))


def delay_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return ranked feature importances for the late-delivery random forest."""
    dataset = stratified_split(delay_features(spark, folder), DELAY)
    return feature_importance(spark, fit_on_train_split(dataset, delay.DELAY_FOREST))


def delay_risk_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of late delivery for each open order."""
    return delay.delay_risk_open_orders(*load_cleaned(spark, folder, "orders"))


def delay_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ROC curve of approval delay as a predictor of late delivery."""
    return delay.delay_roc_curve(*load_cleaned(spark, folder, "orders"))


def delay_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the univariate ROC AUC of each delay feature."""
    return delay.delay_feature_auc(delay_features(spark, folder))


def delay_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confusion matrix for the rule that flags short delivery estimates as late."""
    predictions_df = delay.short_promise_rule(delay_features(spark, folder))
    return metrics.confusion_matrix(
        predictions_df, DELAY.label, "prediction", "total_orders"
    )


def delay_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return precision, recall, F1 and accuracy for the short delivery estimate rule."""
    predictions_df = delay.short_promise_rule(delay_features(spark, folder))
    return metrics.classification_report(
        predictions_df, DELAY.label, "prediction", DELAY.class_names
    )


def delivery_estimate_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return error metrics for the estimated delivery time per customer state."""
    return delay.delivery_estimate_errors(
        *load_cleaned(spark, folder, "orders", "customers")
    )


def monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count delivered orders per month, excluding low-volume months."""
    return demand.monthly_demand(*load_cleaned(spark, folder, "orders"))


def demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly demand with three lags, a rolling mean and the last three months held out."""
    return demand.demand_features(monthly_demand(spark, folder))


def demand_forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return error metrics for the linear and random forest forecasts on the holdout months."""
    return demand.demand_forecast_metrics(
        demand.forecast_vs_actual(demand_features(spark, folder))
    )


def demand_metrics_without_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Return error metrics for both forecasts, using features that exclude the target month."""
    features_df = demand.demand_features(monthly_demand(spark, folder), leakage=False)
    return demand.demand_forecast_metrics(demand.forecast_vs_actual(features_df))


def series_demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly demand per state and category, with lag features and a holdout split."""
    tables = load_cleaned(spark, folder, "orders", "customers", "order_items")
    products_df = categorize_products(read_export(spark, folder, "products"))
    return demand.series_demand_features(*tables, products_df)


def series_linear_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast holdout demand per state and category with a single linear model."""
    return demand.series_linear_forecast(series_demand_features(spark, folder))


def series_forest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast holdout demand per state and category with a single random forest regressor."""
    return demand.series_forest_forecast(series_demand_features(spark, folder))


def series_forecast_ahead(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast demand per state and category for the three months after each series ends."""
    return demand.series_forecast_ahead(series_demand_features(spark, folder))
