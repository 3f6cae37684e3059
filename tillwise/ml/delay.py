"""Late delivery prediction from features available at payment approval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.functions.columns import flag
from tillwise.functions.times import (
    calendar_parts,
    elapsed_days,
    elapsed_hours,
    elapsed_seconds,
    fractional_days,
)
from tillwise.ml import metrics
from tillwise.ml.classifiers import Forest, score
from tillwise.ml.evaluation import HoldoutResult, fit_holdout
from tillwise.ml.examples import (
    MIN_CLASS_SIZE,
    ClassificationTask,
    class_sizes,
    stratified_split,
)
from tillwise.operators.joins import join_to_one
from tillwise.plans.orders import is_delivered, is_late
from tillwise.runtime.figures import create_small_dataframe
from tillwise.runtime.scratch import materialize
from tillwise.schemas import APPROVED_AT, DELIVERED_AT, PROMISED_AT, PURCHASED_AT

DELAY = ClassificationTask(
    key="order_id",
    label="is_late",
    features=(
        "approval_hours",
        "estimated_days",
        "purchase_hour",
        "purchase_month",
        "purchase_dayofweek",
    ),
    class_names=("On Time", "Late"),
)

FOREST = "Random Forest"
# The label is noisy: depth 10 takes twice as long and does not improve ranking on the holdout set.
DELAY_FOREST = Forest(depth=8, track_nodes=True)
# Statuses of orders that are still in progress.
OPEN_STATUSES = ("processing", "invoiced", "shipped")
# The baseline predicts a late delivery when the estimate is at most this many days.
SHORT_ESTIMATE_DAYS = 14


def _with_features(orders: DataFrame) -> DataFrame:
    """Drop orders missing a required timestamp, then add the features and label."""
    return orders.dropna(subset=[PURCHASED_AT, APPROVED_AT, PROMISED_AT]).withColumns(
        {
            "approval_hours": elapsed_hours(PURCHASED_AT, APPROVED_AT),
            "estimated_days": elapsed_days(PURCHASED_AT, PROMISED_AT),
            **calendar_parts(PURCHASED_AT, "purchase_"),
            DELAY.label: is_late(),
        }
    )


def delay_features(orders: DataFrame) -> DataFrame:
    """Return features and labels for delivered orders. A null delivery time counts as on time."""
    return _with_features(orders.filter(is_delivered())).select(
        DELAY.key, *DELAY.features, DELAY.label
    )


def delay_model(features: DataFrame, forest: Forest = DELAY_FOREST) -> HoldoutResult:
    """Fit the forest on a stratified training split, and score every order."""
    return fit_holdout(stratified_split(features, DELAY), {FOREST: forest})


def delay_risk_open_orders(
    orders: DataFrame, forest: Forest = DELAY_FOREST
) -> DataFrame:
    """Predict each open order's probability of delay with a forest fitted on all delivered ones."""
    is_open = col("order_status").isin(*OPEN_STATUSES)
    features = _with_features(orders.filter(is_delivered() | is_open))
    dataset = materialize(
        features.select(DELAY.key, "order_status", *DELAY.features, DELAY.label)
    )

    train_df = dataset.filter(is_delivered())
    can_train = min(class_sizes(train_df, DELAY.label)) >= MIN_CLASS_SIZE
    model = forest.fit(train_df, DELAY) if can_train else None
    return score(model, dataset.filter(is_open).drop(DELAY.label)).drop("prediction")


def delay_roc_curve(orders: DataFrame) -> DataFrame:
    """Compute the ROC curve for approval time, in seconds, as a predictor of late delivery."""
    scored = _with_features(orders.filter(is_delivered())).withColumn(
        "seconds", elapsed_seconds(PURCHASED_AT, APPROVED_AT)
    )
    curve = metrics.roc_curve(scored, DELAY.label, "seconds")
    return curve.withColumnRenamed("threshold", "threshold_seconds")


def delay_feature_auc(features: DataFrame) -> DataFrame:
    """Compute each feature's univariate ROC AUC, as a baseline that a model should beat."""
    unpivoted = features.unpivot(DELAY.label, list(DELAY.features), "feature", "value")
    auc_df = metrics.roc_auc(unpivoted, DELAY.label, "value", ["feature"])
    feature_names = create_small_dataframe(
        features.sparkSession, zip(DELAY.features), "feature string"
    )
    return feature_names.join(auc_df, "feature", "left").fillna(
        0, ["positives", "negatives"]
    )


def short_promise_rule(
    features: DataFrame, days: int = SHORT_ESTIMATE_DAYS
) -> DataFrame:
    """Add a baseline ``prediction``: late if the delivery estimate is at most ``days``."""
    return features.withColumn("prediction", flag(col("estimated_days") <= days))


def delivery_estimate_errors(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute error metrics for estimated versus actual delivery days, per customer state."""
    durations = orders.filter(is_delivered()).select(
        "order_id",
        "customer_id",
        fractional_days(PURCHASED_AT, DELIVERED_AT).alias("actual"),
        fractional_days(PURCHASED_AT, PROMISED_AT).alias("promised"),
    )
    states = customers.select("customer_id", "customer_state")
    with_state = join_to_one(durations, states, "customer_id", ["order_id"])
    errors = metrics.regression_metrics(
        with_state, "actual", "promised", ["customer_state"]
    )
    return errors.select(
        "customer_state", col("rows").alias("total_orders"), "mae", "rmse", "r2"
    )
