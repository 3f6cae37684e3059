"""Customer churn labels, features and model comparison.

``CHURN`` has target leakage: recency is a feature and also defines the label, so its near-perfect
scores only show that training works. ``CHURN_WITHOUT_RECENCY`` avoids this by dropping the feature,
while ``churn_outlook`` uses recency without leakage.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from tillwise.functions.arithmetic import (
    percentage,
    round_money,
    rounded_ratio,
    weighted_sum,
    to_wide_decimal,
)
from tillwise.functions.times import elapsed_days
from tillwise.ml.classifiers import Boosting, Forest, Learner, Logistic
from tillwise.ml.evaluation import HoldoutResult, cross_validate, fit_holdout
from tillwise.ml.examples import SplitDataset, ClassificationTask
from tillwise.ml.metrics import OUTCOMES
from tillwise.operators.combine import union_all
from tillwise.operators.joins import join_to_one
from tillwise.operators.quantiles import fill_median
from tillwise.plans.customers import CHURN_DAYS, customer_activity, has_churned, recency
from tillwise.plans.orders import with_review_totals
from tillwise.runtime.figures import report
from tillwise.runtime.scratch import materialize
from tillwise.runtime.threads import run_concurrently
from tillwise.schemas import PURCHASED_AT

CHURN = ClassificationTask(
    key="customer_id",
    label="is_churned",
    features=(
        "recency_days",
        "frequency",
        "monetary",
        "avg_order_value",
        "avg_review_score",
        "unique_products",
    ),
    class_names=("Active", "Churned"),
)
CHURN_WITHOUT_RECENCY = replace(CHURN, features=CHURN.features[1:])

# The ``paid_orders`` columns required to compute the features.
ORDER_TOTAL_COLUMNS = ("order_id", "customer_id", PURCHASED_AT, "payments", "paid")

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"
LEARNERS: Mapping[str, Learner] = {
    LOGISTIC: Logistic(),
    FOREST: Forest(),
    BOOSTING: Boosting(),
}


def churn_labels(paid_orders: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Set ``is_churned`` for customers inactive for over ``days`` as of the latest purchase overall."""
    customers = materialize(
        customer_activity(paid_orders).select("customer_id", "last_purchase")
    )
    return customers.select(
        "customer_id", has_churned(recency(customers), days).alias(CHURN.label)
    )


def churn_summary(labels: DataFrame) -> DataFrame:
    """Return one row with total, churned and active customer counts and the churn percentage."""
    churned = count_if(col(CHURN.label) == 1)
    return labels.agg(
        count("*").alias("total_customers"),
        churned.alias("churned"),
        (count("*") - churned).alias("active"),
        percentage(churned, count("*")).alias("churn_pct"),
    )


def with_basket_size(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``basket``: the order's item count, or 1 if it has none, matching left join fan-out."""
    basket_sizes = items.groupBy("order_id").agg(count("*").alias("basket"))
    return orders.join(basket_sizes, "order_id", "left").fillna({"basket": 1})


def first_purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the customer id and first purchase time for each (customer, product) pair."""
    order_items = items.select("order_id", "order_item_id", "product_id")
    buyers = orders.select("order_id", "customer_id", PURCHASED_AT)
    return (
        join_to_one(
            order_items.filter(isnotnull("product_id")),
            buyers,
            "order_id",
            order_items.columns,
        )
        .groupBy("customer_id", "product_id")
        .agg(F.min(PURCHASED_AT).alias(PURCHASED_AT))
        .drop("product_id")
    )


def _aggregate_by_customer(
    orders: DataFrame, products: DataFrame, fanout: bool
) -> DataFrame:
    product_counts = products.groupBy("customer_id").agg(count("*").alias("products"))

    payment_weight = review_weight = lit(1)
    if fanout:
        basket = to_wide_decimal("basket")
        payment_weight = basket * col("review_rows")
        review_weight = basket * col("payments")

    total_paid = weighted_sum("paid", payment_weight)
    payment_count = weighted_sum("payments", payment_weight)
    score_sum = weighted_sum("score_sum", review_weight)
    score_count = weighted_sum("scores", review_weight)
    return (
        union_all([orders, product_counts])
        .groupBy("customer_id")
        .agg(
            F.max(PURCHASED_AT).alias("last_purchase"),
            count("order_id").alias("frequency"),
            round_money(total_paid).alias("monetary"),
            rounded_ratio(total_paid, payment_count).alias("avg_order_value"),
            rounded_ratio(score_sum, score_count).alias("avg_review_score"),
            F.max("products").alias("unique_products"),
        )
    )


def churn_features(
    paid_orders: DataFrame,
    reviews: DataFrame,
    items: DataFrame,
    *,
    fanout: bool = True,
    days: int = CHURN_DAYS,
    review_fill: Literal["median", "zero"] = "median",
    as_of: Column | None = None,
) -> DataFrame:
    """Compute the six features and the label for every customer in ``paid_orders``.

    With ``fanout``, sums and means cover every combination of an order's payments, reviews and
    items, so large baskets inflate spending; without it, each payment and review counts once. The
    fan-out is never materialized: each order's sums are weighted by the other tables' row counts.
    Missing review scores are imputed with the median across customers or 0, per ``review_fill``.
    Recency is measured at ``as_of``, which defaults to the latest purchase.
    """
    with_reviews = with_review_totals(paid_orders.select(*ORDER_TOTAL_COLUMNS), reviews)
    orders = materialize(
        with_basket_size(with_reviews, items) if fanout else with_reviews
    )
    products = first_purchases(orders, items)
    return customer_features(
        orders, products, fanout=fanout, days=days, review_fill=review_fill, as_of=as_of
    )


def customer_features(
    orders: DataFrame,
    products: DataFrame,
    *,
    fanout: bool = True,
    days: int = CHURN_DAYS,
    review_fill: Literal["median", "zero"] = "median",
    as_of: Column | None = None,
) -> DataFrame:
    """Compute ``churn_features`` from precomputed inputs.

    ``orders`` includes review totals and basket size; ``products`` comes from ``first_purchases``.
    """
    customers = materialize(_aggregate_by_customer(orders, products, fanout))
    imputed = (
        fill_median(customers, ["avg_review_score"])
        if review_fill == "median"
        else customers
    )
    recency_days = (
        recency(customers) if as_of is None else elapsed_days("last_purchase", as_of)
    )
    return (
        imputed.withColumn("recency_days", recency_days)
        .fillna(0, list(CHURN.features))
        .select(
            CHURN.key,
            *CHURN.features,
            has_churned("recency_days", days).alias(CHURN.label),
        )
    )


def churn_cross_validation(
    dataset: SplitDataset, learners: Mapping[str, Learner] = LEARNERS
) -> DataFrame:
    """Return each model's accuracy per fold, using unscaled features for all models."""
    unscaled_learners = {
        name: (
            replace(learner, scaled=False) if isinstance(learner, Logistic) else learner
        )
        for name, learner in learners.items()
    }
    column_renames = {
        "total_positives": "total_churned",
        "fold_positives": "fold_churned",
    }
    return cross_validate(dataset, unscaled_learners).withColumnsRenamed(column_renames)


class ModelComparison(NamedTuple):
    """The fitted models, their accuracy per fold, and one row of metrics each in ``figures``."""

    holdout: HoldoutResult
    folds: DataFrame
    figures: DataFrame


def compare_churn_models(
    dataset: SplitDataset, learners: Mapping[str, Learner] = LEARNERS
) -> ModelComparison:
    """Evaluate and cross-validate the models on the same split, and select the best by ROC AUC."""
    holdout, folds = run_concurrently(
        dataset.rows.sparkSession,
        lambda: fit_holdout(dataset, learners),
        lambda: churn_cross_validation(dataset, learners),
    )
    test_count = sum(map(col, OUTCOMES))
    metrics_df = (
        holdout.report_metrics()
        .join(folds.filter("fold = 1").select("model", "cv_mean", "cv_std"), "model")
        .select(
            "model",
            (sum(dataset.class_sizes) - test_count).alias("train_rows"),
            test_count.alias("test_rows"),
            (col("fn") + col("tp")).alias("test_churned"),
            *OUTCOMES,
            "accuracy",
            "auc",
            "cv_mean",
            "cv_std",
            "is_best",
        )
    )
    return ModelComparison(holdout, folds, report("churn model", metrics_df))
