"""Churn forecasting with point-in-time features and labels from the period after a cutoff date.

Features use no data from after the cutoff, so recency does not leak the label, and a model trained
at one date can be evaluated or applied at a later one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillwise.functions.times import parse_timestamp
from tillwise.ml import metrics
from tillwise.ml.churn import (
    CHURN,
    ORDER_TOTAL_COLUMNS,
    churn_features,
    customer_features,
    first_purchases,
    with_basket_size,
)
from tillwise.ml.classifiers import Forest, score
from tillwise.ml.examples import MIN_CLASS_SIZE, class_sizes
from tillwise.operators.combine import combine_summaries, union_all
from tillwise.operators.joins import join_null_safe
from tillwise.plans.customers import CHURN_DAYS
from tillwise.plans.orders import with_review_totals
from tillwise.runtime.figures import report
from tillwise.runtime.scratch import materialize
from tillwise.runtime.threads import run_concurrently
from tillwise.schemas import PURCHASED_AT

# Defaults for a dataset that runs through 2018: two cutoffs whose 180-day label windows fall
# within the data, and the day after the last record.
EARLIER_CUTOFF = date(2018, 1, 1)
LATER_CUTOFF = date(2018, 7, 1)
TODAY = date(2019, 1, 1)

# Individual repeat purchases are mostly noise, so each leaf must average over many customers.
OUTLOOK_FOREST = Forest(leaf_rows=50, track_nodes=True)

_REVIEW_COLUMNS = ("order_id", "review_score", "review_creation_date")
_ITEM_COLUMNS = ("order_id", "order_item_id", "product_id")


@dataclass(frozen=True)
class OrderHistory:
    """The full history of ``paid_orders`` and the cleaned reviews and items."""

    paid: DataFrame
    reviews: DataFrame
    items: DataFrame

    def features(self, cutoff: date) -> DataFrame:
        """Compute churn features for customers with a purchase before the start of ``cutoff``."""
        cutoff_ts = _start_of_day(cutoff)
        prior_reviews = self._reviews_before(cutoff_ts)
        prior_orders = self.paid.filter(col(PURCHASED_AT) < cutoff_ts)
        return churn_features(
            prior_orders, prior_reviews, self.items, as_of=cutoff_ts
        ).drop(CHURN.label)

    def examples(self, cutoff: date, days: int = CHURN_DAYS) -> DataFrame:
        """Return ``features`` plus ``is_churned``: no purchase in the ``days`` from ``cutoff``."""
        purchase_ts = col(PURCHASED_AT)
        end_ts = _start_of_day(cutoff + timedelta(days))
        window_orders = self.paid.filter(
            (purchase_ts >= _start_of_day(cutoff)) & (purchase_ts < end_ts)
        )
        active = (
            window_orders.select(CHURN.key).distinct().withColumn(CHURN.label, lit(0))
        )
        labelled = join_null_safe(self.features(cutoff), active, [CHURN.key], "left")
        return materialize(labelled.fillna({CHURN.label: 1}))

    def stored(self) -> OrderHistory:
        """Materialize the cutoff-independent feature inputs for reuse across cutoffs."""
        reviews, items = run_concurrently(
            self.paid.sparkSession,
            lambda: materialize(self.reviews.select(*_REVIEW_COLUMNS)),
            lambda: materialize(self.items.select(*_ITEM_COLUMNS)),
        )
        orders = materialize(
            with_basket_size(self.paid.select(*ORDER_TOTAL_COLUMNS), items)
        )
        return _MaterializedHistory(
            orders, reviews, items, materialize(first_purchases(orders, items))
        )

    def _reviews_before(self, cutoff_ts: Column) -> DataFrame:
        return self.reviews.filter(parse_timestamp("review_creation_date") < cutoff_ts)


@dataclass(frozen=True)
class _MaterializedHistory(OrderHistory):
    """History with precomputed basket sizes and ``first_purchases``, to avoid rescanning items."""

    products: DataFrame

    def features(self, cutoff: date) -> DataFrame:
        cutoff_ts = _start_of_day(cutoff)
        before_cutoff = col(PURCHASED_AT) < cutoff_ts
        orders = with_review_totals(
            self.paid.filter(before_cutoff), self._reviews_before(cutoff_ts)
        )
        products = self.products.filter(before_cutoff)
        return customer_features(orders, products, as_of=cutoff_ts).drop(CHURN.label)


def fit_outlook(
    train_df: DataFrame, forest: Forest = OUTLOOK_FOREST
) -> PipelineModel | None:
    """Fit the random forest, or return None if either class has too few examples."""
    can_train = min(class_sizes(train_df, CHURN.label)) >= MIN_CLASS_SIZE
    return forest.fit(train_df, CHURN) if can_train else None


def churn_backtest(
    history: OrderHistory,
    train_cutoff: date = EARLIER_CUTOFF,
    test_cutoff: date = LATER_CUTOFF,
    forest: Forest = OUTLOOK_FOREST,
) -> DataFrame:
    """Fit a random forest at ``train_cutoff`` and score the examples at both cutoffs.

    ``probability`` is null if either class has too few training examples. Otherwise, accuracy and
    ROC AUC at ``test_cutoff`` are logged.
    """
    history = history.stored()

    def build_split(split: str, cutoff: date) -> DataFrame:
        id_cols = lit(cutoff).alias("cutoff"), CHURN.key, lit(split).alias("split")
        return history.examples(cutoff).select(*id_cols, *CHURN.features, CHURN.label)

    train_df, test_df = run_concurrently(
        history.paid.sparkSession,
        lambda: build_split("train", train_cutoff),
        lambda: build_split("test", test_cutoff),
    )
    combined_df = union_all([train_df, test_df])
    model = fit_outlook(train_df, forest)
    if model is None:
        return combined_df.withColumn("probability", lit(None).cast("double"))

    scored = materialize(score(model, combined_df))
    test_predictions = scored.filter("split = 'test'")
    outcomes = metrics.outcome_counts(test_predictions, CHURN.label, "prediction")
    auc_df = metrics.roc_auc(test_predictions, CHURN.label, "probability").select("auc")
    report("churn backtest", combine_summaries(outcomes, auc_df))
    return scored.drop("prediction")


def _start_of_day(day: date) -> Column:
    return lit(day.isoformat()).cast("timestamp_ntz")
