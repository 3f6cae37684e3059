"""Tests for model queries on data with skewed keys, null IDs and malformed timestamps."""

import numpy as np
import pytest

from tests.helpers import (
    assert_rows_equal,
    run_reference_query,
    reference_least_squares,
    reference_logistic_fit,
    pairwise_auc,
)
from tillwise.cli import get_export_queries
from tillwise.ml import demand
from tillwise.ml.churn import CHURN

CHURN_FEATURES = list(CHURN.features)
PAST_FEATURES = list(demand.LAGGED_FEATURES)
SERIES = list(demand.SERIES)


@pytest.fixture
def query(spark, odd_exports):
    return lambda name: get_export_queries()[name](spark, odd_exports)


@pytest.fixture
def defined(odd_exports):
    return lambda name: run_reference_query(odd_exports, name)


def get_train_test_splits(df):
    return df[df.split == "train"], df[df.split == "test"]


def standardize_with_train_stats(df):
    train_df, _ = get_train_test_splits(df)
    train_features = train_df[CHURN_FEATURES]
    return (df[CHURN_FEATURES] - train_features.mean()) / train_features.std(ddof=0)


def test_features_are_standardized_with_train_stats_from_shared_split(query, defined):
    actual = query("churn_standardized_features")
    split_df = query("churn_stratified_split").drop("fold")
    assert_rows_equal(actual.select(*split_df.columns), split_df.collect())
    joined_df = actual.toPandas().merge(defined("churn_features"))
    assert len(joined_df) == actual.count()
    assert np.allclose(
        joined_df.filter(like="z_"), standardize_with_train_stats(joined_df)
    )


def test_logistic_scores_match_reference_fit(query, defined):
    scored_df = (
        query("churn_logistic_scores").toPandas().merge(defined("churn_features"))
    )
    scaled = standardize_with_train_stats(scored_df)
    train_mask = scored_df.split == "train"
    weights, _ = reference_logistic_fit(
        scaled[train_mask], scored_df.is_churned[train_mask]
    )
    expected = 1 / (1 + np.exp(-weights[0] - scaled @ weights[1:]))
    assert len(scored_df) > 100 and np.allclose(
        scored_df.probability, expected, atol=1e-3
    )


def test_delay_forest_scores_all_orders_and_generalizes_to_test_split(query, defined):
    scores = query("delay_model")
    features = defined("delay_features")
    assert_rows_equal(
        scores.select("order_id", "is_late"), zip(features.order_id, features.is_late)
    )
    _, test_df = get_train_test_splits(scores.toPandas().merge(features))
    baseline_auc = pairwise_auc(test_df.is_late, -test_df.estimated_days)
    assert pairwise_auc(test_df.is_late, test_df.probability) > baseline_auc - 0.1


def test_forecast_metrics_are_consistent_with_residuals(query):
    train_df, test_df = get_train_test_splits(query("forecast_vs_actual").toPandas())
    variance = np.var(test_df.total_orders.to_numpy())
    expected = []
    for model, column in demand.FORECAST_COLUMNS.items():
        residuals = test_df[column] - test_df.total_orders
        metrics = (
            residuals.abs().mean(),
            np.sqrt((residuals**2).mean()),
            1 - (residuals**2).mean() / variance,
        )
        expected.append(
            (model, len(train_df), 3, variance, *metrics, model == demand.LINEAR)
        )
    assert_rows_equal(query("demand_forecast_metrics"), expected)


def test_linear_series_forecast_matches_numpy(query, defined):
    train_df, test_df = get_train_test_splits(defined("series_demand_features"))
    intercept, weights = reference_least_squares(
        train_df[PAST_FEATURES], train_df.total_orders
    )
    expected = test_df[[*SERIES, "month_num", "total_orders"]].assign(
        forecast=intercept + test_df[PAST_FEATURES] @ weights
    )
    assert_rows_equal(query("series_linear_forecast"), expected.itertuples(index=False))


def test_recursive_forecast_uses_previous_predictions_as_lags(query, defined):
    features = defined("series_demand_features")
    intercept, weights = reference_least_squares(
        features[PAST_FEATURES], features.total_orders
    )
    expected = []
    for series_key, series_df in features.groupby(SERIES):
        latest = series_df.loc[series_df.month_num.idxmax()]
        lags = [latest.total_orders, latest.lag_1, latest.lag_2]
        for step in (1, 2, 3):
            time_features = [
                int(latest.month_num) + step,
                int(latest.month + step - 1) % 12 + 1,
            ]
            lags.insert(0, float(intercept + weights @ [*time_features, *lags[:3]]))
            expected.append((*series_key, step, *time_features, lags[0]))
    assert_rows_equal(query("series_forecast_ahead"), expected)
