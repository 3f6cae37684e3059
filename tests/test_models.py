"""Full-size tests of the churn, delay and demand models using holdout metrics and NumPy references."""

import numpy as np
import pytest

from tests.helpers import (
    assert_rows_equal,
    run_reference_query,
    reference_least_squares,
    pairwise_auc,
)
from tillwise.cli import get_export_queries
from tillwise.definitions import get_definition_names
from tillwise.jobs.load import load_sources
from tillwise.jobs.models import model_summary
from tillwise.ml import churn, demand, queries
from tillwise.ml.churn import CHURN
from tillwise.ml.delay import DELAY
from tillwise.sources.exports import read_exports
from tillwise.sources.warehouse import Warehouse

CHURN_FEATURES = list(CHURN.features)
PAST_FEATURES = list(demand.LAGGED_FEATURES)


@pytest.fixture(scope="module")
def stored(spark, exports, tmp_path_factory):
    """Run all analyses once on the sample data and return a function that loads results by name."""
    output_dir = tmp_path_factory.mktemp("analyses")
    warehouse = Warehouse(spark, str(output_dir / "warehouse"))
    load_sources(warehouse, read_exports(spark, exports))
    model_summary(spark, warehouse.folder, str(output_dir), cross_validate=True)
    return lambda name: spark.read.parquet(str(output_dir / name)).toPandas()


def get_test_split(df):
    return df[df.split == "test"]


def rmse(actual, forecast):
    return np.sqrt(np.mean((actual - forecast) ** 2))


def test_churn_model_metrics_match_underlying_scores(stored):
    metrics = stored("churn_models").set_index("model")
    folds = stored("churn_folds")
    assert (
        set(metrics.index)
        == set(stored("churn_roc_curves").model)
        == set(churn.LEARNERS)
    )
    for name, scores in stored("churn_scores").groupby("model"):
        actual = metrics.loc[name]
        test_df = get_test_split(scores)
        assert scores.probability.between(0, 1).all()
        assert (scores.prediction == (scores.probability > 0.5)).all()
        assert (actual.train_rows, actual.test_rows) == (
            len(scores) - len(test_df),
            len(test_df),
        )
        assert actual.tp == (test_df.is_churned & test_df.prediction).sum()
        assert actual.accuracy == pytest.approx(
            (test_df.is_churned == test_df.prediction).mean()
        )
        assert actual.auc == pytest.approx(
            pairwise_auc(test_df.is_churned, test_df.probability)
        )
        assert actual.cv_mean == pytest.approx(
            folds[folds.model == name].accuracy.mean()
        )
        assert min(actual.accuracy, actual.auc, actual.cv_mean) >= 0.95
    assert list(metrics.index[metrics.is_best]) == [
        max(churn.LEARNERS, key=metrics.auc.get)
    ]


@pytest.mark.parametrize(("analysis", "task"), [("churn", CHURN), ("delay", DELAY)])
def test_feature_importances_are_ranked_and_sum_to_one(stored, analysis, task):
    ranked = stored(f"{analysis}_feature_importance").sort_values("importance_rank")
    assert set(ranked.feature) == set(task.features)
    assert ranked.importance.is_monotonic_decreasing
    assert ranked.importance.sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "name", ["churn_feature_importance", "delay_feature_importance"]
)
def test_feature_importances_match_between_raw_exports_and_warehouse(
    spark, stored, exports, name
):
    assert_rows_equal(
        get_export_queries()[name](spark, exports), stored(name).itertuples(index=False)
    )


def test_delay_forest_outperforms_estimated_days_baseline(stored, exports):
    features = run_reference_query(exports, "delay_features")
    scores = stored("delay_scores").merge(features, on=["order_id", "is_late"])
    test_df = get_test_split(scores)
    auc = pairwise_auc(test_df.is_late, test_df.probability)
    assert len(scores) == len(features)
    assert auc > pairwise_auc(test_df.is_late, -test_df.estimated_days)
    assert stored("delay_models").auc.item() == pytest.approx(auc)
    assert (
        stored("delay_classes").set_index("label").support["Late"]
        == test_df.is_late.sum()
    )


def test_demand_forecasts_cover_only_last_three_months(stored):
    forecasts = stored("demand_forecasts")
    metrics = stored("demand_models").set_index("model")
    test_df = get_test_split(forecasts)
    train_df = forecasts[forecasts.split == "train"]
    assert len(test_df) == 3
    assert train_df[["linear_forecast", "forest_forecast"]].isna().all(axis=None)
    assert np.allclose(test_df.linear_forecast, test_df.total_orders)
    forest_forecast = test_df.forest_forecast
    assert forest_forecast.between(
        train_df.total_orders.min(), train_df.total_orders.max()
    ).all()
    assert metrics.rmse[demand.FOREST] == pytest.approx(
        rmse(test_df.total_orders, forest_forecast)
    )
    assert list(metrics.index[metrics.is_best]) == [demand.LINEAR]


def test_model_summary_matches_metrics_from_same_run(stored, exports):
    best_churn = stored("churn_models").query("is_best").iloc[0]
    forest_metrics = stored("demand_models").set_index("model").loc[demand.FOREST]
    delay_metrics = stored("delay_models").iloc[0]
    analyses = "churn", "demand", "delay"
    row_counts = {
        name: len(run_reference_query(exports, f"{name}_features")) for name in analyses
    }
    assert list(stored("model_summary").iloc[0]) == [
        *(
            row_counts["churn"],
            best_churn.model,
            best_churn.accuracy,
            best_churn.auc,
            "recency_days",
        ),
        *(row_counts["demand"], forest_metrics.mae, forest_metrics.r2),
        *(row_counts["delay"], delay_metrics.accuracy, delay_metrics.auc),
        pytest.approx(run_reference_query(exports, "clv_summary").avg_clv.item()),
    ]


def test_churn_scores_without_recency_are_equal_for_identical_features(spark, exports):
    scores = queries.churn_scores_without_recency(spark, exports).toPandas()
    scored_df = scores.merge(
        run_reference_query(exports, "churn_features_without_fanout")
    )
    assert scored_df.groupby(CHURN_FEATURES[1:]).probability.nunique().max() == 1
    test_df = get_test_split(scored_df)
    baseline_auc = pairwise_auc(test_df.is_churned, -test_df.frequency)
    assert (
        baseline_auc - 0.05
        < pairwise_auc(test_df.is_churned, test_df.probability)
        < 0.9
    )


def test_open_orders_with_shorter_delivery_estimates_have_higher_delay_risk(
    spark, exports
):
    risks = queries.delay_risk_open_orders(spark, exports).toPandas()
    is_open = "order_status in ('processing', 'invoiced', 'shipped')"
    orders = run_reference_query(exports, "clean_orders").query(is_open)
    required_cols = [
        "order_purchase_timestamp",
        "order_approved_at",
        "order_estimated_delivery_date",
    ]
    assert set(risks.order_id) == set(orders.dropna(subset=required_cols).order_id)
    assert risks.probability.corr(risks.estimated_days) < -0.3


def test_linear_forecast_without_leakage_uses_only_lagged_features(spark, exports):
    features = run_reference_query(exports, "demand_features")
    train_df = features[features.split == "train"]
    test_df = get_test_split(features)
    intercept, weights = reference_least_squares(
        train_df[PAST_FEATURES], train_df.total_orders
    )
    expected = rmse(test_df.total_orders, intercept + test_df[PAST_FEATURES] @ weights)
    actual = (
        queries.demand_metrics_without_leakage(spark, exports)
        .toPandas()
        .set_index("model")
    )
    assert expected > 1 and actual.rmse[demand.LINEAR] == pytest.approx(expected)
    assert list(actual.train_months) == [len(train_df)] * 2


def test_series_forest_outperforms_training_mean_baseline(spark, exports):
    features = run_reference_query(exports, "series_demand_features")
    y_train = features[features.split == "train"].total_orders
    forecasts = queries.series_forest_forecast(spark, exports).toPandas()
    assert len(forecasts) == len(get_test_split(features))
    assert forecasts.forecast.between(y_train.min(), y_train.max()).all()
    assert rmse(forecasts.total_orders, forecasts.forecast) < rmse(
        forecasts.total_orders, y_train.mean()
    )


@pytest.mark.parametrize(
    "name", sorted(set(get_export_queries()) - get_definition_names())
)
def test_empty_input_returns_empty_results(spark, empty_exports, name):
    empty_summary = [(0, None, None, None, None, 0, None, None, 0, None, None, None)]
    expected = empty_summary if name == "model_summary" else []
    assert_rows_equal(get_export_queries()[name](spark, empty_exports), expected)
