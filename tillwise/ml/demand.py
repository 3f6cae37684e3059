"""Demand forecasting: monthly delivered orders, marketplace-wide and by state and category.

The marketplace rolling mean includes the month being forecast. This target leakage makes the linear
fit exact but not predictive; pass ``leakage=False`` to avoid it. The state and category series use
only prior months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    month,
    struct,
    when,
    year,
)

from tillwise.functions.times import month_index
from tillwise.ml.metrics import flag_best_model, regression_metrics
from tillwise.ml.regressors import LinearModel, RegressionForest, fit_least_squares
from tillwise.operators.combine import attach_scalar
from tillwise.operators.joins import join_to_one
from tillwise.operators.series import lag_features, rolling_mean, time_holdout
from tillwise.plans.orders import is_delivered, order_categories
from tillwise.runtime.figures import report
from tillwise.runtime.scratch import materialize
from tillwise.schemas import PURCHASED_AT

TARGET = "total_orders"
LAGS = ("lag_1", "lag_2", "lag_3")
HOLDOUT_MONTHS = 3
SERIES = ("customer_state", "product_category_name")

LAGGED_FEATURES = ("month_num", "month", *LAGS)
MARKETPLACE_FEATURES = (*LAGGED_FEATURES, "rolling_mean_3")

LINEAR = "Linear Regression"
FOREST = "Random Forest"
# Maps each model to its forecast column in ``forecast_vs_actual``.
FORECAST_COLUMNS = {LINEAR: "linear_forecast", FOREST: "forest_forecast"}

_TRAIN = "split = 'train'"
_TEST = "split = 'test'"


def _select_order_months(orders: DataFrame) -> DataFrame:
    return orders.filter(is_delivered() & isnotnull(PURCHASED_AT)).select(
        "order_id",
        "customer_id",
        year(PURCHASED_AT).alias("year"),
        month(PURCHASED_AT).alias("month"),
    )


def _with_month_index(counts: DataFrame) -> DataFrame:
    first_year = counts.agg(F.min("year")).scalar()
    return counts.withColumn("month_num", month_index("year", "month", first_year))


def _with_lag_features(
    demand: DataFrame, mean_col: str, leakage: bool, by: Sequence[str]
) -> DataFrame:
    """Add the lag, rolling mean and split columns, and drop months with a null lag."""
    return (
        lag_features(demand, TARGET, "month_num", len(LAGS), by)
        .withColumn(mean_col, rolling_mean(TARGET, "month_num", len(LAGS), by, leakage))
        .dropna(subset=list(LAGS))
        .withColumn("split", time_holdout("month_num", HOLDOUT_MONTHS, by))
    )


def monthly_demand(orders: DataFrame, min_orders: int = 10) -> DataFrame:
    """Return months with more than ``min_orders`` delivered orders, indexed from the first year."""
    counts = (
        _select_order_months(orders)
        .groupBy("year", "month")
        .agg(count("order_id").alias(TARGET))
    )
    return (
        _with_month_index(counts)
        .filter(col(TARGET) > min_orders)
        .select("month_num", "year", "month", TARGET)
    )


def demand_features(demand: DataFrame, leakage: bool = True) -> DataFrame:
    """Add three lags and a three-month mean to ``monthly_demand``, and hold out the last months."""
    return _with_lag_features(demand, "rolling_mean_3", leakage, by=())


def _linear_forecast(
    train_df: DataFrame, df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    return _predict(fit_least_squares(train_df, feature_cols, TARGET), df)


def _predict(model: LinearModel | None, df: DataFrame) -> DataFrame:
    return df.withColumn(
        "forecast", model.prediction() if model else lit(None).cast("double")
    )


def _forest_forecast(
    train_df: DataFrame,
    df: DataFrame,
    feature_cols: Sequence[str],
    forest: RegressionForest,
) -> DataFrame:
    model = forest.fit(train_df, feature_cols, TARGET)
    if model is None:
        return _predict(None, df)
    return model.transform(df).select(*df.columns, col("prediction").alias("forecast"))


def forecast_vs_actual(
    features: DataFrame, forest: RegressionForest = RegressionForest()
) -> DataFrame:
    """Return actual demand with linear and random forest forecasts for the holdout months."""
    dataset = materialize(features)
    train_df = dataset.filter(_TRAIN)
    test_forecast = when(expr(_TEST), col("forecast"))

    linear_df = _linear_forecast(train_df, dataset, MARKETPLACE_FEATURES)
    linear_df = linear_df.withColumn("linear_forecast", test_forecast).drop("forecast")
    return _forest_forecast(train_df, linear_df, MARKETPLACE_FEATURES, forest).select(
        "month_num",
        TARGET,
        "split",
        "linear_forecast",
        test_forecast.alias("forest_forecast"),
    )


def demand_forecast_metrics(forecasts: DataFrame) -> DataFrame:
    """Log and return each model's holdout error metrics, flagging the lowest MAE as best."""
    renamed = forecasts.select(
        TARGET, *(col(c).alias(n) for n, c in FORECAST_COLUMNS.items())
    )
    unpivoted = renamed.unpivot(TARGET, None, "model", "forecast")
    errors = regression_metrics(unpivoted, TARGET, "forecast", ["model"])
    train_count = forecasts.filter(_TRAIN).agg(count("*").alias("train_months"))
    metrics_df = attach_scalar(errors, train_count).select(
        "model",
        "train_months",
        col("rows").alias("test_months"),
        "actual_variance",
        "mae",
        "rmse",
        "r2",
    )
    return report(
        "demand forecast",
        flag_best_model(metrics_df, asc("mae"), list(FORECAST_COLUMNS)),
    )


def series_demand_features(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Count monthly orders by state and category, and add lags, their mean and a holdout split."""
    states = customers.select("customer_id", "customer_state").dropna()
    with_state = join_to_one(
        _select_order_months(orders), states, "customer_id", ["order_id"]
    )
    counts = materialize(
        order_categories(items, products)
        .join(with_state, "order_id")
        .groupBy(*SERIES, "year", "month")
        .agg(count("*").alias(TARGET))
    )
    demand = _with_month_index(counts).select(*SERIES, "month_num", "month", TARGET)
    return _with_lag_features(demand, "prior_mean_3", leakage=False, by=SERIES)


def _log_forecast_metrics(forecasts: DataFrame, title: str) -> DataFrame:
    valid_df = forecasts.select(*SERIES, "month_num", TARGET, "forecast").dropna(
        subset="forecast"
    )
    report(title, regression_metrics(valid_df, TARGET, "forecast"))
    return valid_df


def series_linear_forecast(features: DataFrame) -> DataFrame:
    """Forecast each series' holdout months with one global linear model, and log error metrics."""
    dataset = materialize(features)
    forecasts = _linear_forecast(
        dataset.filter(_TRAIN), dataset.filter(_TEST), LAGGED_FEATURES
    )
    return _log_forecast_metrics(forecasts, "linear series forecast")


def series_forest_forecast(
    features: DataFrame, forest: RegressionForest = RegressionForest()
) -> DataFrame:
    """Forecast each series' holdout months with one global random forest, and log error metrics."""
    dataset = materialize(features)
    feature_cols = (*LAGGED_FEATURES, "prior_mean_3")
    forecasts = _forest_forecast(
        dataset.filter(_TRAIN), dataset.filter(_TEST), feature_cols, forest
    )
    return _log_forecast_metrics(forecasts, "forest series forecast")


def series_forecast_ahead(features: DataFrame, steps: int = 3) -> DataFrame:
    """Recursively forecast each series ``steps`` months ahead, feeding forecasts back as lags.

    One linear model is fitted on all months. The steps are chained projections of each series'
    latest row, so a longer horizon adds no shuffle.
    """
    dataset = materialize(features)
    model = fit_least_squares(dataset, LAGGED_FEATURES, TARGET)
    state_struct = struct(*LAGGED_FEATURES, col(TARGET).alias("forecast"))
    state = dataset.groupBy(*SERIES).agg(
        max_by(state_struct, "month_num").alias("last")
    )
    state = state.select(*SERIES, "last.*")

    next_month_cols = {
        "month_num": col("month_num") + 1,
        "month": col("month") % 12 + 1,
        **{lag: col(source_col) for lag, source_col in zip(LAGS, ("forecast", *LAGS))},
    }
    step_cols = {f"step_{step}": step for step in range(1, steps + 1)}
    for name, step in step_cols.items():
        result = struct(lit(step).alias("step"), "month_num", "month", "forecast")
        state = _predict(model, state.withColumns(next_month_cols)).withColumn(
            name, result
        )
    return state.select(*SERIES, inline(array(*step_cols)))
