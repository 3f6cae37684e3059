"""Tests for splitting, scaling and model fitting on small datasets with known results."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.helpers import (
    assert_rows_equal,
    reference_least_squares,
    measure_shuffle_bytes,
    create_wide_df,
)
from tillwise.ml.evaluation import cross_validate
from tillwise.ml.examples import (
    ZScoreScaler,
    ClassificationTask,
    class_sizes,
    stratified_sample,
    stratified_split,
)
from tillwise.ml.logistic import minimise_log_loss
from tillwise.ml.regressors import RegressionForest, fit_least_squares
from tillwise.runtime.figures import create_small_dataframe

TASK = ClassificationTask("id", "y", ("signal", "noise", "constant"), ("no", "yes"))


@pytest.fixture(scope="module")
def rows(spark):
    """Return a dataset labelled by whether ``signal`` exceeds 0.5. One row has a null id."""
    rng = np.random.default_rng(6)
    values = [
        (f"r{i}" if i else None, int(signal > 0.5), signal, noise * 1e6, 0.1)
        for i, (signal, noise) in enumerate(rng.normal(size=(603, 2)).tolist())
    ]
    schema = "id string, y int, signal double, noise double, constant double"
    return create_small_dataframe(spark, values, schema)


@pytest.fixture(scope="module")
def examples(rows):
    return stratified_split(rows, TASK)


def test_split_and_folds_preserve_class_proportions(examples):
    for label, class_df in examples.rows.toPandas().groupby("y"):
        assert len(class_df) == examples.class_sizes[label]
        assert (class_df.split == "test").sum() == round(0.2 * len(class_df))
        fold_sizes = Counter(class_df.fold)
        assert set(fold_sizes) == {1, 2, 3, 4, 5}
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


@pytest.mark.usefixtures("as_if_large")
def test_split_depends_on_seed_but_not_partitioning(rows, examples):
    assert_rows_equal(
        stratified_split(rows.repartition(7), TASK).rows, examples.rows.collect()
    )
    assert (
        stratified_split(rows, TASK, seed=1)
        .training.subtract(examples.training)
        .count()
        > 100
    )


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_features(spark):
    schema = "a int, b double"
    scaler = ZScoreScaler.fit(
        create_small_dataframe(spark, [(-1, 1e-7), (-5, 1e-7)], schema), ["a", "b"]
    )
    scaled = scaler.stage().transform(
        create_small_dataframe(spark, [(3, 2 + 1e-7)], schema)
    )
    assert_rows_equal(scaled.select(*scaler.outputs), [(3.0, 2.0)])


@pytest.mark.parametrize(
    ("label", "taken"),
    [("id % 4 = 0", (3_000, 1_000)), ("id = 7", (3_999, 1)), ("id >= 0", (0, 4_000))],
)
def test_stratified_sample_selects_lowest_hashes_without_global_sort(
    spark, tmp_path, label, taken
):
    df = create_wide_df(spark, tmp_path / "rows", 20_000).withColumn(
        "y", expr(f"int({label})")
    )
    ordered = (
        df.orderBy(expr("xxhash64('sample', 42, id)")).select("id", "y").toPandas()
    )
    expected = [
        key for y in (0, 1) for key in ordered.id[ordered.y == y].head(taken[y])
    ]

    def assert_sample_ids():
        sample_df, _ = stratified_sample(df, TASK, 4_000)
        assert sorted(sample_df.toPandas().id) == sorted(expected)

    assert measure_shuffle_bytes(spark, assert_sample_ids) < 20 * 20_000


def test_logistic_iterations_reuse_codegen_cache_when_weights_change(spark, examples):
    compilation_metric = (
        spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    )
    low_penalty_fit = minimise_log_loss(
        examples.rows, "y", ["signal"], [0.1], 100, 1e-9
    )
    compilations_before = compilation_metric.getCount()
    high_penalty_fit = minimise_log_loss(
        examples.rows, "y", ["signal"], [1.0], 100, 1e-9
    )
    assert compilation_metric.getCount() == compilations_before
    assert 0 < high_penalty_fit.weights[1] < low_penalty_fit.weights[1]


def regression_cases():
    rng = np.random.default_rng(7)
    a, b, c, noise = rng.normal(size=(4, 40))
    return {
        "unique": np.c_[a, b, c, a - 2 * b + noise],
        "collinear": np.c_[a, 50 * b, 3 * a + b, a + noise],
        "constant feature": np.c_[a, np.full(40, 0.1), c, a + noise],
        "unlike scales": np.c_[a, b * 1e10, c, a + b + noise],
        "two rows": np.c_[a, 100 * b, c, noise][:2],
        "one row": np.c_[a, b, c, noise][:1],
    }


@pytest.mark.parametrize("case", regression_cases())
def test_least_squares_returns_minimum_norm_solution(spark, case):
    data = regression_cases()[case]
    df = create_small_dataframe(
        spark, data.tolist(), "a double, b double, c double, y double"
    ).repartition(3)
    model = fit_least_squares(df, ["a", "b", "c"], "y")
    intercept, weights = reference_least_squares(data[:, :3], data[:, 3])
    actual = [model.intercept, *model.weights.values()]
    assert np.allclose(actual, [intercept, *weights], atol=1e-12)


@pytest.mark.parametrize("size", [1, 3, 11])
def test_regression_forest_predicts_within_label_range_on_small_datasets(spark, size):
    df = spark.range(size).selectExpr("id", "1000 + id % 2 AS y")
    model = RegressionForest().fit(df, ["id"], "y")
    assert model.transform(df).where("prediction NOT BETWEEN 1000 AND 1001").isEmpty()
    assert size == 1 or len({tree.numNodes for tree in model.stages[1].trees}) > 1
