"""Test the generic operators against reference results, using the query plans for large inputs."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from tests.helpers import assert_rows_equal, physical_plan
from tillwise.operators import (
    combine,
    dedup,
    frequencies,
    joins,
    quantiles,
    ranking,
    series,
)
from tillwise.operators.joins import join_null_safe, join_to_one
from tillwise.runtime.figures import create_small_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")

NAN = float("nan")


def max_partition_fraction(df):
    sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("partitions", [1, 7])
def test_dedup_by_key_keeps_earliest_row_intact(spark, partitions):
    rows = [
        (9, "a", "late"),
        (2, "a", None),
        (5, None, "x"),
        (4, None, "y"),
        (2**40, "A", "z"),
    ]
    df = create_small_dataframe(
        spark, rows, "source_row bigint, id string, text string"
    )
    assert_rows_equal(
        dedup.dedup_by_key(df.repartition(partitions), "id"), [rows[1], *rows[3:]]
    )


def test_dedup_rows_ignores_source_row(spark):
    df = create_small_dataframe(
        spark, [(1, None), (2, None), (3, "a")], "source_row bigint, text string"
    )
    assert_rows_equal(dedup.dedup_rows(df), [(None,), ("a",)])


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table (1/3 key 0, 1/3 null, some unmatched) and its dimension table."""
    fact_df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    keys = [None, *range(0, 5000, 2)]
    return fact_df, create_small_dataframe(
        spark, [(key, f"n{key}") for key in keys], "key bigint, name string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(skewed, how):
    fact_df, dim_df = skewed
    salted_df = join_to_one(fact_df, dim_df, "key", ["id"], how)
    unsalted_df = fact_df.join(dim_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert_rows_equal(salted_df, unsalted_df.collect())
    assert max_partition_fraction(salted_df) < 0.3 < max_partition_fraction(unsalted_df)


def test_salted_right_join_on_identical_rows_adds_no_spurious_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PROBE", 1)
    fact_df = spark.range(3000).selectExpr("7 AS key", "'same' AS text")
    dim_df = create_small_dataframe(spark, [(7,), (8,)], "key int")
    joined_df = join_to_one(fact_df, dim_df, "key", ["text"], "right")
    assert "_salt" in physical_plan(joined_df)
    assert_rows_equal(joined_df, [(7, "same")] * 3000 + [(8, None)])


def test_join_without_hot_keys_is_not_salted(spark):
    joined_df = join_to_one(spark.range(5000), spark.range(9), "id", ["id"])
    assert "_salt" not in physical_plan(joined_df)


def test_null_safe_join_matches_null_keys(spark):
    left = create_small_dataframe(
        spark, [(None, 1), ("a", 2), ("b", 3)], "key string, x int"
    )
    right = create_small_dataframe(spark, [(None, 10), ("a", 20)], "key string, y int")
    assert_rows_equal(
        join_null_safe(left, right, ["key"]), [(None, 1, 10), ("a", 2, 20)]
    )
    assert_rows_equal(join_null_safe(left, right, ["key"], "left_anti"), [("b", 3)])


def test_ordinal_rank_numbers_tied_rows_without_gaps(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 1, 2, 9]), row_id) for row_id in range(3000)]
    df = create_small_dataframe(spark, rows, "level int, id int").repartition(5)
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    expected = [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    assert_rows_equal(ranking.ordinal_rank(df, [desc("level"), "id"], "rank"), expected)


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(2)
    group_sizes = {"hot": 2000, None: 300, "one": 1}
    amounts = {
        name: [rng.randrange(9) for _ in range(size)]
        for name, size in group_sizes.items()
    }
    expected = [
        (name, step, values[step], running_total, sum(values))
        for name, values in amounts.items()
        for step, running_total in enumerate(accumulate(values))
    ]
    df = create_small_dataframe(
        spark, [row[:3] for row in expected], "name string, step int, n int"
    )
    assert_rows_equal(ranking.running_totals(df, ["step"], ["n"], ["name"]), expected)


def test_top_k_breaks_ties_and_sorts_nulls_last(spark):
    df = create_small_dataframe(
        spark, [("c", 5), ("b", 5), ("a", None), ("d", 9)], "id string, n int"
    )
    top_df = ranking.top_k(df, [desc("n"), "id"], 3, "rank")
    assert list(map(tuple, top_df.collect())) == [("d", 9, 1), ("b", 5, 2), ("c", 5, 3)]


def test_quantiles_match_numpy_across_group_sizes(spark):
    rng = np.random.default_rng(3)
    sizes = *range(1, 30), 2000
    samples = {size: rng.normal(size=size).round(size % 3).tolist() for size in sizes}
    rows = [
        (size, value) for size, values in samples.items() for value in (*values, None)
    ]
    distribution_df = quantiles.cumulative_distribution(
        create_small_dataframe(spark, rows, "size int, x double"), "x", ["size"]
    )
    probabilities = (0, 0.1, 0.25, 0.5, 0.99, 1)
    actual_df = distribution_df.groupBy("size").agg(
        *map(quantiles.quantile, probabilities)
    )
    assert_rows_equal(
        actual_df,
        [
            (size, *np.quantile(x, probabilities).tolist())
            for size, x in samples.items()
        ],
    )


def test_quantile_bins_match_pandas(spark):
    rng = np.random.default_rng(4)
    pandas_df = pd.DataFrame(
        {"smooth": rng.normal(size=503), "tied": rng.integers(0, 40, 503)}
    )
    expected = pandas_df.assign(
        a=pd.qcut(pandas_df.smooth, 5, labels=False) + 1,
        b=pd.qcut(pandas_df.tied, 5, labels=False) + 1,
    )
    df = create_small_dataframe(
        spark, pandas_df.itertuples(index=False), "smooth double, tied bigint"
    )
    binned_df = quantiles.quantile_bins(df, {"a": "smooth", "b": "tied"}, 5)
    assert_rows_equal(binned_df, expected.itertuples(index=False))


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([1, 2, 3, 4, 5, 6, 7], [1, 1, 2, 3, 4, 5, 5]),
        ([3, 3, 3, 3, 9, None], [1, 1, 1, 1, 5, None]),
        ([8], [1]),
        ([None], [None]),
    ],
)
def test_equal_values_share_a_quantile_bin(spark, values, bins):
    df = create_small_dataframe(spark, zip(values), "x int")
    assert_rows_equal(quantiles.quantile_bins(df, {"bin": "x"}, 5), zip(values, bins))


def test_bin_by_rank_matches_quantile_binning(spark):
    binned_df = spark.range(1, 8).select("id", quantiles.bin_by_rank("id", lit(7), 5))
    assert_rows_equal(binned_df, enumerate([1, 1, 2, 3, 4, 5, 5], 1))


def test_fill_median_interpolates_and_excludes_nan_from_median(spark):
    rows = [
        (1, NAN, None),
        (2, 4.0, None),
        (3, None, NAN),
        (10, 4.0, None),
        (None, 0.0, None),
    ]
    df = create_small_dataframe(spark, rows, "a int, b double, c double")
    expected = zip([1.0, 2.0, 3.0, 10.0, 2.5], [4.0, 4.0, 4.0, 4.0, 0.0], [None] * 5)
    assert_rows_equal(quantiles.fill_median(df, ["a", "b", "c"]), expected)


def test_iqr_outlier_bounds(spark):
    df = create_small_dataframe(spark, zip([1, 2, 3, 10]), "x int")
    assert_rows_equal(
        quantiles.iqr_outliers(df, "x"), [(1.75, 4.75, 3.0, -2.75, 9.25, 1, 25.0)]
    )


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    amounts = ["0.39", "0.40", "0.70", "0.8", "0.8", "0.8", "0.90", "1.20", "1.21"]
    df = create_small_dataframe(spark, zip(map(Decimal, amounts)), "x decimal(18,2)")
    expected = [(Decimal("0.39"), "low"), (Decimal("1.21"), "high")]
    assert_rows_equal(quantiles.outlier_rows(df, "x"), expected)


@pytest.mark.parametrize("values", [[1, 1, 2, 17, 33, 64, 65], [4, 4]])
def test_histogram_matches_numpy(spark, values):
    counts, edges = (array.tolist() for array in np.histogram(values, 8))
    expected = zip(
        range(1, 9), edges, edges[1:], counts, [sum(values) / len(values)] * 8
    )
    df = create_small_dataframe(spark, zip([*values, None]), "x int")
    assert_rows_equal(frequencies.histogram(df, "x", 8), expected)


def test_share_of_total_includes_nulls(spark):
    df = create_small_dataframe(spark, zip(["a", "a", None]), "x string")
    assert_rows_equal(
        frequencies.share_of_total(df, "x", "n"), [("a", 2, 66.67), (None, 1, 33.33)]
    )


def test_time_series_windows_match_pandas(spark):
    pandas_df = pd.DataFrame(
        {"month": [1, 2, 4, 5, 9, 10], "n": [20, 10, 30, 40, 50, 7]}
    )
    expected = pandas_df.assign(
        lag_1=pandas_df.n.shift(1).astype("Int64"),
        lag_2=pandas_df.n.shift(2).astype("Int64"),
        mean=pandas_df.n.rolling(3).mean(),
        prior=pandas_df.n.shift(1).rolling(3).mean(),
        split=["train"] * 4 + ["test"] * 2,
    ).astype(object)
    df = create_small_dataframe(
        spark, pandas_df.itertuples(index=False), "month int, n int"
    ).repartition(3)
    actual_df = series.lag_features(df, "n", "month", 2).select(
        "*",
        series.rolling_mean("n", "month", 3),
        series.rolling_mean("n", "month", 3, include_current=False),
        series.time_holdout("month", 2),
    )
    assert_rows_equal(
        actual_df, expected.where(expected.notna(), None).itertuples(index=False)
    )


def test_summaries_are_combined_without_a_join(spark):
    df = spark.range(1, 4)
    total_df = df.agg(F.sum("id").alias("total"))
    with_total_df = combine.attach_scalar(df, total_df)
    assert_rows_equal(with_total_df, [(1, 6), (2, 6), (3, 6)])
    assert_rows_equal(combine.combine_summaries(total_df, df.limit(0)), [(6, None)])
    assert "Join" not in physical_plan(with_total_df)
