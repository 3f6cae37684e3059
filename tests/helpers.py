"""Helpers for building small DataFrames and comparing results."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql.types import StructType

from tests.marketplace import EXPORT_SCHEMAS
from tillwise.definitions import get_definition_sql
from tillwise.runtime.figures import create_small_dataframe
from tillwise.schemas import SOURCE_ROW, SOURCES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DECIMAL(18,2)": "decimal(18,2)",
}


def _row_sort_key(row):
    non_float_values = [(v is None, v) for v in row if not isinstance(v, float)]
    return repr(non_float_values), [v for v in row if isinstance(v, float)]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(df, expected):
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir, sql):
    """Run a DuckDB query on the exports in ``data_dir``; return (name, type) pairs and rows."""
    with duckdb.connect() as conn:
        for table in EXPORT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    columns, rows = run_sql(data_dir, sql)
    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    assert_rows_equal(df, rows)


def run_reference_query(data_dir, name):
    """Run the reference SQL for ``name`` and return the result as a pandas DataFrame."""
    columns, rows = run_sql(data_dir, get_definition_sql(name))
    return pd.DataFrame(rows, columns=[column for column, _ in columns])


def evaluate_expression(spark, expression, rows, schema):
    """Evaluate the expression on each row and return the values in input order."""
    return [
        value
        for (value,) in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((margins > 0) + 0.5 * (margins == 0)))


def physical_plan(df):
    """Return the DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def create_raw_df(spark, source, records):
    """Create a raw source DataFrame from dicts, numbered in order. Missing fields are null."""
    schema = StructType.fromDDL(SOURCES[source].schema)
    numbered_records = (
        {SOURCE_ROW: row_number, **record} for row_number, record in enumerate(records)
    )
    rows = [[record.get(name) for name in schema.names] for record in numbered_records]
    return create_small_dataframe(spark, rows, schema)


def reference_least_squares(features, target):
    """Return the intercept and minimum-norm least-squares weights, computed by SVD."""
    features = np.asarray(features, float)
    target = np.asarray(target, float)
    weights, *_ = np.linalg.lstsq(
        features - features.mean(axis=0), target - target.mean()
    )
    return target.mean() - features.mean(axis=0) @ weights, weights


def reference_logistic_fit(features, labels):
    """Fit L2 logistic regression; return the weights (intercept first) and regularized loss."""
    design = np.c_[np.ones(len(labels)), features]
    labels = np.asarray(labels)
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + penalty @ weights
        )
    logits = design @ weights
    loss = np.sum(np.logaddexp(0, logits) - labels * logits)
    return weights, loss + weights @ penalty @ weights / 2


def create_wide_df(spark, path, num_rows=20_000):
    """Write and read back rows with a unique ``id`` and a poorly compressible 256-byte ``text``."""
    text_expr = "concat(sha2(string(id), 512), sha2(string(-id - 1), 512)) AS text"
    spark.range(num_rows, numPartitions=2).selectExpr("id", text_expr).write.parquet(
        str(path)
    )
    return spark.read.parquet(str(path))


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the number of shuffle bytes its jobs write."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
