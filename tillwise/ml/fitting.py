"""Helpers for fitting MLlib estimators and extracting feature importances."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tillwise.runtime.figures import create_small_dataframe
from tillwise.runtime.scratch import checkpoint

IMPORTANCE_SCHEMA = "feature string, importance double, importance_rank int"

# Training makes many passes over the data, so scheduling overhead dominates smaller tasks.
# Random forests have a lower minimum because each pass runs every row through all trees.
MIN_ROWS_PER_TASK = 50_000
MIN_FOREST_ROWS_PER_TASK = 6_000
# Once there are this many minimum-size tasks, increase the task size instead of the task count.
SMALL_TASK_COUNT = 64
# Above this size, a task's cached rows put memory pressure on its executor.
MAX_ROWS_PER_TASK = 500_000
# Per-task memory limit for random forest split statistics.
FOREST_TASK_MEGABYTES = 64


def fit_stages(
    estimator: Estimator, df: DataFrame, feature_cols: Sequence[str], num_rows: int
) -> list[Transformer]:
    """Fit on ``df``, which has ``num_rows`` rows, and return the assembler and model stages.

    Random forest sampling depends on partitioning and row order. Rows are therefore partitioned
    and sorted by all columns, which should include a key, and the partition count is derived from
    the row count. The same data then produces the same model on any cluster. Checkpointing avoids
    repeating the shuffle and sort if an executor is lost during training.
    """
    min_rows = (
        MIN_FOREST_ROWS_PER_TASK
        if estimator.hasParam("numTrees")
        else MIN_ROWS_PER_TASK
    )
    num_partitions = max(
        1,
        min(SMALL_TASK_COUNT, num_rows // min_rows),
        math.ceil(num_rows / MAX_ROWS_PER_TASK),
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    partitioned_df = df.repartition(num_partitions, *df.columns).sortWithinPartitions(
        *df.columns
    )
    return [
        assembler,
        estimator.fit(
            checkpoint(assembler.transform(partitioned_df).drop(*feature_cols))
        ),
    ]


def feature_importance(spark: SparkSession, model: PipelineModel | None) -> DataFrame:
    """Return a forest's ranked impurity-based feature importances; empty if ``model`` is None."""
    importances = []
    if model is not None:
        *_, assembler, forest = model.stages
        importances = zip(
            assembler.getInputCols(), forest.featureImportances.toArray().tolist()
        )
    ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
    rows = [(*pair, rank) for rank, pair in enumerate(ranked, 1)]
    return create_small_dataframe(spark, rows, IMPORTANCE_SCHEMA)
