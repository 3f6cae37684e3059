"""Labelled datasets: task definitions, reproducible splits and feature scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    lit,
    shiftright,
    stddev_pop,
    when,
    xxhash64,
)

from tillwise.operators.ranking import ordinal_rank

# Default random seed, test split fraction and number of cross-validation folds.
SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5

# Minimum number of examples per class required to fit a classifier.
MIN_CLASS_SIZE = 5

# Number of leading hash bits used to bucket rows when sampling.
_HASH_BUCKET_BITS = 10


@dataclass(frozen=True)
class ClassificationTask:
    """A binary task: predict the 0/1 ``label`` from ``features`` for rows identified by ``key``."""

    key: str
    label: str
    features: tuple[str, ...]
    class_names: tuple[str, str]


@dataclass(frozen=True)
class SplitDataset:
    """A task's dataset with ``split`` and ``fold`` columns, and the row count per class."""

    task: ClassificationTask
    rows: DataFrame
    class_sizes: tuple[int, int]
    folds: int

    @property
    def learnable(self) -> bool:
        """Whether both classes are large enough to fit and test a classifier."""
        return min(self.class_sizes) >= max(MIN_CLASS_SIZE, self.folds)

    @property
    def training(self) -> DataFrame:
        """The rows in the training split."""
        return self.rows.filter("split = 'train'")


def class_sizes(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1."""
    return tuple(
        df.agg(*(count_if(col(label_col) == value) for value in (0, 1))).first()
    )


def stratified_split(
    df: DataFrame,
    task: ClassificationTask,
    test_fraction: float = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> SplitDataset:
    """Assign exactly ``test_fraction`` of each class to the test split, and every row to a fold.

    Rows are ordered by a seeded hash of their key, so the assignment depends only on the data and
    the seed, not on partitioning. Within a class, fold sizes differ by at most one.
    """
    key_hash = xxhash64(lit(seed), task.key)
    ranked_df = ordinal_rank(df, [task.label, key_hash, task.key], "_drawn")
    num_neg, num_pos = class_sizes(ranked_df, task.label)

    max_test_rank = when(
        col(task.label) == 0, round(test_fraction * num_neg)
    ).otherwise(num_neg + round(test_fraction * num_pos))
    assigned_df = ranked_df.withColumns(
        {
            "split": when(col("_drawn") <= max_test_rank, "test").otherwise("train"),
            "fold": ((col("_drawn") - 1) % num_folds + 1).cast("int"),
        }
    )
    return SplitDataset(task, assigned_df.drop("_drawn"), (num_neg, num_pos), num_folds)


def stratified_sample(
    df: DataFrame, task: ClassificationTask, max_rows: int, seed: int = SEED
) -> tuple[DataFrame, int]:
    """Return a stratified sample of at most ``max_rows`` rows, and its row count.

    Selects the rows with the lowest seeded key hash in each class, keeping at least one per class.
    The hash is independent of the one in ``stratified_split``. Rows are counted per hash bucket,
    so only the bucket containing each class's cutoff needs sorting.
    """
    num_neg, num_pos = class_sizes(df, task.label)
    if num_neg + num_pos <= max_rows:
        return df, num_neg + num_pos
    proportional_pos = round(max_rows * num_pos / (num_neg + num_pos))
    pos_quota = min(max(proportional_pos, min(num_pos, 1)), max_rows - min(num_neg, 1))

    def select_by_class(neg_value: int, pos_value: int) -> Column:
        return when(col(task.label) == 0, neg_value).otherwise(pos_value)

    key_hash = xxhash64(lit("sample"), lit(seed), task.key)
    bucket = shiftright(key_hash, 64 - _HASH_BUCKET_BITS)
    counts = df.groupBy(task.label, bucket).count().collect()
    neg_boundary = _find_boundary_bucket(counts, 0, max_rows - pos_quota)
    pos_boundary = _find_boundary_bucket(counts, 1, pos_quota)

    boundary = select_by_class(neg_boundary.stretch, pos_boundary.stretch)
    ranked_df = ordinal_rank(
        df.filter(bucket == boundary), [task.label, key_hash, task.key], "_drawn"
    )
    remainder_df = ranked_df.filter(
        col("_drawn")
        <= select_by_class(neg_boundary.taken, neg_boundary.rows + pos_boundary.taken)
    )
    return df.filter(bucket < boundary).union(remainder_df.drop("_drawn")), max_rows


class _BoundaryBucket(NamedTuple):
    stretch: int
    rows: int
    taken: int


def _find_boundary_bucket(
    counts: Sequence[Row], label: int, quota: int
) -> _BoundaryBucket:
    """Return the bucket that fills a class's quota, its size and the number of its rows to take."""
    for bucket, bucket_size in sorted(row[1:] for row in counts if row[0] == label):
        if quota <= bucket_size:
            return _BoundaryBucket(bucket, bucket_size, quota)
        quota -= bucket_size
    return _BoundaryBucket(2**_HASH_BUCKET_BITS, 0, 0)


@dataclass(frozen=True)
class ZScoreScaler:
    """Z-scores by each feature's mean and population deviation; a constant feature scales by 1.

    MLlib's ``StandardScaler`` uses the sample deviation and maps a constant feature to 0 even in
    rows where it differs.
    """

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str]) -> ZScoreScaler:
        """Compute each feature's mean and standard deviation in one pass over ``df``."""
        moments = [
            array(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
            for name in feature_cols
        ]
        stats = dict(zip(feature_cols, df.agg(*moments).first()))
        return cls(
            {name: mean or 0.0 for name, (mean, _) in stats.items()},
            {name: stddev or 1.0 for name, (_, stddev) in stats.items()},
        )

    @property
    def outputs(self) -> list[str]:
        """The names of the scaled columns."""
        return [f"z_{name}" for name in self.means]

    def stage(self) -> SQLTransformer:
        """Return a pipeline stage that adds the scaled columns and is saved with the model."""
        scaled_exprs = [
            f"(`{name}` - {self.means[name]!r}D) / {self.deviations[name]!r}D AS `{output_col}`"
            for name, output_col in zip(self.means, self.outputs)
        ]
        return SQLTransformer(
            statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"
        )
