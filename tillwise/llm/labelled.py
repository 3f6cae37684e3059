"""Shared text classifier utilities: bounded sampling of labelled data and logistic regression."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillwise.functions.columns import as_column
from tillwise.llm.texts import to_utf8_bytes
from tillwise.runtime.scratch import checkpoint, materialize

_ROWS_PER_TASK = 2000


class LabelledSample(NamedTuple):
    """Distinct pairs of binary ``text`` and 0/1 ``label``, with per-class row counts."""

    rows: DataFrame
    negatives: int
    positives: int

    @property
    def size(self) -> int:
        """The number of rows."""
        return self.negatives + self.positives


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> LabelledSample:
    """Sample up to ``max_rows`` labelled documents by id hash, without truncating their text.

    Null ids and labels other than 0 or 1 are excluded. If an id has several labels or texts, the
    maximum is used. Texts are deduplicated so that a large group cannot dominate a model.
    """
    valid_labels = labels.select(
        as_column(id_col), as_column(label_col).try_cast("double")
    )
    valid_labels = valid_labels.toDF("id", "label").filter("label IN (0, 1)")
    texts = docs.select(
        as_column(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    doc_labels = valid_labels.groupBy("id").agg(
        F.max("label").cast("int").alias("label")
    )
    candidates = materialize(
        doc_labels.join(texts.select("id").distinct(), "id", "left_semi")
    )

    # Pre-filter so that the final top-k task does not receive far more rows than it keeps.
    sample_key = shiftrightunsigned(xxhash64("id"), 11) / 2.0**53
    prefiltered = candidates.filter(
        sample_key * candidates.count() <= 2 * max_rows + 100
    )
    sampled_labels = broadcast(prefiltered.orderBy(sample_key, "id").limit(max_rows))
    sampled_docs = (
        texts.join(sampled_labels, "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )
    examples = materialize(sampled_docs.drop("id").distinct())

    counts = dict(examples.groupBy("label").count().collect())
    num_partitions = max(1, math.ceil(sum(counts.values()) / _ROWS_PER_TASK))
    # Partition and sort by content so that the same examples always produce the same model.
    partitioned = examples.repartitionById(
        num_partitions, pmod(F.hash("text"), lit(num_partitions))
    )
    return LabelledSample(
        partitioned.sortWithinPartitions("text", "label"),
        counts.get(0, 0),
        counts.get(1, 0),
    )


def fit_logistic(
    examples: DataFrame, l2_penalty: float, positive_weight: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression of ``label`` on ``features``; return coefficients and intercept.

    Both classes must be present. Minimises the total log loss, with positive rows weighted by
    ``positive_weight``, plus ``l2_penalty`` times half the sum of squared coefficients.
    """
    weight = when(col("label") == 1, positive_weight).otherwise(1.0)
    examples = checkpoint(examples.withColumn("weight", weight))
    (total_weight,) = examples.agg(F.sum("weight")).first()
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / total_weight,
        standardization=False,
        maxIter=60,
        tol=1e-4,
    )
    model = estimator.fit(examples)
    return model.coefficients.toArray(), model.intercept


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits, including infinite values, to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
