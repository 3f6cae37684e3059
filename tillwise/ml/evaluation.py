"""Holdout evaluation and k-fold cross-validation for classifiers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product
from statistics import fmean, pstdev

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc

from tillwise.ml import metrics
from tillwise.ml.classifiers import Learner, score
from tillwise.ml.examples import SplitDataset
from tillwise.ml.fitting import MAX_ROWS_PER_TASK, feature_importance
from tillwise.operators.combine import union_labelled
from tillwise.runtime.figures import report, create_small_dataframe
from tillwise.runtime.scratch import materialize
from tillwise.runtime.threads import parallel_map

_FOLD_SCHEMA = (
    "model string, fold int, total_rows bigint, total_positives bigint, fold_rows bigint, "
    "fold_positives bigint, accuracy double, cv_mean double, cv_std double"
)


@dataclass(frozen=True)
class HoldoutResult:
    """Models fitted on the training split, keyed by name, and their scores for every row.

    If either class is too small to train on, the models are None and all result DataFrames
    are empty.
    """

    examples: SplitDataset
    models: Mapping[str, PipelineModel | None]
    scored: DataFrame

    @property
    def tested(self) -> DataFrame:
        """The scored rows in the test split."""
        return self.scored.filter("split = 'test'")

    def scores(self, model_name: str) -> DataFrame:
        """Return each row's key, label, split, probability and prediction for one model."""
        return self.scored.filter(col("model") == model_name).drop("model")

    def report_metrics(self) -> DataFrame:
        """Log and return each model's confusion counts, accuracy and ROC AUC on the test split.

        ``is_best`` flags the highest AUC, with ties going to the first model listed.
        """
        label_col = self.examples.task.label
        counts_df = metrics.outcome_counts(
            self.tested, label_col, "prediction", ["model"]
        )
        auc_df = metrics.roc_auc(self.tested, label_col, "probability", ["model"])
        metrics_df = counts_df.join(auc_df.select("model", "auc"), "model")
        flagged_df = metrics.flag_best_model(metrics_df, desc("auc"), list(self.models))
        return report(f"{label_col} on test rows", flagged_df)

    def roc_curves(self) -> DataFrame:
        """Return each model's ROC curve on the test split."""
        return metrics.roc_curve(
            self.tested, self.examples.task.label, "probability", ["model"]
        )

    def class_report(self, model_name: str) -> DataFrame:
        """Return one model's per-class precision, recall and F1 on the test split."""
        task = self.examples.task
        test_df = self.tested.filter(col("model") == model_name)
        report_df = metrics.classification_report(
            test_df, task.label, "prediction", task.class_names
        )
        return report_df if self.examples.learnable else report_df.limit(0)

    def importance(self, model_name: str) -> DataFrame:
        """Return the feature importances of the named random forest."""
        return feature_importance(self.scored.sparkSession, self.models[model_name])


def fit_on_train_split(dataset: SplitDataset, learner: Learner) -> PipelineModel | None:
    """Fit the learner on the training split, or return None if either class is too small."""
    return learner.fit(dataset.training, dataset.task) if dataset.learnable else None


def fit_holdout(
    dataset: SplitDataset, learners: Mapping[str, Learner]
) -> HoldoutResult:
    """Fit the learners in parallel on the training split and score every row once per model."""
    spark = dataset.rows.sparkSession
    task = dataset.task
    models = parallel_map(
        spark, learners, lambda name: fit_on_train_split(dataset, learners[name])
    )
    scores = {name: score(model, dataset.rows) for name, model in models.items()}
    columns = ("model", task.key, task.label, "split", "probability", "prediction")
    return HoldoutResult(
        dataset, models, materialize(union_labelled(scores, "model").select(*columns))
    )


def cross_validate(dataset: SplitDataset, learners: Mapping[str, Learner]) -> DataFrame:
    """Run k-fold cross-validation and return the validation accuracy per model and fold.

    ``cv_mean`` and ``cv_std`` are the mean and population standard deviation of a model's fold
    accuracies. The result is empty if either class is too small.
    """
    spark = dataset.rows.sparkSession
    task = dataset.task
    if not dataset.learnable:
        return create_small_dataframe(spark, [], _FOLD_SCHEMA)
    folds = range(1, dataset.folds + 1)

    def evaluate_fold(trial: tuple[str, int]) -> Row:
        name, fold = trial
        is_validation = col("fold") == fold
        model = learners[name].fit(dataset.rows.filter(~is_validation), task)
        scored_df = score(model, dataset.rows.filter(is_validation))
        return metrics.outcome_counts(scored_df, task.label, "prediction").first()

    totals = sum(dataset.class_sizes), dataset.class_sizes[1]
    # Each fit caches its own copy of the data, so limit concurrency by the per-core row budget.
    max_fits = spark.sparkContext.defaultParallelism * MAX_ROWS_PER_TASK // totals[0]
    results = parallel_map(
        spark, product(learners, folds), evaluate_fold, max(len(learners), max_fits)
    )
    rows = []
    for (name, fold), (tn, fp, fn, tp, accuracy) in results.items():
        accuracies = [results[name, fold_id].accuracy for fold_id in folds]
        counts = tn + fp + fn + tp, fn + tp
        rows.append(
            (
                name,
                fold,
                *totals,
                *counts,
                accuracy,
                fmean(accuracies),
                pstdev(accuracies),
            )
        )
    return create_small_dataframe(spark, rows, _FOLD_SCHEMA)
