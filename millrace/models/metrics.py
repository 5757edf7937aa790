"""Evaluation metrics for regression and classification."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from millrace.functions.numbers import column, ratio_or_zero
from millrace.operators.frames import collect_at_most, create_small_dataframe
from millrace.operators.ordering import order_rows, key_sum, running_sum
from millrace.workspace import materialize

MAX_LABELS = 1000


def regression_metrics(actual: Column | str, predicted: Column | str) -> list[Column]:
    """Return aggregates: mse, rmse, mae, mape (non-zero actuals), smape (0/0 as 0), r2 (null for constant actuals)."""
    actual = column(actual).cast("double")
    predicted = column(predicted).cast("double")
    abs_error = F.abs(predicted - actual)
    mse = avg(abs_error * abs_error)
    return [
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(abs_error).alias("mae"),
        (100 * avg(try_divide(abs_error, F.abs(actual)))).alias("mape"),
        (
            100 * avg(ratio_or_zero(2 * abs_error, F.abs(actual) + F.abs(predicted)))
        ).alias("smape"),
        when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))).alias(
            "r2"
        ),
    ]


@dataclass(frozen=True)
class Confusion:
    """Confusion matrix indexed by true label, then predicted label. Ratios of 0/0 evaluate to 0."""

    counts: np.ndarray

    @classmethod
    def of(
        cls, actual: np.ndarray, predicted: np.ndarray, num_classes: int
    ) -> "Confusion":
        flat_counts = np.bincount(
            actual.astype(np.int64) * num_classes + predicted, minlength=num_classes**2
        )
        return cls(flat_counts.reshape(num_classes, num_classes))

    def __add__(self, other: "Confusion") -> "Confusion":
        return Confusion(self.counts + other.counts)

    @property
    def support(self) -> np.ndarray:
        return self.counts.sum(axis=1)

    @property
    def accuracy(self) -> float:
        return float(np.trace(self.counts) / max(self.counts.sum(), 1))

    @property
    def precision(self) -> np.ndarray:
        return np.diag(self.counts) / np.maximum(self.counts.sum(axis=0), 1)

    @property
    def recall(self) -> np.ndarray:
        return np.diag(self.counts) / np.maximum(self.support, 1)

    @property
    def f1(self) -> np.ndarray:
        return (
            2
            * np.diag(self.counts)
            / np.maximum(self.support + self.counts.sum(axis=0), 1)
        )

    def macro(self, label_scores: np.ndarray) -> float:
        """Return the unweighted mean over the labels present in the true or predicted values."""
        is_present = self.support + self.counts.sum(axis=0) > 0
        return float(label_scores[is_present].sum() / max(is_present.sum(), 1))

    @property
    def macro_f1(self) -> float:
        return self.macro(self.f1)

    def binary_summary(self) -> dict[str, Any]:
        """Return binary classification metrics, treating the second label as positive."""
        return {
            "accuracy": self.accuracy,
            "precision": float(self.precision[1]),
            "recall": float(self.recall[1]),
            "f1": float(self.f1[1]),
            "confusion_matrix": self.counts.tolist(),
        }


def compute_confusion_matrix(
    df: DataFrame, actual: str, predicted: str, labels: Sequence | None = None
) -> tuple[Sequence, Confusion]:
    """Return the labels and their confusion matrix. ``labels`` defaults to all observed labels, sorted."""
    pair_counts = collect_at_most(
        df.groupBy(actual, predicted).count(), MAX_LABELS**2, "pairs of labels"
    )
    labels = labels or sorted({label for row in pair_counts for label in row[:2]})
    label_to_index = {label: index for index, label in enumerate(labels)}
    counts = np.zeros((len(labels),) * 2, dtype=np.int64)
    for true_label, predicted_label, count in pair_counts:
        counts[label_to_index[true_label], label_to_index[predicted_label]] = count
    return labels, Confusion(counts)


def roc_pr_curve(df: DataFrame, score: Column | str, label: Column | str) -> DataFrame:
    """Return the ROC and precision-recall curves and their areas, with each distinct score as an inclusive threshold.

    Metrics that are undefined because a class is absent are null.
    """
    label = column(label)
    by_score = df.groupBy(column(score).alias("threshold"))
    score_counts_df = by_score.agg(
        F.sum(label).alias("hits"), F.sum(1 - label).alias("misses")
    )
    cumulative = order_rows(materialize(score_counts_df), [-col("threshold")]).add(
        true_positives=running_sum("hits"),
        false_positives=running_sum("misses"),
        positives=key_sum("hits"),
        negatives=key_sum("misses"),
    )
    rates = {
        "tpr": try_divide("true_positives", "positives"),
        "fpr": try_divide("false_positives", "negatives"),
        "precision_value": col("true_positives")
        / (col("true_positives") + col("false_positives")),
    }
    curve_df = materialize(cumulative.rows).withColumns(rates)
    tpr_delta = try_divide("hits", "positives")
    fpr_delta = try_divide("misses", "negatives")
    areas = struct(
        F.sum(fpr_delta * (col("tpr") - tpr_delta / 2)).alias("roc_auc"),
        F.sum(tpr_delta * col("precision_value")).alias("average_precision"),
    )
    with_areas_df = curve_df.withColumn("areas", curve_df.agg(areas).scalar())
    return with_areas_df.select(
        "threshold", "true_positives", "false_positives", *rates, "areas.*"
    )


def roc_auc(df: DataFrame, score: Column | str, label: Column | str) -> float | None:
    """Return the ROC AUC: the probability that a positive row scores above a negative one, with ties counting half."""
    first_row = roc_pr_curve(df, score, label).first()
    return first_row and first_row.roc_auc


def threshold_sweep(
    df: DataFrame, score: str, label: str, max_threshold: float, steps: int
) -> DataFrame:
    """Compute precision and recall at evenly spaced thresholds from 0 to ``max_threshold``.

    A score must exceed a threshold by more than rounding error to be predicted positive. Rows are bucketed by the
    number of thresholds they exceed, so the cost doesn't grow with the number of thresholds.
    """
    thresholds = max_threshold * np.arange(steps) / (steps - 1)
    bucket = least(
        greatest(ceil((col(score) - 1e-12) / max_threshold * (steps - 1)), lit(0)),
        lit(steps),
    )
    counts = np.zeros((2, steps + 1), dtype=np.int64)
    for bucket_index, *bucket_counts in (
        df.groupBy(bucket).agg(F.count("*"), count_if(col(label) == 1)).collect()
    ):
        counts[:, bucket_index] = bucket_counts
    predicted_positives, true_positives = (
        counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    )[:, :-1]
    precision = true_positives / np.maximum(predicted_positives, 1)
    recall = true_positives / max(counts[1].sum(), 1)
    return create_small_dataframe(
        df.sparkSession,
        zip(
            range(len(thresholds)),
            thresholds,
            predicted_positives,
            true_positives,
            precision,
            recall,
        ),
        "step_nbr int, threshold double, predicted_count bigint, true_positives bigint, precision_value double, "
        "recall double",
    )


def classification_report(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return each string label's confusion matrix row and scores, followed by macro and micro averages."""
    labels, matrix = compute_confusion_matrix(df, actual, predicted)
    scores = (matrix.precision, matrix.recall, matrix.f1)
    report_rows = [
        ("label", *row) for row in zip(labels, matrix.support, matrix.counts, *scores)
    ]
    if labels:
        report_rows.append(
            ("macro", None, matrix.support.sum(), None, *map(matrix.macro, scores))
        )
        report_rows.append(
            (
                "micro",
                None,
                matrix.support.sum(),
                None,
                *[matrix.accuracy] * len(scores),
            )
        )
    return create_small_dataframe(
        df.sparkSession,
        report_rows,
        "average_kind string, label string, support bigint, predicted_counts array<bigint>, "
        "precision_value double, recall double, f1 double",
    )
