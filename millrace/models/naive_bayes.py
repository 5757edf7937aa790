"""Naive Bayes with a configurable distribution for each feature."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, posexplode

from millrace.functions.literals import array_literal
from millrace.models.distributions import (
    fit_gaussian,
    fit_laplace,
    gaussian_log_density,
    laplace_log_density,
)
from millrace.models.metrics import MAX_LABELS
from millrace.operators.batches import total
from millrace.operators.frames import collect_at_most
from millrace.operators.quantiles import value_counts

KERNEL_BANDWIDTH = 1.0
MAX_KERNEL_VALUES = 4096

# Maps a feature matrix to each row's log likelihood under each label.
LogLikelihood = Callable[[np.ndarray], np.ndarray]


def count_feature_values(df: DataFrame, features_col: str) -> DataFrame:
    """Count values by ``label`` and position in an array column. The counts are sufficient to fit any family."""
    return value_counts(
        df.select("label", posexplode(features_col)), "col", ["label", "pos"]
    )


@dataclass(frozen=True)
class NaiveBayes:
    labels: list
    log_priors: np.ndarray
    log_likelihood: LogLikelihood

    @classmethod
    def fit(
        cls, counts: DataFrame, families: str | Sequence[str] = "gaussian"
    ) -> "NaiveBayes | None":
        """Fit on the output of ``count_feature_values``, using one of ``FAMILIES`` for all features or one for each.

        Return None if ``counts`` is empty.
        """
        if unknown := (
            {families} if isinstance(families, str) else set(families)
        ) - set(FAMILIES):
            raise ValueError(
                f"unknown distributions {sorted(unknown)}; choose from {sorted(FAMILIES)}"
            )
        label_counts_df = (
            counts.where(col("pos") == 0).groupBy("label").agg(F.sum("frequency"))
        )
        label_counts = dict(
            sorted(collect_at_most(label_counts_df, MAX_LABELS, "labels"))
        )
        if not label_counts:
            return None
        num_features = counts.agg(F.max("pos")).first()[0] + 1
        families = [families] * num_features if isinstance(families, str) else families
        if len(families) != num_features:
            raise ValueError(
                f"{len(families)} distributions don't match {num_features} features"
            )

        def fit_family(family: str) -> tuple[list[int], LogLikelihood]:
            positions = [
                position
                for position, feature_family in enumerate(families)
                if feature_family == family
            ]
            reindexed_df = counts.withColumn(
                "pos", array_position(array_literal(positions, "int"), col("pos")) - 1
            )
            return positions, FAMILIES[family](
                reindexed_df.where(col("pos") >= 0), list(label_counts)
            )

        fitted = list(map(fit_family, sorted(set(families))))
        log_priors = np.log(
            np.divide(list(label_counts.values()), sum(label_counts.values()))
        )
        return cls(
            list(label_counts),
            log_priors,
            lambda features: sum(fn(features[:, cols]) for cols, fn in fitted),
        )

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row."""
        scores = self.log_likelihood(features) + self.log_priors
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)

    def classify(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's predicted label with its log score and probability. Ties resolve to the first label."""
        scores = self.log_likelihood(features) + self.log_priors
        max_scores = scores.max(axis=1)
        labels = np.array(self.labels, dtype=object)[scores.argmax(axis=1)]
        return labels, max_scores, 1 / np.exp(scores - max_scores[:, None]).sum(axis=1)


def _fit_location_and_scale(
    fit: Callable[[DataFrame, Sequence[str]], DataFrame],
    log_density: Callable,
    counts: DataFrame,
    labels: list[str],
) -> LogLikelihood:
    """Fit a location-scale distribution per label and feature. A scale of 0 is replaced with 1."""
    fitted = sorted(
        fit(counts, ["label", "pos"])
        .select("label", "pos", "location", "scale")
        .collect()
    )
    locations, scales = np.transpose([row[2:] for row in fitted]).reshape(
        2, len(labels), -1
    )
    label_params = list(zip(locations, np.where(scales > 0, scales, 1.0)))
    return lambda features: np.column_stack(
        [log_density(features, *params).sum(axis=1) for params in label_params]
    )


def _fit_kernels(counts: DataFrame, labels: list[str]) -> LogLikelihood:
    """Fit Gaussian kernel density estimates for low-cardinality features, such as greyscale intensities."""
    values = np.sort(
        np.ravel(
            collect_at_most(
                counts.select("value").distinct(), MAX_KERNEL_VALUES, "feature values"
            )
        )
    )
    shape = (counts.agg(F.max("pos")).first()[0] + 1, len(values), len(labels))

    def tabulate(
        label: np.ndarray,
        position: np.ndarray,
        value: np.ndarray,
        frequency: np.ndarray,
    ) -> np.ndarray:
        table = np.zeros(shape)
        label_index = np.searchsorted(np.array(labels, dtype=object), label)
        table[position, np.searchsorted(values, value), label_index] = frequency
        return table

    kernel_weights = total(
        counts.select("label", "pos", "value", "frequency"), tabulate
    )
    kernel_weights /= kernel_weights.sum(axis=1, keepdims=True)

    def log_likelihood(features: np.ndarray) -> np.ndarray:
        unique_values, inverse = np.unique(features, return_inverse=True)
        densities = (
            np.exp(
                gaussian_log_density(unique_values[:, None], values, KERNEL_BANDWIDTH)
            )
            @ kernel_weights
        )
        # Clamp the densities so that one value far from the training data can't give every label zero likelihood.
        log_densities = np.log(np.maximum(densities, np.finfo(float).tiny))
        return sum(table[indices] for table, indices in zip(log_densities, inverse.T))

    return log_likelihood


FAMILIES = {
    "gaussian": partial(_fit_location_and_scale, fit_gaussian, gaussian_log_density),
    "laplace": partial(_fit_location_and_scale, fit_laplace, laplace_log_density),
    "kernel": _fit_kernels,
}
