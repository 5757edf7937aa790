"""Exact search for the best split threshold of each numeric feature, over all its distinct values."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, log2, struct, when

from millrace.functions.numbers import ratio_or_zero
from millrace.operators.frames import unpivot
from millrace.operators.ordering import order_rows, key_sum, running_sum
from millrace.workspace import materialize

# Maps the target mean of a set of rows to its impurity.
Impurity = Callable[[Column], Column]

TIE_TOLERANCE = 1e-12


def entropy(share: Column) -> Column:
    """Return the entropy, in bits, of a binary target with positive rate ``share``."""
    return sum(
        when(prob > 0, -prob * log2(prob)).otherwise(0.0) for prob in (share, 1 - share)
    )


def gini(share: Column) -> Column:
    """Return the Gini impurity of a binary target with positive rate ``share``."""
    return 2 * share * (1 - share)


def remaining_variance(total_variance: float) -> Impurity:
    """Return an impurity for a centred target. Weighted over both sides of a split, it equals their mean variance."""
    return lambda mean: total_variance - mean * mean


def find_best_thresholds(
    df: DataFrame,
    features: Sequence[str],
    target: Column,
    criteria: Mapping[str, Impurity],
    relative_ties: bool = False,
) -> list[Row]:
    """Return the ``threshold`` that minimises the weighted ``impurity`` for each ``criterion`` and ``feature``.

    Rows at or below a threshold go left. Ties within ``TIE_TOLERANCE`` of the minimum resolve to the smallest
    threshold. ``is_best`` marks each criterion's best feature, with ties broken by order in ``features``.
    """

    def add_tolerance(min_impurity: Column | float) -> Column | float:
        return (
            min_impurity * (1 + TIE_TOLERANCE)
            if relative_ties
            else min_impurity + TIE_TOLERANCE
        )

    metrics = {name: _split_metrics(impurity) for name, impurity in criteria.items()}
    split_sums_df = _left_and_overall_sums(df.withColumn("target", target), features)
    splits_df = unpivot(
        split_sums_df,
        metrics,
        "criterion",
        "outcome",
        ["feature", "threshold", "left_count"],
    )
    keys = ["criterion", "feature"]
    min_df = splits_df.groupBy(*keys).agg(F.min("outcome.impurity").alias("least"))
    tied_df = splits_df.join(broadcast(min_df), keys).where(
        col("outcome.impurity") <= add_tolerance(col("least"))
    )
    best_df = tied_df.groupBy(*keys).agg(
        F.min(struct("threshold", "left_count", "outcome.*")).alias("winner")
    )
    best_splits = sorted(
        best_df.select(*keys, "winner.*").collect(),
        key=lambda row: features.index(row.feature),
    )

    def get_best_split(criterion: str) -> Row:
        splits = [row for row in best_splits if row.criterion == criterion]
        return next(
            row
            for row in splits
            if row.impurity <= add_tolerance(min(split.impurity for split in splits))
        )

    return [
        Row(**row.asDict(), is_best=row == get_best_split(row.criterion))
        for row in best_splits
    ]


def _left_and_overall_sums(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the cumulative and overall row counts and target sums for each distinct value of each feature."""
    feature_cols = {name: col(name).cast("double") for name in features}
    by_value = unpivot(df, feature_cols, "feature", "threshold", ["target"]).groupBy(
        "feature", "threshold"
    )
    value_sums_df = materialize(
        by_value.agg(F.count("*").alias("n"), F.sum("target").alias("total"))
    )
    cumulative = order_rows(value_sums_df, ["threshold"], by=["feature"]).add(
        left_count=running_sum("n"),
        left_total=running_sum("total"),
        all_count=key_sum("n"),
        all_total=key_sum("total"),
    )
    return materialize(cumulative.rows)


def _split_metrics(impurity: Impurity) -> Column:
    left_count, left_total, count, total = map(
        col, ("left_count", "left_total", "all_count", "all_total")
    )
    left = left_count * impurity(left_total / left_count)
    right = (count - left_count) * impurity(
        ratio_or_zero(total - left_total, count - left_count)
    )
    split_impurity = greatest((left + right) / count, lit(0.0))
    parent_impurity = impurity(total / count)
    gain = greatest(parent_impurity - split_impurity, lit(0.0))
    return struct(
        split_impurity.alias("impurity"),
        parent_impurity.alias("parent_impurity"),
        gain.alias("gain"),
    )
