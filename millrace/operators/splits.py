"""Reproducible random splits with exact sizes.

Rows are ranked by a hash of their key, so results are independent of input order and partitioning.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from millrace.functions.numbers import integer_divide
from millrace.functions.randomness import DEFAULT_SEED, random_sort_key, uniform
from millrace.operators.ordering import order_rows, key_sum, row_number


def train_test_split(
    rows: DataFrame,
    key: Sequence[str],
    share: Fraction,
    *,
    stratify: Sequence[str] = (),
    round_up: bool = False,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name`` ('test' for ``share`` of each stratum, otherwise 'train') and ``fold`` columns.

    The test size is rounded to the nearest integer, or up with ``round_up``. Each stratum's training rows are
    assigned to folds round-robin, so fold sizes differ by at most 1, larger folds first. Test rows have a null fold.
    """
    shuffled = order_rows(
        rows, [random_sort_key(seed, "hold out", *key), *key], stratify
    )
    ranked = shuffled.add(_rank=row_number(), _size=key_sum(lit(1))).rows
    rounding_offset = share.denominator - 1 if round_up else share.denominator // 2
    test_size = integer_divide(
        col("_size") * share.numerator + rounding_offset, lit(share.denominator)
    )
    training_rank = col("_rank") - test_size - 1
    return ranked.withColumns(
        {
            "split_name": when(training_rank < 0, "test").otherwise("train"),
            "fold": when(training_rank >= 0, training_rank % folds).cast("int"),
        }
    ).drop("_rank", "_size")


def fixed_sample(
    rows: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows uniformly by taking the lowest random draws; return all rows if there are fewer."""
    # Pre-filter so that every task doesn't send its lowest draws to a single task. The margin of ten standard
    # deviations keeps the probability of retaining too few rows below 1e-20.
    fraction = (size + 10 * math.sqrt(size) + 100) / max(rows.count(), 1)
    return (
        rows.where(_draw(key, seed)["draw"] < fraction)
        .orderBy(_draw(key, seed))
        .limit(size)
    )


def in_fixed_sample(
    rows: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return whether a row is in ``fixed_sample``, comparing with the highest sampled draw to avoid a shuffle."""
    threshold = fixed_sample(rows.select(key), key, size, seed).agg(
        F.max(_draw(key, seed))
    )
    return coalesce(_draw(key, seed) <= threshold.scalar(), lit(False))


def _draw(key: str, seed: int) -> Column:
    return struct(uniform(seed, "fixed sample", key).alias("draw"), col(key))
