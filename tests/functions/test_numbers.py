import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import array, col, concat

from millrace.functions import vectors
from millrace.functions.numbers import (
    fraction_sort_key,
    log_loss,
    parse_decimal,
    sigmoid,
)
from tests.support import evaluate_expression


def test_parse_decimal_accepts_only_plain_notation(spark):
    texts = [" -1.50 ", "+7", "1e3", ".5", "5.", "NaN", "1_0", "\t1", "1\n", "", None]
    assert evaluate_expression(
        spark, parse_decimal("text"), "text string", zip(texts)
    ) == [-1.5, 7.0, *[None] * 9]


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    large_int = 10**17
    fractions = [
        (1, 3),
        (2, 6),
        (large_int, 3 * large_int + 1),
        (large_int + 1, 3 * large_int + 4),
        (-1, 3),
        (-large_int, 3 * large_int + 1),
        (-4, 3),
        (0, 5),
    ]
    sort_keys = evaluate_expression(
        spark, fraction_sort_key(col("a"), col("b")), "a bigint, b bigint", fractions
    )
    exact_values = [Fraction(*pair) for pair in fractions]
    assert [[a < b for b in sort_keys] for a in sort_keys] == [
        [a < b for b in exact_values] for a in exact_values
    ]


def test_log_loss_is_finite_for_confident_misclassifications(spark):
    rows = [(0, 0.0), (1, -1000.0), (0, 1000.0)]
    losses = evaluate_expression(
        spark,
        log_loss(col("label"), sigmoid(col("margin"))),
        "label int, margin double",
        rows,
    )
    assert losses == pytest.approx([math.log(2), 34.54, 34.54], abs=0.01)


def test_vector_arithmetic_matches_numpy(spark):
    a = np.array([3.0, -4.0, 1.0])
    b = np.array([0.5, 2.0, 2.0])
    scalar_exprs = [
        vectors.norm("a", 3),
        vectors.dot("a", "b"),
        vectors.euclidean("a", "b"),
        vectors.manhattan("a", "b"),
    ]
    combined_expr = concat(
        array(*scalar_exprs),
        vectors.subtract("a", "b"),
        vectors.scale("a", 1 / 255, -0.5),
    )
    expected = [
        np.linalg.norm(a, 3),
        a @ b,
        np.linalg.norm(a - b),
        np.abs(a - b).sum(),
        *(a - b),
        *(a / 255 - 0.5),
    ]
    assert evaluate_expression(
        spark, combined_expr, "a array<double>, b array<double>", [(a, b)]
    )[0] == pytest.approx(expected)


def test_cosine_distance_is_null_for_invalid_vectors(spark):
    rows = [
        ([1.0, 0.0], [0.0, 2.0]),
        ([1.0], [1.0, 2.0]),
        ([], []),
        ([0.0], [1.0]),
        (None, [1.0]),
    ]
    distances = evaluate_expression(
        spark,
        vectors.cosine_distance("a", "b"),
        "a array<double>, b array<double>",
        rows,
    )
    assert distances == [1.0, *[None] * 4]
