"""Numeric expressions that return null or a documented default where plain arithmetic would fail."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

# Optional sign, digits, optional fraction. Rejects exponents and special values such as NaN.
_PLAIN_DECIMAL = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing existing expressions through unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark sorts above infinity. Return null for null."""
    return (column(value) > -math.inf) & (column(value) < math.inf)


def all_finite(values: Iterable[Column | str]) -> Column:
    return reduce(and_, map(is_finite, values))


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), column(value))


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal string as a double, allowing surrounding spaces. Return null for any other input."""
    return when(column(text).rlike(_PLAIN_DECIMAL), column(text).try_cast("double"))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", numerator, denominator)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key for a ratio of two integers that preserves exact ordering and ties.

    The key is the quotient to 36 decimal places, enough to distinguish any two unequal fractions with
    denominators below 10^18.
    """
    remainder = numerator.cast("decimal(38,0)")
    divisor = denominator.cast("decimal(18,0)")
    quotient_parts = []
    for _ in range(3):
        quotient_parts.append(integer_divide(remainder, divisor))
        remainder = (remainder % divisor) * lit(10**18).cast("decimal(19,0)")
    return struct(*quotient_parts)


def standardised(value: Column | str, mean: float, deviation: float) -> Column:
    """Return the z-score, or 0 if the standard deviation is zero."""
    return (column(value) - mean) / deviation if deviation else column(value) * 0.0


def sigmoid(logit: Column) -> Column:
    return 1.0 / (1.0 + exp(-logit))


def log_loss(label: Column, probability: Column, eps: float = 1e-15) -> Column:
    """Return the log loss of a single prediction, clipping the probability to ``[eps, 1 - eps]``."""
    clipped = least(greatest(probability, lit(eps)), lit(1.0 - eps))
    return -(label * log(clipped) + (1 - label) * log(1.0 - clipped))
