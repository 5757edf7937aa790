"""Vector arithmetic on numeric arrays. Binary operations return null for empty vectors or mismatched dimensions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from millrace.functions.numbers import is_finite

Vector = Column | str


def is_valid_vector(vector: Vector) -> Column:
    """Check that the vector is non-empty and all of its elements are finite."""
    return coalesce((size(vector) > 0) & forall(vector, is_finite), lit(False))


def subtract(left: Vector, right: Vector) -> Column:
    return _elementwise(left, right, lambda a, b: a - b)


def scale(vector: Vector, factor: float, offset: float = 0.0) -> Column:
    return transform(vector, lambda x: x * factor + offset)


def norm(vector: Vector, p: int = 2) -> Column:
    if p == 1:
        return _sum(vector, F.abs)
    if p == 2:
        return sqrt(_sum(vector, lambda x: x * x))
    return F.pow(_sum(vector, lambda x: F.pow(F.abs(x), p)), 1.0 / p)


def dot(left: Vector, right: Vector) -> Column:
    return _sum(
        _elementwise(left, right, lambda a, b: a.cast("double") * b), lambda x: x
    )


def euclidean(left: Vector, right: Vector) -> Column:
    return norm(subtract(left, right), 2)


def manhattan(left: Vector, right: Vector) -> Column:
    return norm(subtract(left, right), 1)


def cosine_distance(left: Vector, right: Vector) -> Column:
    """Return the cosine distance, or null if either vector has zero norm."""
    return 1.0 - try_divide(dot(left, right), norm(left) * norm(right))


def _elementwise(
    left: Vector, right: Vector, func: Callable[[Column, Column], Column]
) -> Column:
    return when(
        (size(left) > 0) & (size(left) == size(right)), zip_with(left, right, func)
    )


def _sum(vector: Vector, func: Callable[[Column], Column]) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + func(x.cast("double")))
