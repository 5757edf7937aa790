"""Feature encoding and scaling. Fit and transform are separate steps, so new data is encoded consistently."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    from_json,
    lit,
    stddev_pop,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from millrace.functions.literals import array_literal
from millrace.functions.numbers import column, flag, standardised
from millrace.operators.frames import collect_at_most, unpivot

# Each category or token widens every encoded row, so a cardinality far above this means the wrong column was used.
MAX_CATEGORIES = 100_000


@dataclass(frozen=True)
class Standardiser:
    """Z-score scaler that stores each column's mean and population standard deviation."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardiser":
        def compute_moments(name: str) -> Column:
            stddev = when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(0.0)
            return struct(coalesce(avg(name), lit(0.0)), stddev)

        return cls(
            {
                name: tuple(stats)
                for name, stats in zip(
                    columns, df.agg(*map(compute_moments, columns)).first()
                )
            }
        )

    def z_score(self, name: str) -> Column:
        return standardised(name, *self.moments[name])


@dataclass(frozen=True)
class CategoryEncoder:
    """Categorical encoder that indexes each string column's non-null values from 0 in code point order."""

    categories: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "CategoryEncoder":
        categories_df = (
            unpivot(df, {name: col(name) for name in columns}, "name", "value")
            .dropna()
            .distinct()
        )
        category_rows = collect_at_most(categories_df, MAX_CATEGORIES, "categories")
        return cls(
            {
                name: sorted(row.value for row in category_rows if row.name == name)
                for name in columns
            }
        )

    def code(self, name: str) -> Column:
        """Return the category index, or -1 for nulls and values not seen during fitting."""
        position = array_position(
            array_literal(self.categories[name], "string"), col(name)
        )
        return (coalesce(position, lit(0)) - 1).cast("int")

    def codes(self) -> Column:
        return array(*map(self.code, self.categories))

    def one_hot(self) -> Column:
        """Concatenate the one-hot arrays of all columns. Null and unseen values encode as all zeros."""
        return concat(*map(self._indicators, self.categories))

    def _indicators(self, name: str) -> Column:
        """One-hot encode by slicing a zero-padded literal. Unlike a per-category lambda, this supports codegen."""
        size = len(self.categories[name])
        return F.slice(
            array_literal([0] * size + [1] + [0] * size, "int"),
            size + 1 - self.code(name),
            size,
        )


def min_max_scale(
    value: Column | str, min_value: float | None, max_value: float | None
) -> Column:
    """Scale [``min_value``, ``max_value``] to [-1, 1]. A constant column maps to -1; nulls are preserved."""
    if min_value == max_value:
        return when(column(value).isNotNull(), -1.0)
    return (
        2 * ((column(value).cast("double") - min_value) / (max_value - min_value)) - 1
    )


def find_frequent_tokens(df: DataFrame, tokens: Column, min_percent: int) -> list[str]:
    """Return an array column's tokens that occur in at least ``min_percent`` percent of rows, in code point order.

    The result size is at most 100 / ``min_percent`` times the average number of tokens per row.
    """
    counts_df = (
        df.select(explode(array_distinct(tokens)).alias("token"))
        .groupBy("token")
        .count()
    )
    frequent_df = counts_df.where(
        col("count") * 100 >= df.agg(count("*") * min_percent).scalar()
    )
    return sorted(
        row.token
        for row in collect_at_most(frequent_df, MAX_CATEGORIES, "frequent tokens")
    )


def multi_hot(tokens: Column | str, vocabulary: Sequence[str]) -> Column:
    """Return a 0/1 array indicating which vocabulary entries occur in ``tokens``."""
    return transform(
        array_literal(vocabulary, "string"),
        lambda token: flag(array_contains(tokens, token)),
    )


def sparse_one_hot(index: Column | str, size: int) -> Column:
    """Build a sparse one-hot MLlib vector of any size. Unlike ``OneHotEncoder``, this keeps no per-category state."""
    vector_json = format_string(
        '{"vector": {"type": 0, "size": %d, "indices": [%d], "values": [1]}}',
        lit(size),
        index,
    )
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def nominal(name: str, num_categories: int) -> Column:
    """Attach the category count as metadata, so MLlib neither scans for it nor misses codes absent from the data."""
    return col(name).alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": num_categories}}
    )
