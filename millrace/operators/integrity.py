"""Constraint checks for file-based tables, which have no built-in constraint enforcement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, bool_or, col, count, isnull


class IntegrityError(ValueError):
    """Raised when data violates a constraint that must hold before a job publishes its results."""


def require_primary_key(
    df: DataFrame, table_name: str, key: str, required_cols: Sequence[str] = ()
) -> None:
    """Raise ``IntegrityError`` if ``key`` has duplicates, or if it or any of ``required_cols`` contains nulls."""
    has_null = array_contains(
        array(*(isnull(name) for name in (key, *required_cols))), True
    )
    key_stats_df = df.groupBy(key).agg(
        count("*").alias("copies"), bool_or(has_null).alias("has_null")
    )
    violation = key_stats_df.where((col("copies") > 1) | col("has_null")).first()
    if violation is not None:
        reason = (
            "lacks a required value"
            if violation["has_null"]
            else "occurs more than once"
        )
        raise IntegrityError(f"{table_name}: {key} {violation[key]} {reason}")


def require_foreign_key(
    df: DataFrame, table_name: str, key: str, parent_df: DataFrame
) -> None:
    """Raise ``IntegrityError`` if a value of ``key`` has no matching row in ``parent_df``."""
    orphan = df.select(key).distinct().join(parent_df, key, "anti").first()
    if orphan is not None:
        raise IntegrityError(f"{table_name}: {key} {orphan[key]} refers to nothing")
