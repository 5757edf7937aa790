"""Shared column expressions for the corpus operators. Words are delimited by ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    make_valid_utf8,
    split,
    struct,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# ASCII whitespace characters, excluding the line feed.
LINE_PADDING = " \t\v\f\r"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def words(text: Column) -> Column:
    return array_remove(split(text, r"\s"), "")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a single ``document`` struct to avoid name collisions with temporary columns."""
    return docs.select(struct("*").alias("document"))
