"""Literal expressions for query plans."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array as a single expression, keeping query planning cheap regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
