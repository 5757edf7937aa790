"""Readers for the wells table and for raw field data files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.functions.numbers import all_finite
from millrace.operators.frames import union_by_name
from millrace.sources.layouts import (
    read_headerless_csv,
    read_parallel_arrays,
    read_spaced,
    read_two_line_records,
)
from millrace.sources.tables import SCHEMAS, WELL_MEASURES, read_table

# Excludes permeability and organic carbon, which are highly correlated with porosity.
REDUCED_FEATURES = ("por", "ai", "brittle", "vr")

BANNER_LINES = 22
LAYOUT_READERS = {
    "headerless": read_headerless_csv,
    "spaced": read_spaced,
    "two_line": partial(read_two_line_records, banner_lines=BANNER_LINES),
    "json": read_parallel_arrays,
}


def read_complete_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wells usable for training: those with all seven measures finite."""
    return read_table(spark, data_dir, "wells").where(all_finite(WELL_MEASURES))


def read_well_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read one directory per layout and union the results, with ``layout`` as the first column."""
    return union_by_name(
        LAYOUT_READERS[layout](spark, path, SCHEMAS["wells"]).select(
            lit(layout).alias("layout"), "*"
        )
        for layout, path in paths.items()
    )
