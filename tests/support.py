"""Helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.operators.frames import create_small_dataframe, to_struct_type
from millrace.sources.tables import SCHEMAS


def make_arrow_table(name: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build the named input table from tuples or dicts. Columns missing from a dict are null."""
    schema = to_arrow_schema(to_struct_type(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: Iterable[Sequence | dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            if path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def with_read_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Wrap ``df`` so that every evaluation adds the number of rows read to ``accumulator``."""

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def get_cached_rdd_ids(spark: SparkSession) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, rows: Iterable[Sequence]
) -> list:
    """Evaluate a column expression on a small set of rows and return the results in input order."""
    return [
        value
        for (value,) in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def pairwise_auc(scores_and_labels: Iterable[tuple[float, int]]) -> float:
    """Compute ROC AUC from (score, label) pairs by comparing every positive with every negative."""
    scores, labels = np.array(list(scores_and_labels)).T
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-8
) -> None:
    """Assert that the rows match in any order, comparing floats within a relative or absolute tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row!r}, expected {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(collect_tuples(df), expected)


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so that rounding differences don't reorder rows."""
    non_floats, floats = [], []
    for value in row:
        for item in value if isinstance(value, list) else [value]:
            if isinstance(item, float):
                floats.append(math.inf if math.isnan(item) else round(item, 6))
            else:
                non_floats.append(repr(item))
    return non_floats, floats


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
