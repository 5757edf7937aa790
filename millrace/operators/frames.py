"""Helpers for creating and collecting small DataFrames, estimating sizes and reshaping."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, min_by, stack, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few tuples. The planner knows it is small, and it needs no Python worker."""
    schema = to_struct_type(schema).toNullable()
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` beyond ``limit`` to avoid running out of driver memory."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if estimate_tasks(df) >= parallelism or len(df.inputFiles()) >= parallelism
        else df.repartition(parallelism)
    )


def estimate_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_tasks(df: DataFrame) -> int:
    """Estimate how many full-sized input partitions the DataFrame would fill."""
    return estimate_bytes(df) // _get_sql_conf(df.sparkSession).filesMaxPartitionBytes()


def fits_broadcast(df: DataFrame) -> bool:
    return (
        estimate_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot(
    df: DataFrame,
    values: Mapping[str, Column],
    name_col: str,
    value_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``values``, with ``id_cols`` and the entry's name and value."""
    stack_args = [arg for label, expr in values.items() for arg in (lit(label), expr)]
    return df.select(
        *id_cols, stack(lit(len(values)), *stack_args).alias(name_col, value_col)
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in sort order. Map-side aggregation keeps hot keys from becoming a bottleneck."""
    value_cols = [name for name in df.columns if name not in key_cols]
    first_row = min_by(struct(*value_cols), struct(*order_by)).alias("_first")
    return (
        df.groupBy(*key_cols)
        .agg(first_row)
        .select(*key_cols, "_first.*")
        .select(*df.columns)
    )


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
