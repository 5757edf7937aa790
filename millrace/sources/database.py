"""JDBC reader for database tables and views. The JDBC driver JAR must be on Spark's classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_col: str,
    num_partitions: int,
    properties: Mapping[str, str],
) -> DataFrame:
    """Read a table in parallel, with one connection per equal-width range of the integer column ``partition_col``.

    ``table`` and ``partition_col`` are interpolated into SQL, so they must not come from untrusted input.
    """
    bounds_query = f"(SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {table}) key_range"
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=dict(properties)
    ).first()
    if lower_bound is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    return spark.read.jdbc(
        url,
        table,
        partition_col,
        lower_bound,
        upper_bound,
        num_partitions,
        properties=dict(properties),
    )
