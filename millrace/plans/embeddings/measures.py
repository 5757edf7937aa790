"""Vector norms and distances to each label's centroid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    when,
)

from millrace.functions import vectors
from millrace.operators.joins import skew_join
from millrace.sources.tables import read_table
from millrace.workspace import materialize


def centres(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's centroid of ``vector`` as ``centre``, without collecting its vectors in one task."""
    means = (
        df.select(*group_cols, posexplode("vector"))
        .groupBy(*group_cols, "pos")
        .agg(avg("col").alias("mean"))
    )
    return means.groupBy(*group_cols).agg(
        sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre")
    )


def vector_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vector's norms and compare it with the centroid of vectors of the same label and length.

    A vector that is empty or has a missing or infinite element gets nulls and is excluded from the centroids.
    """
    vector = when(
        vectors.is_valid_vector("embedding"), col("embedding").cast("array<double>")
    )
    df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", vector.alias("vector")
    )
    df = df.withColumn("length", array_size("vector"))
    group_cols = ["label", "length"]
    return skew_join(
        df, materialize(centres(df, group_cols)), group_cols, "left", null_safe=True
    ).select(
        "vec_id",
        *(vectors.norm("vector", p).alias(f"l{p}_norm") for p in (1, 2, 3)),
        vectors.dot("vector", "centre").alias("dot_product"),
        vectors.cosine_distance("vector", "centre").alias("cosine_distance"),
        vectors.euclidean("vector", "centre").alias("euclidean"),
        vectors.manhattan("vector", "centre").alias("manhattan"),
        vectors.subtract("vector", "centre").alias("difference"),
    )
