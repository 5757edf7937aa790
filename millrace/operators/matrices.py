"""Sparse matrices in coordinate (COO) format: (``row``, ``column``, ``value``) with no duplicate coordinates."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from millrace.workspace import materialize

COLUMNS_PER_BLOCK = 512


def gram(
    matrix_df: DataFrame,
    multiply: Callable[[Column, Column], Column] = lambda a, b: a * b,
    columns_per_block: int = COLUMNS_PER_BLOCK,
) -> DataFrame:
    """Compute the Gram matrix ``A.T @ A``, optionally replacing scalar multiplication with ``multiply``.

    The product is computed blockwise. Each row is split into one segment per column block, so even a fully
    dense row yields segments of bounded size that are multiplied in different tasks. Products are
    aggregated map-side; only partial sums are shuffled.
    """
    matrix_df = materialize(matrix_df)
    num_blocks = max(
        1,
        math.ceil(
            matrix_df.agg(approx_count_distinct("column")).first()[0]
            / columns_per_block
        ),
    )
    segments_df = matrix_df.groupBy(
        "row", pmod(xxhash64("column"), lit(num_blocks)).alias("block")
    ).agg(collect_list(struct("column", "value")).alias("cells"))
    if num_blocks == 1:
        segment_pairs_df = segments_df.select(
            col("cells").alias("cells_a"), col("cells").alias("cells_b")
        )
    else:
        segment_pairs_df = (
            segments_df.toDF("row", "block_a", "cells_a")
            .join(segments_df.toDF("row", "block_b", "cells_b"), "row")
            .repartition("row", "block_a", "block_b")
        )
    return (
        segment_pairs_df.select(explode("cells_a").alias("a"), "cells_b")
        .select("a", explode("cells_b").alias("b"))
        .groupBy(col("a.column").alias("row"), col("b.column").alias("column"))
        .agg(F.sum(multiply(col("a.value"), col("b.value"))).alias("value"))
    )
