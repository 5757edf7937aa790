"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, when

from millrace.operators.joins import with_group_aggregates
from millrace.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``id`` in a two-column edge list with its ``component``, the smallest id it is connected to.

    The smallest node of each component gets no row of its own. The number of iterations grows with the logarithm of
    the longest path. Each iteration is materialized, and a node's neighbours are never all collected in one place.
    """
    src, dst = pairs_df.columns
    edges_df = pairs_df.where(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("other")
    )
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)).distinct())
    return edges_df.toDF("id", "component")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        stack(lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges_df),
        "node",
        "other",
        lowest=F.min(least("node", "other")),
    )
    return (
        neighbours_df.where(col("other") > col("node"))
        .select("other", "lowest")
        .toDF("node", "other")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    neighbours_df = with_group_aggregates(
        edges_df, "node", "other", lowest=F.min("other")
    )
    new_src = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    return neighbours_df.select(new_src, "lowest").toDF("node", "other")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree one."""
    is_inner = (F.min(col("other")) < col("node")) & (count("*") > 1)
    return (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .where("is_inner")
        .isEmpty()
    )
