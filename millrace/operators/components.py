"""Connected components of a graph whose nodes lie on a grid and whose edges connect only nearby nodes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from millrace.functions.numbers import integer_divide
from millrace.operators.batches import to_numpy
from millrace.operators.joins import skew_join
from millrace.workspace import materialize, ship_library

TILE_SIDE = 128
TILE_GROWTH = 16


def grid_components(
    nodes: DataFrame, edges: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Replace each node's unique ``label`` with the minimum label in its connected component.

    ``edges`` has the endpoint labels ``a`` and ``b`` and their grid coordinates ``ax``, ``ay``, ``bx`` and ``by``.
    Each iteration contracts the edges within each tile, then merges tiles into larger ones, which only process
    edges that cross the previous tile boundaries. The number of iterations is logarithmic in the grid's extent
    and independent of path length.
    """
    ship_library(nodes.sparkSession)
    tile_size = tile_side
    while not edges.isEmpty():
        tiled_edges = edges.withColumns(
            {
                name: integer_divide(col(name), lit(tile_size))
                for name in ("ax", "ay", "bx", "by")
            }
        )
        same_tile = (col("ax") == col("bx")) & (col("ay") == col("by"))
        mapping_df = materialize(
            tiled_edges.where(same_tile)
            .groupBy("ax", "ay")
            .applyInArrow(_contract_edges, "old bigint, new bigint")
        )
        nodes = materialize(_relabel(nodes, "label", mapping_df))
        edges = materialize(
            _relabel(
                _relabel(tiled_edges.where(~same_tile), "a", mapping_df),
                "b",
                mapping_df,
            ).distinct()
        )
        tile_size = TILE_GROWTH
    return nodes


def _relabel(df: DataFrame, label_col: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = skew_join(
        df, mapping_df.withColumnRenamed("old", label_col), [label_col], "left"
    )
    return joined_df.withColumn(label_col, coalesce("new", label_col)).select(
        *df.columns
    )


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Map each label in a tile to the minimum label in its component, using hooking and pointer jumping."""
    labels, endpoints = np.unique(
        [to_numpy(edges["a"]), to_numpy(edges["b"])], return_inverse=True
    )
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(labels))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    changed = root != np.arange(len(labels))
    return pa.table({"old": labels[changed], "new": labels[root[changed]]})
