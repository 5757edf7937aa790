"""Exact grid-based density clustering (DBSCAN) of 2D points (Gunawan, 2013).

A grid cell's diagonal is the neighbourhood radius, so all points in a cell are neighbours. If a cell has enough
points, all are core points and no distance checks are needed, which avoids quadratic time in dense regions.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    size,
    struct,
    when,
)

from millrace.functions.literals import array_literal
from millrace.operators.components import grid_components
from millrace.operators.joins import skew_join, tiled_join
from millrace.workspace import materialize

NOISE = -1
_CELL_COLUMNS = ("cx", "cy")
_POINTS_PER_BLOCK = 1024
_NEIGHBOUR_OFFSETS = list(product(range(-2, 3), repeat=2))
_DIRECTIONS = [
    direction for direction in product((-1, 0, 1), repeat=2) if direction != (0, 0)
]


def dbscan(df: DataFrame, radius: float, min_neighbours: int) -> DataFrame:
    """Add ``point_kind`` and ``cluster_id`` to rows with a unique bigint ``id`` and finite ``x`` and ``y``.

    A cluster's id is its minimum core point id. A border point takes the minimum cluster id of its core neighbours.
    """
    cell_width = radius / math.sqrt(2) * (1 - 1e-9)
    distinct_points = df.groupBy("x", "y").agg(
        count("*").alias("copies"), F.min("id").alias("id")
    )
    points = materialize(
        distinct_points.withColumns(
            {"cx": floor(col("x") / cell_width), "cy": floor(col("y") / cell_width)}
        )
    )

    non_core = materialize(_find_non_core_points(points, radius, min_neighbours))
    core = materialize(points.join(non_core, "id", "anti"))
    cells = materialize(_summarise_cells(core))
    clusters = grid_components(
        cells.select(*_CELL_COLUMNS, "label"),
        materialize(_find_cell_edges(cells, core, radius)),
    )

    core_labels = materialize(
        skew_join(core, clusters, _CELL_COLUMNS).select("id", "x", "y", "label")
    )
    neighbour_labels = non_core.select(
        "x", "y", explode("neighbours").alias("id")
    ).join(core_labels.drop("x", "y"), "id", "left")
    non_core_labels = neighbour_labels.groupBy("x", "y").agg(
        when(count("label") > 0, "border").otherwise("noise").alias("point_kind"),
        coalesce(F.min("label"), lit(NOISE)).alias("cluster_id"),
    )
    return skew_join(
        df,
        non_core_labels.union(core_labels.select("x", "y", lit("core"), "label")),
        ["x", "y"],
    )


def _find_non_core_points(
    points: DataFrame, radius: float, min_neighbours: int
) -> DataFrame:
    """Return the points with fewer than ``min_neighbours`` neighbours, along with those neighbours' ids.

    Only points in sparse cells are candidates, so each cell has a bounded number of candidates in range.
    """
    sparse_cells = (
        points.groupBy(*_CELL_COLUMNS)
        .agg(F.sum("copies").alias("n"))
        .where(col("n") < min_neighbours)
    )
    candidates = skew_join(points, sparse_cells, _CELL_COLUMNS, "semi").select(
        *_CELL_COLUMNS, struct("id", "x", "y").alias("own")
    )
    candidate_pairs = skew_join(
        points, _replicate_to_offsets(candidates, _NEIGHBOUR_OFFSETS), _CELL_COLUMNS
    )
    pairs = materialize(
        candidate_pairs.where(
            _points_within_radius(col("own"), struct("x", "y"), radius)
        ).select("own", "id", "copies")
    )
    non_core = (
        pairs.groupBy("own")
        .agg(F.sum("copies").alias("n"))
        .where(col("n") < min_neighbours)
    )
    neighbour_lists = (
        skew_join(pairs, non_core, ["own"], "semi")
        .groupBy("own")
        .agg(collect_list("id").alias("neighbours"))
    )
    return neighbour_lists.select("own.*", "neighbours")


def _summarise_cells(core: DataFrame) -> DataFrame:
    """Return each cell's minimum id, bounding box, extreme points in eight directions, and whether it has others."""
    extreme_points = array_distinct(
        array(
            *(
                max_by(struct("x", "y"), dx * col("x") + dy * col("y"))
                for dx, dy in _DIRECTIONS
            )
        )
    )
    return core.groupBy(*_CELL_COLUMNS).agg(
        F.min("id").alias("label"),
        _box(F.min("x"), F.min("y"), F.max("x"), F.max("y")).alias("box"),
        extreme_points.alias("outermost"),
        (count("*") > size(extreme_points)).alias("has_more"),
    )


def _find_cell_edges(cells: DataFrame, core: DataFrame, radius: float) -> DataFrame:
    """Return the cell pairs connected by at least one pair of neighbouring core points.

    Extreme points confirm nearly all edges, and bounding boxes prune most other candidates. For the few unresolved
    pairs, each cell's points within range of the other's bounding box are compared in blocks of bounded size.
    """
    cell_a, cell_b = col("one"), col("other")
    replicated = _replicate_to_offsets(
        cells.select(*_CELL_COLUMNS, struct("*").alias("one")),
        [offset for offset in _NEIGHBOUR_OFFSETS if offset > (0, 0)],
    )
    candidate_pairs = replicated.join(
        cells.select(*_CELL_COLUMNS, struct("*").alias("other")), list(_CELL_COLUMNS)
    )

    def alias_cell_fields(cell: Column, name: str) -> list[Column]:
        aliases = {
            "label": name,
            "cx": f"{name}x",
            "cy": f"{name}y",
            "box": f"{name}_box",
        }
        return [cell[field].alias(alias) for field, alias in aliases.items()]

    is_confirmed = exists(
        cell_a["outermost"],
        lambda a: exists(
            cell_b["outermost"], lambda b: _points_within_radius(a, b, radius)
        ),
    )
    pairs = materialize(
        candidate_pairs.where(
            _boxes_within_radius(cell_a["box"], cell_b["box"], radius)
        ).select(
            *alias_cell_fields(cell_a, "a"),
            *alias_cell_fields(cell_b, "b"),
            is_confirmed.alias("proven"),
            (cell_a["has_more"] | cell_b["has_more"]).alias("has_more"),
        )
    )
    unresolved_pairs = pairs.where(~col("proven") & col("has_more"))

    def get_candidate_points(side: str, other_side: str) -> DataFrame:
        pair_cells = unresolved_pairs.select(
            "a",
            "b",
            f"{other_side}_box",
            col(f"{side}x").alias("cx"),
            col(f"{side}y").alias("cy"),
        )
        is_in_range = _boxes_within_radius(
            _box(col("x"), col("y"), col("x"), col("y")),
            col(f"{other_side}_box"),
            radius,
        )
        candidates = skew_join(core, pair_cells, _CELL_COLUMNS).where(is_in_range)
        return materialize(
            candidates.select("a", "b", struct("x", "y").alias(f"{side}_point"))
        )

    point_pairs = tiled_join(
        get_candidate_points("a", "b"),
        get_candidate_points("b", "a"),
        ["a", "b"],
        _POINTS_PER_BLOCK,
    )
    confirmed_pairs = (
        point_pairs.where(_points_within_radius(col("a_point"), col("b_point"), radius))
        .select("a", "b")
        .distinct()
    )
    edges = pairs.where("proven").unionByName(
        unresolved_pairs.join(confirmed_pairs, ["a", "b"])
    )
    return edges.select("a", "ax", "ay", "b", "bx", "by")


def _replicate_to_offsets(df: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Replicate each row once per offset, shifting its cell coordinates by that offset."""
    exploded = df.withColumn("offset", explode(array_literal(offsets, "array<int>")))
    shifted_columns = {
        name: col(name) + col("offset")[axis] for axis, name in enumerate(_CELL_COLUMNS)
    }
    return exploded.withColumns(shifted_columns).drop("offset")


def _box(left: Column, bottom: Column, right: Column, top: Column) -> Column:
    return struct(
        left.alias("left"),
        bottom.alias("bottom"),
        right.alias("right"),
        top.alias("top"),
    )


def _points_within_radius(a: Column, b: Column, radius: float) -> Column:
    dx, dy = a["x"] - b["x"], a["y"] - b["y"]
    return dx * dx + dy * dy <= radius**2


def _boxes_within_radius(a: Column, b: Column, radius: float) -> Column:
    dx = greatest(a["left"] - b["right"], b["left"] - a["right"], lit(0.0))
    dy = greatest(a["bottom"] - b["top"], b["bottom"] - a["top"], lit(0.0))
    return dx * dx + dy * dy <= radius**2
