"""Convex hull of points with integer coordinates, using exact arithmetic."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from millrace.operators.batches import total

Point = tuple[int, int]


@dataclass(frozen=True)
class Hull:
    """Hull vertices, counter-clockwise from the smallest (x, y). Adding two hulls gives the hull of their union."""

    corners: list[Point]

    @classmethod
    def of(cls, points: Iterable[Point]) -> "Hull":
        """Build the hull using Andrew's monotone chain algorithm."""
        sorted_points = sorted(set(points))
        return cls(
            sorted_points
            if len(sorted_points) < 3
            else _build_half_hull(sorted_points)[:-1]
            + _build_half_hull(sorted_points[::-1])[:-1]
        )

    def __add__(self, other: "Hull") -> "Hull":
        return Hull.of(self.corners + other.corners)


def convex_hull(df: DataFrame, x: Column, y: Column) -> list[Point]:
    """Return the vertices of the convex hull.

    Only the minimum and maximum y at each x can be a vertex, and each task emits only its local hull.
    """
    extremes_df = df.groupBy(x.alias("x")).agg(
        F.min(y).alias("low"), F.max(y).alias("high")
    )
    candidates_df = extremes_df.select("x", explode(array("low", "high")))
    hull = total(candidates_df, lambda xs, ys: Hull.of(zip(map(int, xs), map(int, ys))))
    return hull.corners if hull else []


def _build_half_hull(points: list[Point]) -> list[Point]:
    chain: list[Point] = []
    for x, y in points:
        while len(chain) > 1:
            (x0, y0), (x1, y1) = chain[-2:]
            if (x1 - x0) * (y - y0) > (y1 - y0) * (x - x0):
                break
            chain.pop()
        chain.append((x, y))
    return chain
