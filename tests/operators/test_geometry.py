import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from millrace.operators.components import grid_components
from millrace.operators.frames import create_small_dataframe
from millrace.operators.hull import Hull, convex_hull
from millrace.operators.matrices import gram
from tests.support import assert_same_rows, collect_tuples


def make_vector_df(spark, vectors, id_col):
    return create_small_dataframe(
        spark, enumerate(vectors), f"{id_col} bigint, vector array<double>"
    )


def brute_force_knn(queries, points, k):
    distances = np.sqrt(((queries[:, None] - points) ** 2).sum(axis=2))
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :k].tolist()
    return [
        (q, rank, p, float(distances[q, p]))
        for q, row in enumerate(nearest)
        for rank, p in enumerate(row, start=1)
    ]


def test_connected_components_merge_across_tiles(spark):
    labels = np.random.default_rng(2).permutation(200).tolist()
    positions = range(-100, 100)
    edges = [
        (labels[i], positions[i], -1, labels[i + 1], positions[i + 1], -1)
        for i in range(199)
        if i != 149
    ]
    nodes_df = create_small_dataframe(
        spark, zip(positions, labels), "place int, label bigint"
    )
    edges_df = create_small_dataframe(
        spark, edges, "a bigint, ax bigint, ay bigint, b bigint, bx bigint, by bigint"
    )
    expected = zip(positions, [min(labels[:150])] * 150 + [min(labels[150:])] * 50)
    assert_same_rows(
        collect_tuples(grid_components(nodes_df, edges_df, tile_side=4)), expected
    )


@pytest.mark.parametrize(
    ("points", "corners"),
    [
        ([(1, 1), (1, 1)], [(1, 1)]),
        ([(2, 2), (0, 0), (1, 1)], [(0, 0), (2, 2)]),
        (
            [(0, 2), (1, 0), (2, 2), (0, 0), (1, 1), (2, 0)],
            [(0, 0), (2, 0), (2, 2), (0, 2)],
        ),
    ],
)
def test_hull_excludes_duplicate_collinear_and_interior_points(points, corners):
    assert Hull.of(points).corners == corners


def test_hull_is_exact_beyond_double_precision(spark):
    big = 2**60
    df = create_small_dataframe(
        spark,
        [(0, 0), (big, big - 1), (2 * big, 2 * big), (big + 5, big + 5)],
        "x bigint, y bigint",
    )
    assert convex_hull(df, col("x"), col("y")) == [
        (0, 0),
        (big, big - 1),
        (2 * big, 2 * big),
    ]


def test_sparse_gram_matrix_matches_numpy(spark):
    def to_coo_entries(matrix):
        return [(*index, int(matrix[*index])) for index in np.argwhere(matrix).tolist()]

    matrix = np.maximum(np.random.default_rng(3).integers(-9, 4, size=(30, 20)), 0)
    matrix[0] = 3_000_000_000 * (np.arange(20) % 2) + 1
    matrix_df = create_small_dataframe(
        spark, to_coo_entries(matrix), "row int, column int, value bigint"
    )
    for gram_df in (gram(matrix_df), gram(matrix_df, columns_per_block=4)):
        assert_same_rows(collect_tuples(gram_df), to_coo_entries(matrix.T @ matrix))
