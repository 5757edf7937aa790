import math

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import search
from millrace.llm.jobs import top_inner_products
from millrace.llm.search import summarise_segments, top_k
from millrace.operators.frames import create_small_dataframe
from tests.support import assert_same_rows, collect_tuples, write_tables

INTEGER_VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def block(vectors: np.ndarray) -> pa.Table:
    return pa.table({"vec_id": np.arange(len(vectors)), "vector": list(vectors)})


def test_segment_summaries_give_progressively_tighter_distance_lower_bounds():
    vectors = np.random.default_rng(0).normal(size=(200, 64))
    bounds = [
        np.square(level - level[0]).sum(axis=1)
        for level in [*summarise_segments(vectors), vectors]
    ]
    assert len(bounds) == 4 and (np.diff(bounds, axis=0) >= -1e-9).all()


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize("element", ["bigint", "double"])
def test_top_k_matches_brute_force(spark, metric, element):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 10, (400, 37)) + rng.integers(-20, 20, (400, 1))
    vectors[::3], vectors[10] = vectors[0], 0
    vectors = vectors / 4 if element == "double" else vectors
    schema = f"vec_id bigint, vector array<{element}>, score string"
    vectors_df = create_small_dataframe(
        spark, [(*row, "extra") for row in enumerate(vectors.tolist())], schema
    )
    scores = (
        vectors @ vectors.T
        if metric == "inner_product"
        else -np.square(vectors[:, None] - vectors).sum(axis=2)
    )
    expected = [
        (query_id, rank, neighbour_id, scores[query_id, neighbour_id].item())
        for query_id in range(0, 400, 5)
        for rank, neighbour_id in enumerate(
            sorted(
                set(range(400)) - {query_id}, key=lambda i: (-scores[query_id, i], i)
            )[:4],
            1,
        )
    ]
    assert_same_rows(
        collect_tuples(
            top_k(
                vectors_df.where("vec_id % 5 = 0"),
                vectors_df,
                4,
                metric,
                block_values=37 * 50,
            )
        ),
        expected,
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize("k", [1, 5, 1500, 3000])
@pytest.mark.parametrize("kind", ["fractions", "beyond_double_precision", "one_value"])
def test_multi_tile_block_search_matches_brute_force_exactly(metric, k, kind):
    rng = np.random.default_rng(2)
    vectors = {
        "fractions": rng.normal(size=(2500, 20)) + 3 * rng.normal(size=(2500, 1)),
        "beyond_double_precision": rng.integers(-3, 4, (2500, 9)) + 2**27,
        "one_value": rng.integers(-50, 50, (2500, 1)),
    }[kind]
    vectors[::5], vectors[7] = vectors[0], 0
    results = search._search_block(
        block(vectors[:140]), block(vectors), k, metric, vectors.dtype.type
    )
    for query_id, vector in enumerate(vectors[:140]):
        scores = (
            vectors * vector
            if metric == "inner_product"
            else -np.square(vectors - vector)
        ).sum(axis=1)
        ranked_ids = np.argsort(-scores, kind="stable")
        expected_ids = ranked_ids[ranked_ids != query_id][:k]
        query_results = results.filter(results["query_id"].to_numpy() == query_id)
        assert np.array_equal(query_results["vec_id"], expected_ids) and np.array_equal(
            query_results["score"], scores[expected_ids]
        )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_prunes_most_pairs_before_ranking_random_vectors(monkeypatch, metric):
    vectors = np.random.default_rng(3).integers(-99, 100, (4000, 64))
    candidate_counts = []
    original_lexsort = np.lexsort
    monkeypatch.setattr(
        np,
        "lexsort",
        lambda keys: candidate_counts.append(len(keys[0])) or original_lexsort(keys),
    )
    search._search_block(block(vectors[:200]), block(vectors), 5, metric, np.int64)
    assert 200 * 5 <= sum(candidate_counts) < 0.02 * 200 * 4000


def test_edge_case_rows(spark):
    rows = [
        (1, [1, 2, 3]),
        (1, [1, 2, 3]),
        (2, [5]),
        (2, [7]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9, 9]),
    ]
    vectors_df = create_small_dataframe(spark, rows, INTEGER_VECTOR_SCHEMA)
    assert sorted(
        collect_tuples(top_k(vectors_df.where("vec_id IN (1, 4)"), vectors_df, 5))
    ) == [(1, 1, 2, 5), (1, 2, 3, 0)]
    assert (
        top_k(vectors_df.limit(0), vectors_df, 5).isEmpty()
        and top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()
    )


def test_excludes_embeddings_with_non_finite_values(spark, tmp_path):
    vectors = {
        0: [1.0, -0.001],
        1: [math.nan, 1.0],
        2: [math.inf, 1.0],
        3: [0.5, 0.5],
        50: None,
    }
    rows = [(*row, None) for row in vectors.items()]
    assert collect_tuples(
        top_inner_products(spark, write_tables(tmp_path, embeddings=rows))
    ) == [(0, 1, 3, 256 * 128 - 128)]
