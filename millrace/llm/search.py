"""Exact top-k search with multi-resolution pruning on segment statistics (based on Hwang, Han and Ahn, 2012).

Each vector is split into segments, each summarised by its mean and standard deviation. Scaled by the square root of
the segment length, the summary preserves the vector's norm, and the distance between two summaries is a lower bound
on the distance between their vectors. Since ``2 q·x = |q|² + |x|² - |q - x|²``, this also gives an upper bound
on the inner product. Candidates are pruned from the coarsest resolution to the finest, where each segment is a
single value, and only the remaining candidates are scored exactly.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task searches pairs of blocks.
Nothing is broadcast, so both sides may be large. A task splits its blocks into tiles and, for each pair of tiles,
computes bounds for all remaining candidates with one matrix multiplication per resolution.
"""

import math
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from millrace.functions.numbers import is_finite
from millrace.llm.batches import Ragged, sizes
from millrace.workspace import materialize, ship_library

Metric = Literal["inner_product", "euclidean"]

BLOCK_VALUES = 1 << 21
# The bounds for a pair of tiles take 1 MB, so they fit in a core's cache. High-dimensional tiles have fewer rows.
_QUERIES_PER_TILE = 128
_CANDIDATES_PER_TILE = 1024
_TILE_VALUES = 1 << 18
# Bounds are widened by this fraction of the squared norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates (all if fewer) as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector`` columns. The score is the inner product or the negated squared
    distance, and is an exact bigint if both inputs have integer vectors. Ties go to the smaller id, and a query never
    matches its own id. Rows with a null id, a null vector, or a null or non-finite element are ignored. Rows are
    deduplicated by id, keeping the vector that sorts first. Shorter vectors are zero-padded.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(f"can't search for {k} neighbours by {metric}")
    spark = candidates.sparkSession
    ship_library(spark)
    element_types = (
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    )
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    score_type, dtype = ("bigint", np.int64) if is_integral else ("double", np.float64)
    queries, candidates = materialize(_deduplicate_valid_vectors(queries)), materialize(
        _deduplicate_valid_vectors(candidates)
    )

    (n_queries, query_width), (n_candidates, candidate_width) = (
        df.select(count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    )
    block_rows = max(block_values // max(query_width or 1, candidate_width or 1, k), 1)
    query_blocks = max(math.ceil(n_queries / block_rows), 1)
    candidate_blocks = math.ceil(
        max(
            n_candidates / block_rows,
            spark.sparkContext.defaultParallelism / query_blocks,
        )
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table, k, metric, dtype)

    keys = ["query_block", "candidate_block"]
    matches = (
        _replicate_across_blocks(queries, query_blocks, candidate_blocks, *keys)
        .groupBy(*keys)
        .cogroup(
            _replicate_across_blocks(
                candidates, candidate_blocks, query_blocks, *reversed(keys)
            ).groupBy(*keys)
        )
        .applyInArrow(search, f"query_id bigint, vec_id bigint, score {score_type}")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def summarise_segments(vectors: np.ndarray) -> list[np.ndarray]:
    """Return one summary matrix per resolution, from coarse to fine (segment lengths ..., 32, 8 and 2)."""
    width, summaries, length = vectors.shape[1], [], 2
    while length < width:
        padded = np.pad(vectors.astype(np.float64), [(0, 0), (0, -width % length)])
        segments = padded.reshape(len(vectors), math.ceil(width / length), length)
        summaries.insert(
            0,
            math.sqrt(length)
            * np.hstack([segments.mean(axis=2), segments.std(axis=2)]),
        )
        length *= 4
    return summaries


def _deduplicate_valid_vectors(rows: DataFrame) -> DataFrame:
    is_valid = forall("vector", is_finite) & col("vec_id").isNotNull()
    by_id = rows.where(is_valid).groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.min("vector").alias("vector"))


def _replicate_across_blocks(
    rows: DataFrame,
    n_blocks: int,
    n_other_blocks: int,
    block_col: str,
    other_block_col: str,
) -> DataFrame:
    """Assign each row to a block by hashing its id, and replicate it once per block of the other side."""
    block = pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    other_block = explode(sequence(lit(0), lit(n_other_blocks - 1)))
    return rows.select(
        "vec_id", "vector", block.alias(block_col), other_block.alias(other_block_col)
    )


class _Tile:
    """A batch of query or candidate vectors with precomputed squared norms and summaries."""

    def __init__(self, rows: pa.Table, width: int, dtype: type):
        vectors = Ragged.from_arrow(rows["vector"].combine_chunks())
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = np.zeros((len(rows), width), dtype)
        self.vectors[np.arange(width) < vectors.lengths[:, None]] = vectors.values
        self.squares = np.square(self.vectors, dtype=np.float64).sum(axis=1)
        self.summaries = [*summarise_segments(self.vectors), self.vectors]


def _search_block(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    metric: Metric,
    dtype: type,
) -> pa.Table:
    width = max(
        sizes(table["vector"]).max(initial=0)
        for table in (query_table, candidate_table)
    )
    max_rows = max(_TILE_VALUES // max(width, 1), 1)

    def split_into_tiles(table: pa.Table, size: int) -> list[_Tile]:
        return [
            _Tile(table.slice(start, size), width, dtype)
            for start in range(0, len(table), size)
        ]

    # Randomise the candidate order so the first tile sets a high pruning threshold, however the input was sorted.
    candidate_table = candidate_table.take(
        np.random.default_rng(0).permutation(len(candidate_table))
    )
    queries = split_into_tiles(query_table, min(_QUERIES_PER_TILE, max_rows))
    candidates = split_into_tiles(candidate_table, min(_CANDIDATES_PER_TILE, max_rows))
    a, b = (
        math.sqrt(max((tile.squares.max() for tile in tiles), default=0))
        for tiles in (queries, candidates)
    )
    if (
        dtype is np.int64
        and (a * b if metric == "inner_product" else (a + b) ** 2) >= 2.0**63
    ):
        raise OverflowError(
            "the scores of these vectors may not fit 64 bits; cast them to double"
        )
    matches = [
        _empty_matches(dtype),
        *(_find_best_matches(tile, candidates, k, metric) for tile in queries),
    ]
    return pa.table(
        [np.concatenate(parts) for parts in zip(*matches)],
        names=["query_id", "vec_id", "score"],
    )


def _empty_matches(dtype: type) -> tuple[np.ndarray, ...]:
    return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype)


def _find_best_matches(
    queries: _Tile, candidates: list[_Tile], k: int, metric: Metric
) -> tuple[np.ndarray, ...]:
    """Return top-k matches as query ids, candidate ids and scores, pruning each tile by the current k-th best score."""
    rows, ids, scores = _empty_matches(queries.vectors.dtype)
    thresholds = np.full(len(queries.ids), -math.inf)
    for tile in candidates:
        new_rows, columns = _prune_pairs(queries, tile, thresholds, k, metric)
        rows = np.append(rows, new_rows)
        ids = np.append(ids, tile.ids[columns])
        scores = np.append(
            scores, _compute_exact_scores(queries, new_rows, tile, columns, metric)
        )
        order = np.lexsort((ids, -scores, rows))
        ranks = Ragged.from_lengths(order, np.bincount(rows)).positions() + 1
        top_indices = order[ranks <= k]
        kth_indices = order[ranks == k]
        thresholds[rows[kth_indices]] = scores[kth_indices]
        rows = rows[top_indices]
        ids = ids[top_indices]
        scores = scores[top_indices]
    return queries.ids[rows], ids, scores


def _prune_pairs(
    queries: _Tile, candidates: _Tile, thresholds: np.ndarray, k: int, metric: Metric
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile-local query and candidate indices of the pairs not pruned at any resolution.

    Bounds only get tighter, so a candidate advances to the next resolution as long as it could match any query.
    """
    # A score is at most scale * (dot product of the summaries) + norm_weight * (sum of the squared norms).
    scale, norm_weight = (
        (1.0, _BOUND_TOLERANCE / 2)
        if metric == "inner_product"
        else (2.0, _BOUND_TOLERANCE - 1)
    )

    def is_below_threshold(
        upper_bounds: np.ndarray, min_scores: np.ndarray
    ) -> np.ndarray:
        return upper_bounds < (min_scores - norm_weight * queries.squares)[:, None]

    remaining = np.arange(len(candidates.ids))
    for query_summaries, candidate_summaries in zip(
        queries.summaries, candidates.summaries
    ):
        columns = remaining
        upper_bounds = (scale * query_summaries) @ candidate_summaries[columns].astype(
            np.float64, copy=False
        ).T
        upper_bounds += norm_weight * candidates.squares[columns]
        keep_mask = ~is_below_threshold(upper_bounds, thresholds)
        remaining = columns[keep_mask.any(axis=0)]
    if np.count_nonzero(keep_mask) > 2 * (k + 1) * len(queries.ids):
        # Thresholds are still low, so raise them using this tile's top k + 1 candidates (one may be the query itself).
        top_cols = columns[np.argpartition(upper_bounds, -k - 1)[:, -k - 1 :]]
        scores = _compute_exact_scores(
            queries,
            np.arange(len(top_cols)).repeat(k + 1),
            candidates,
            top_cols.ravel(),
            metric,
        )
        keep_mask &= ~is_below_threshold(
            upper_bounds, scores.reshape(top_cols.shape).min(axis=1)
        )
    rows, mask_cols = np.unravel_index(np.flatnonzero(keep_mask), keep_mask.shape)
    is_not_self = queries.ids[rows] != candidates.ids[columns[mask_cols]]
    return rows[is_not_self], columns[mask_cols[is_not_self]]


def _compute_exact_scores(
    queries: _Tile,
    rows: np.ndarray,
    candidates: _Tile,
    columns: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    """Score the given pairs in tile-sized batches, since ties can leave every pair unpruned."""
    scores = np.empty(len(rows), queries.vectors.dtype)
    for start in range(0, len(rows), _QUERIES_PER_TILE):
        batch = slice(start, start + _QUERIES_PER_TILE)
        q = queries.vectors[rows[batch]]
        x = candidates.vectors[columns[batch]]
        scores[batch] = (
            (x * q).sum(axis=1)
            if metric == "inner_product"
            else -np.square(x - q).sum(axis=1)
        )
    return scores
