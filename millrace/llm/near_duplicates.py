"""Cluster near-duplicate documents using fast similarity sketches, LSH banding and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by the bands of their sketches,
and every bucket is resolved exactly, regardless of size, without enumerating all of its pairs:

1. Compare each member with the bucket's hub, its most central member. This connects typical duplicate clusters.
2. In buckets that still span several components, prune members that share too few shingles with all other
   components combined. This breaks up the large buckets caused by a common passage.
3. Compare the remaining members in tiles of bounded size, skipping pairs within the hub's component.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from millrace.llm.batches import Ragged, map_column
from millrace.llm.columns import wrap_in_struct, text_or_empty
from millrace.llm.components import connected_components
from millrace.llm.sketches import (
    compute_band_keys,
    build_shingle_sets,
    compute_minhash_sketches,
)
from millrace.operators.frames import first_per_key
from millrace.operators.joins import skew_join, with_group_aggregates
from millrace.workspace import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability about ``(1 - s ** band_bins) ** bands``. With the
    defaults, that is 5e-6 at 0.8 and 6e-9 at 0.85. ``block_shingles`` bounds memory and does not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_bins: int = 6
    block_shingles: int = 1 << 16

    def is_reached(
        self, intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        return 100 * intersection_size >= self.min_percent * (
            size_sum - intersection_size
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component) and ``kept``.

    Null texts and texts without words have no shingles and never match. Long texts are not truncated. Rows with the
    same id are treated as one document, linked to the matches of any of their texts. A row with a null id can't be
    linked: it has no component and is kept.
    """
    sketches = materialize(_compute_sketches(docs, config))
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representatives = materialize(
        sketches.where(is_linkable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), any_value("buckets").alias("buckets"))
    )
    digest_components = _with_component(
        representatives, _find_duplicate_components(docs, representatives, config)
    ).select("digest", "component")
    clustered = skew_join(
        sketches, digest_components, ["digest"], "left", spread_by=["doc_id"]
    )
    component = when(is_linkable, col("component")).otherwise(col("doc_id"))
    is_kept = component.eqNullSafe(col("doc_id"))
    return clustered.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, deterministically deduplicating rows with the same id."""
    duplicate_ids = materialize(
        find_near_duplicates(docs, config).where(~col("kept")).select("doc_id")
    )
    docs_with_id = wrap_in_struct(docs.where(col("doc_id").isNotNull())).select(
        "document.doc_id", "document"
    )
    deduplicated = first_per_key(
        docs_with_id, ["doc_id"], [xxhash64(col("document").cast("string"))]
    )
    return (
        deduplicated.join(duplicate_ids, "doc_id", "anti")
        .select("document.*")
        .union(docs.where(col("doc_id").isNull()))
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = build_shingle_sets(texts, config.shingle_words)
        band_keys = compute_band_keys(
            compute_minhash_sketches(shingle_sets, config.bands * config.band_bins),
            config.bands,
        )
        buckets = Ragged(
            band_keys.ravel().view(np.int64),
            np.arange(len(shingle_sets) + 1) * config.bands,
        )
        return [
            pa.array(shingle_sets.lengths),
            pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            buckets.to_lists(),
        ]

    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    return map_column(docs, ["doc_id"], text_or_empty(), sketch_batch, schema)


def _find_duplicate_components(
    docs: DataFrame, representatives: DataFrame, config: SimilarityConfig
) -> DataFrame:
    members = materialize(_get_bucket_members(representatives))
    shingle_sets = materialize(
        _recompute_shingle_sets(docs, members.select("id").distinct(), config)
    )
    components = connected_components(_find_hub_edges(members, shingle_sets, config))

    non_hub_members = _with_component(
        members.where(col("id") != col("hub")), components
    )
    unresolved = materialize(_filter_mixed_buckets(non_hub_members))
    if unresolved.isEmpty():
        return components
    candidates = materialize(
        unresolved.join(_prune_candidates(unresolved, shingle_sets, config), "id")
    )
    edges = materialize(
        _find_tile_edges(
            _build_tiles(candidates, components, config), shingle_sets, config
        )
    )
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return ``bucket``, ``id`` and ``hub`` for buckets with more than one member.

    The hub is the member whose shared buckets have the largest total size.
    """
    entries = representatives.select("id", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().where(col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("id"))
    members = skew_join(entries, shared_buckets, ["bucket"]).select(
        "bucket", "id", centrality.alias("company")
    )
    return with_group_aggregates(
        members, "bucket", "id", hub=F.max(struct("company", "id"))["id"]
    ).drop("company")


def _recompute_shingle_sets(
    docs: DataFrame, ids: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute shingle sets for the few documents that need them, since the sets take more space than the texts."""

    def shingle_batch(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = build_shingle_sets(texts, config.shingle_words)
        return [
            pa.array(shingle_sets.lengths),
            Ragged(shingle_sets.values.view(np.int64), shingle_sets.offsets).to_lists(),
        ]

    candidate_docs = (
        docs.select(col("doc_id").alias("id"), "text")
        .join(ids, "id", "semi")
        .distinct()
    )
    shingle_sets = map_column(
        candidate_docs,
        ["id"],
        text_or_empty(),
        shingle_batch,
        "size bigint, shingles array<bigint>",
    )
    return shingle_sets.where(col("size") > 0)


def _find_hub_edges(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pairs = members.where(col("id") != col("hub")).select("id", "hub").distinct()
    hub_sets = shingle_sets.toDF("hub", "hub_size", "hub_shingles")
    paired_sets = skew_join(
        pairs.join(shingle_sets, "id"),
        hub_sets,
        ["hub"],
        sample_from=members,
        spread_by=["id"],
    )
    intersection_size = size(array_intersect("shingles", "hub_shingles")).cast("bigint")
    return paired_sets.where(
        config.is_reached(intersection_size, col("size") + col("hub_size"))
    ).select("id", "hub")


def _filter_mixed_buckets(members: DataFrame, **aggregates: Column) -> DataFrame:
    is_mixed = F.min("component") != F.max("component")
    flagged = with_group_aggregates(
        members, "bucket", "id", is_mixed=is_mixed, **aggregates
    )
    return flagged.where("is_mixed").drop("is_mixed")


def _prune_candidates(
    unresolved: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``id`` and ``size`` for members whose component shares enough shingles with others to allow a match."""
    unresolved_sets = shingle_sets.join(
        unresolved.select("id", "component").distinct(), "id"
    )
    component_shingles = unresolved_sets.select(
        "component", explode("shingles").alias("shingle")
    ).distinct()
    shingle_counts = component_shingles.groupBy("shingle").agg(
        F.min("component").alias("component"), count("*").alias("holders")
    )
    exclusive_shingles = shingle_counts.where(col("holders") == 1)
    count_deltas = component_shingles.select("component", lit(1).alias("n")).union(
        exclusive_shingles.select("component", lit(-1))
    )
    shared_counts = count_deltas.groupBy("component").agg(F.sum("n").alias("shared"))
    with_shared_counts = skew_join(
        unresolved_sets,
        shared_counts,
        ["component"],
        sample_from=unresolved,
        spread_by=["id"],
    )
    # Upper bound on similarity: the best possible match is a set containing only the shared shingles.
    candidates = with_shared_counts.where(
        config.is_reached(col("shared"), col("size") + col("shared"))
    )
    return candidates.groupBy("id").agg(F.sum("size").alias("size"))


def _build_tiles(
    candidates: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Hash-partition each bucket's members into blocks and pair each outer block with every block.

    Outer blocks hold the members outside the hub's component and are numbered first.
    """
    hub_components = components.toDF("hub", "hub_component")
    is_outer = col("component") != coalesce("hub_component", "hub")

    def count_blocks(condition: Column) -> Column:
        return least(
            count_if(condition),
            ceil(F.sum(when(condition, col("size"))) / config.block_shingles),
        )

    members = _filter_mixed_buckets(
        skew_join(candidates, hub_components, ["hub"], "left"),
        outer=count_blocks(is_outer),
        inner=count_blocks(~is_outer),
        # Different bands often produce buckets with identical members; a shared key deduplicates them.
        line_up=xxhash64(bit_xor(xxhash64("id")), F.min("id")),
    )
    id_hash = xxhash64("id")
    n_outer = col("outer")
    n_inner = col("inner")
    block_pairs = members.select(
        "line_up",
        "id",
        "component",
        when(is_outer, pmod(id_hash, n_outer))
        .otherwise(n_outer + pmod(id_hash, n_inner))
        .alias("block"),
        explode(
            sequence(lit(0), when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1)
        ).alias("partner"),
    )
    return block_pairs.select(
        xxhash64(
            "line_up", least("block", "partner"), greatest("block", "partner")
        ).alias("tile"),
        (col("block") <= col("partner")).alias("is_row"),
        (col("block") >= col("partner")).alias("is_column"),
        "id",
        "component",
    ).distinct()


def _find_tile_edges(
    tiles: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between components, at most one per merge, so each tile outputs fewer rows than it receives."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        shingles = Ragged.from_arrow(tile["shingles"].combine_chunks())
        distinct_shingles, codes = np.unique(shingles.values, return_inverse=True)
        set_sizes = shingles.lengths
        is_column = tile["is_column"].to_numpy()
        column_sets = Ragged.from_lengths(
            codes[shingles.per_value(is_column)], set_sizes[is_column]
        )
        components = tile["component"].to_numpy().copy()
        edges = []
        for row in np.flatnonzero(tile["is_row"].to_numpy() & is_column.any()):
            in_row_set = np.zeros(len(distinct_shingles), bool)
            in_row_set[codes[shingles.offsets[row] : shingles.offsets[row + 1]]] = True
            intersection_sizes = np.add.reduceat(
                in_row_set[column_sets.values], column_sets.offsets[:-1], dtype=np.int64
            )
            matched_components = components[is_column][
                config.is_reached(
                    intersection_sizes, set_sizes[row] + set_sizes[is_column]
                )
            ]
            for other in set(matched_components.tolist()) - {components[row]}:
                edges.append({"a": components[row], "b": other})
                components[components == other] = components[row]
        return pa.Table.from_pylist(
            edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )

    return (
        tiles.join(shingle_sets, "id")
        .drop("id", "size")
        .groupBy("tile")
        .applyInArrow(compare_tile, "a bigint, b bigint")
    )
