"""Score documents by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

The target model is trained on the target documents and the background model on all documents. Both use the same
full-corpus vocabulary, order and smoothing, and background counts are scaled to the size of the target corpus.

The counts are too large to broadcast, and a per-token join would shuffle several times the corpus size. Instead,
documents are hash-partitioned into blocks. Each block sends its distinct n-grams and their counts, packed into bytes,
to the shards that own them, and each shard responds with the global counts in request order. A frequent n-gram thus
costs one entry per block, no n-gram is pruned, and a task holds only one block or one shard. Within a shard, n-grams
are identified by 48-bit fingerprints.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from millrace.llm import packing
from millrace.llm.batches import Ragged, split_batch_by_size, sizes
from millrace.llm.columns import text_or_empty
from millrace.llm.hashing import mix_hash64, hash_words
from millrace.workspace import releasing_shuffles, ship_library

_SCORES_SCHEMA = "doc_id bigint, n_words bigint, in_target boolean, target_bits double, background_bits double"


@dataclass(frozen=True)
class NgramModel:
    """Settings shared by the target and background models.

    ``pseudo_count`` is the additive smoothing for unigrams. Each higher order uses the next lower order as a prior
    worth ``prior_weight`` observations. ``block_words`` bounds task memory and does not affect the model.
    """

    order: int = 2
    pseudo_count: float = 0.5
    prior_weight: float = 1000.0
    block_words: int = 1_500_000

    def __post_init__(self) -> None:
        if min(self.order, self.pseudo_count, self.prior_weight, self.block_words) <= 0:
            raise ValueError("all settings of an n-gram model must be positive")


def cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame, model: NgramModel = NgramModel()
) -> DataFrame:
    """Score each document by its similarity to the target documents, whose ``doc_id`` values are in ``target_ids``.

    Returns one row per input row with ``doc_id``, ``n_words``, ``in_target``, ``target_bits``, ``background_bits``
    and ``score``. The bits columns hold the mean loss per word after ASCII lowercasing, and the score is their
    difference: lower means closer to the target. Each row is scored without its own counts (leave-one-out), so
    documents inside and outside the target are comparable.

    Null texts and texts without words have null losses; long texts are not truncated. Duplicate rows are counted
    separately and get equal scores. A row with a null id is never in the target. An empty target makes every score 0.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    vocabulary_size, n_words = _count_vocabulary(texts)
    n_blocks = max(
        math.ceil(n_words / model.block_words), spark.sparkContext.defaultParallelism
    )

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_count_requests(block, model, shards=n_blocks)

    def score(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block, responses, model, vocabulary_size)

    # A marker row with null text flags its id as a target and hashes to the same block as that document.
    target_markers = (
        target_ids.select(col("doc_id").cast("bigint"))
        .dropna()
        .distinct()
        .withColumn("text", lit(None))
    )
    partitioned = (
        texts.union(target_markers)
        .withColumn("block", _block(n_blocks))
        .repartitionById(n_blocks, "block")
    )
    responses = (
        partitioned.groupBy("block")
        .applyInArrow(
            build_requests,
            "asker int, length int, shard int, ngrams binary, counts binary",
        )
        .repartitionById(n_blocks, "shard")
        .groupBy("length", "shard")
        .applyInArrow(
            _aggregate_shard_counts, "asker int, length int, shard int, totals binary"
        )
        .repartitionById(n_blocks, "asker")
    )
    scored = (
        partitioned.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(score, _SCORES_SCHEMA)
    )
    return scored.withColumn("score", col("target_bits") - col("background_bits"))


def _block(n_blocks: int) -> Column:
    return pmod(xxhash64(coalesce("doc_id", xxhash64("text"))), lit(n_blocks)).cast(
        "int"
    )


def _count_vocabulary(texts: DataFrame) -> tuple[int, int]:
    """Return the exact vocabulary size and total word count."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_size(batch, sizes(batch["text"])):
                words, counts = np.unique(
                    hash_words(chunk["text"]).values, return_counts=True
                )
                yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    with releasing_shuffles(texts.sparkSession):
        partial_counts = texts.select("text").mapInArrow(
            count_words, "word bigint, n bigint"
        )
        word_counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        [(vocabulary_size, n_words)] = word_counts.select(
            count("*"), F.sum("n")
        ).collect()
    return vocabulary_size, n_words or 0


def _unpack_documents(block: pa.Table) -> tuple[pa.ChunkedArray, np.ndarray, Ragged]:
    """Return a block's document ids, target membership flags and word hashes."""
    docs = block.filter(pc.field("text").is_valid())
    target_markers = block.filter(pc.field("text").is_null())
    in_target = pc.is_in(
        docs["doc_id"], target_markers["doc_id"].combine_chunks()
    ).to_numpy()
    return docs["doc_id"], in_target, hash_words(docs["text"].combine_chunks())


def _hash_ngrams(
    words: Ragged, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length up to ``order``, a mask of the words that end an n-gram of that length, and the n-gram hashes.

    The zero-length n-gram occurs at every word, so its counts are the sizes of the two corpora.
    """
    positions = words.positions()
    hashes = np.zeros_like(words.values)
    for length in range(order + 1):
        ends_ngram = positions >= length - 1
        yield length, ends_ngram, hashes[ends_ngram]
        if length < order:
            hashes = mix_hash64(np.roll(hashes, 1) + words.values)


def _split_packed_values(packed: Ragged, bounds: np.ndarray) -> pa.BinaryArray:
    """Concatenate the packed values between each pair of consecutive bounds into one binary value."""
    return Ragged(packed.values, packed.offsets[bounds]).to_binary()


def _flatten_cells(cells: pa.ChunkedArray) -> np.ndarray:
    return Ragged.from_arrow(cells.combine_chunks()).values


def _build_count_requests(block: pa.Table, model: NgramModel, shards: int) -> pa.Table:
    """Pack the block's distinct n-gram hashes and their target and corpus counts, one request per length and shard."""
    _, in_target, words = _unpack_documents(block)
    is_target_word = words.per_value(in_target)
    requests = []
    for length, ends_ngram, hashes in _hash_ngrams(words, model.order):
        distinct_hashes, corpus_counts = np.unique(hashes, return_counts=True)
        target_hashes = np.sort(hashes[is_target_word[ends_ngram]])
        target_counts = np.diff(
            np.searchsorted(target_hashes, distinct_hashes), append=len(target_hashes)
        )
        shard_ids, starts = np.unique(
            ((distinct_hashes >> 32) * shards >> 32).astype(np.int32), return_index=True
        )
        bounds = np.append(starts, len(distinct_hashes))
        columns = {
            "asker": pa.repeat(block["block"][0], len(shard_ids)),
            "length": np.full(len(shard_ids), length, np.int32),
            "shard": shard_ids,
            "ngrams": Ragged(
                packing.pack_fingerprints(distinct_hashes),
                bounds * packing.FINGERPRINT_BYTES,
            ).to_binary(),
            "counts": _split_packed_values(
                packing.pack_counts(
                    np.column_stack([target_counts, corpus_counts]).ravel()
                ),
                2 * bounds,
            ),
        }
        requests.append(pa.table(columns))
    return pa.concat_tables(requests)


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum a shard's counts per n-gram and replace each request's partial counts with the totals."""
    _, codes = np.unique(
        packing.unpack_fingerprints(_flatten_cells(requests["ngrams"])),
        return_inverse=True,
    )
    counts = packing.unpack_counts(_flatten_cells(requests["counts"])).reshape(-1, 2)
    for count_column in counts.T:
        count_column[:] = np.bincount(codes, count_column)[codes]
    bounds = (
        np.cumsum(np.append(0, sizes(requests["ngrams"]))) // packing.FINGERPRINT_BYTES
    )
    totals = _split_packed_values(packing.pack_counts(counts.ravel()), 2 * bounds)
    return requests.select(["asker", "length", "shard"]).append_column("totals", totals)


def _score_block(
    block: pa.Table, responses: pa.Table, model: NgramModel, vocabulary_size: int
) -> pa.Table:
    doc_ids, in_target, words = _unpack_documents(block)
    row_indices = words.row_numbers()
    is_target_word = words.per_value(in_target)

    def get_leave_one_out_counts(
        length: int, ends_ngram: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the (target, corpus) counts of the n-gram ending at each word, excluding the word's own input row."""
        packed = responses.filter(pc.field("length") == length).sort_by("shard")[
            "totals"
        ]
        target_counts, corpus_counts = (
            packing.unpack_counts(_flatten_cells(packed)).reshape(-1, 2).T
        )
        _, codes = np.unique(hashes, return_inverse=True)
        _, doc_ngram_codes, doc_ngram_counts = np.unique(
            row_indices[ends_ngram] << 32 | codes,
            return_inverse=True,
            return_counts=True,
        )
        counts = np.zeros((2, len(row_indices)))
        counts[0, ends_ngram] = (
            target_counts[codes]
            - doc_ngram_counts[doc_ngram_codes] * is_target_word[ends_ngram]
        )
        counts[1, ends_ngram] = corpus_counts[codes] - doc_ngram_counts[doc_ngram_codes]
        return counts

    ngrams = _hash_ngrams(words, model.order)
    context_counts = get_leave_one_out_counts(*next(ngrams))
    scale = context_counts[0] / np.maximum(context_counts[1], 1)
    context_counts[1] = context_counts[0]
    probs = np.full(context_counts.shape, 1 / max(vocabulary_size, 1))
    for length, ends_ngram, hashes in ngrams:
        counts = get_leave_one_out_counts(length, ends_ngram, hashes)
        counts[1] *= scale
        prior = (
            model.pseudo_count * vocabulary_size if length == 1 else model.prior_weight
        )
        probs = (counts + prior * probs) / (context_counts * ends_ngram + prior)
        context_counts = np.roll(counts, 1, axis=1)

    def compute_cross_entropy(word_probs: np.ndarray) -> pa.Array:
        total_bits = np.bincount(row_indices, -np.log2(word_probs), len(words))
        return pa.array(
            total_bits / np.maximum(words.lengths, 1), mask=words.lengths == 0
        )

    losses = {
        "target_bits": compute_cross_entropy(probs[0]),
        "background_bits": compute_cross_entropy(probs[1]),
    }
    return pa.table(
        {"doc_id": doc_ids, "n_words": words.lengths, "in_target": in_target, **losses}
    )
