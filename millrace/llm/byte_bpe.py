"""Byte-level BPE tokenizer with vectorised pre-tokenization, cached pair merging and lossless decoding.

The vocabulary is a rank file with one line per token: its base64-encoded bytes and its rank, which is also its id.
A piece already in the vocabulary is encoded as a single token. Otherwise, the adjacent pair with the lowest merge
rank is merged repeatedly, leftmost first on ties, until no merges remain.
"""

import base64
import heapq
from array import array
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from millrace.llm.batches import Ragged, map_column, to_python_list, sizes
from millrace.llm.columns import text_or_empty
from millrace.llm.splitting import find_piece_starts
from millrace.llm.vocabularies import PieceCache, broadcast_vocabulary

# Pieces up to this many bytes are merged in vectorised batches; longer ones are merged individually using a heap.
_SHORT_PIECE_THRESHOLD = 48
_NO_RANK = 2**31 - 1


def encode(
    docs: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row, returning the ``keep`` columns, ``token_ids`` and ``token_ends`` (byte offsets in the text).

    Null or empty text yields no tokens, special tokens are treated as ordinary text, and texts and pieces are never
    truncated. Rows are encoded independently, so null and duplicate ids pass through unchanged.
    """
    ranks_broadcast = broadcast_vocabulary(docs.sparkSession, ranks_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            output.to_lists()
            for output in _get_encoder(ranks_broadcast.value).encode(texts)
        ]

    return map_column(
        docs,
        keep,
        text_or_empty(),
        encode_batch,
        "token_ids array<int>, token_ends array<int>",
    )


def decode(
    encoded_df: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids``, returning the ``keep`` columns and the ``decoded`` bytes.

    Null decodes to empty bytes, and an unknown id raises an error. The result is binary because a slice of a token
    sequence may end in the middle of a multi-byte character.
    """
    ranks_broadcast = broadcast_vocabulary(encoded_df.sparkSession, ranks_path)

    def decode_batch(sequences: pa.Array) -> list[pa.Array]:
        ids = Ragged.from_arrow(sequences)
        token_bytes = Ragged.from_arrow(
            _load_token_bytes(ranks_broadcast.value).take(ids.values)
        )
        return [
            Ragged(token_bytes.values, token_bytes.offsets[ids.offsets]).to_binary()
        ]

    return map_column(
        encoded_df,
        keep,
        coalesce("token_ids", F.array()),
        decode_batch,
        "decoded binary",
    )


def tokens_covering(start: Column, end: Column) -> Column:
    """Return the smallest slice of ``token_ids`` covering the byte range ``[start, end)`` in a row from ``encode``."""
    first_index = F.size(F.filter("token_ends", lambda offset: offset <= start))
    last_index = F.size(F.filter("token_ends", lambda offset: offset < end))
    return F.slice(
        "token_ids",
        first_index + 1,
        when(start < end, last_index - first_index + 1).otherwise(0),
    )


class Encoder:
    """Batch BPE encoder built from the contents of a rank file."""

    def __init__(self, rank_file: bytes):
        token_bytes = _load_token_bytes(rank_file)
        self._lengths = sizes(token_bytes).astype(np.int32)
        self._ranks = ranks = {
            token: rank for rank, token in enumerate(to_python_list(token_bytes))
        }
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:split_index]] << 32 | ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, _NO_RANK)]).T.copy()
        self._cache = PieceCache(self._merge, np.int32)

    def encode(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return the token ids and their end byte offsets for each text."""
        text_bytes = Ragged.from_arrow(texts)
        ids = self._cache.expand(text_bytes, find_piece_starts(text_bytes))
        return ids, Ragged(self._lengths[ids.values], ids.offsets).running_sums()

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        short_pieces = [
            piece
            for piece in pieces
            if len(piece) <= _SHORT_PIECE_THRESHOLD and piece not in self._ranks
        ]
        ids_by_piece = (
            dict(
                zip(
                    short_pieces,
                    to_python_list(self._merge_together(short_pieces).to_binary()),
                )
            )
            if short_pieces
            else {}
        )
        return [
            ids_by_piece.get(piece) or array("i", self._merge_alone(piece)).tobytes()
            for piece in pieces
        ]

    def _pair_ranks(
        self, ids: np.ndarray, is_last: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the token at each index paired with the next token in the same piece."""
        pair_keys = ids[indices] << 32 | ids.take(indices + 1, mode="clip")
        slots = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            (self._pairs[slots] == pair_keys) & ~is_last[indices],
            self._merged[slots],
            _NO_RANK,
        )

    def _merge_together(self, pieces: list[bytes]) -> Ragged:
        """Run vectorised BPE on a batch of pieces, applying at most one merge per piece in each iteration."""
        piece_bytes = Ragged.from_arrow(pa.array(pieces, pa.large_binary()))
        ids = self._byte_ids[piece_bytes.values]
        offsets = piece_bytes.offsets
        is_last = np.zeros(len(ids), bool)
        is_last[offsets[1:] - 1] = True
        ranks = self._pair_ranks(ids, is_last, np.arange(len(ids)))
        while True:
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_merges >> 32 != _NO_RANK
            if not can_merge.any():
                return Ragged(ids.astype(np.int32), offsets)
            left_indices = best_merges[can_merge] & 0xFFFFFFFF
            ids[left_indices + 1] = ranks[left_indices]
            keep_mask = np.ones(len(ids), bool)
            keep_mask[left_indices] = False
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            offsets[1:] -= np.cumsum(can_merge)
            merged_indices = left_indices - np.arange(len(left_indices))
            stale_indices = np.concatenate([merged_indices - 1, merged_indices])
            ranks[stale_indices] = self._pair_ranks(ids, is_last, stale_indices)

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Run BPE on a single n-byte piece in O(n log n), using a min-heap and a linked list of byte positions."""
        ranks, size = self._ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        next_pos = array("i", range(1, size + 2))
        prev_pos = array("i", range(-1, size))
        heap = []

        def get_pair_rank(start: int) -> int | None:
            has_next = start >= 0 and 0 < next_pos[start] < size
            return (
                ranks.get(piece[start : next_pos[next_pos[start]]])
                if has_next
                else None
            )

        def push_candidate(start: int) -> None:
            if (rank := get_pair_rank(start)) is not None:
                heapq.heappush(heap, rank * size + start)

        for start in range(size - 1):
            push_candidate(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if get_pair_rank(start) == rank:
                right_start = next_pos[start]
                next_pos[start], next_pos[right_start] = next_pos[right_start], 0
                prev_pos[next_pos[start]] = start
                push_candidate(prev_pos[start])
                push_candidate(start)
        return [
            ranks[piece[start : next_pos[start]]]
            for start in range(size)
            if next_pos[start]
        ]


@lru_cache(maxsize=1)
def _get_encoder(rank_file: bytes) -> Encoder:
    """Return the worker process's shared encoder, so its cache is reused across tasks."""
    return Encoder(rank_file)


@lru_cache(maxsize=1)
def _load_token_bytes(rank_file: bytes) -> pa.Array:
    """Parse a rank file into an array of token bytes indexed by token id."""
    by_rank = {
        int(rank): base64.b64decode(token)
        for token, rank in map(bytes.split, rank_file.strip().splitlines())
    }
    if set(by_rank) != set(range(len(by_rank))):
        raise ValueError("ranks must count from 0 without gaps")
    return pa.array([by_rank[rank] for rank in range(len(by_rank))], pa.large_binary())
