"""Shared tokenization utilities: vocabulary broadcasting and worker-side caching of encoded text pieces."""

from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from millrace.llm.batches import Ragged, to_python_list
from millrace.llm.splitting import find_chunk_starts

MAX_VOCABULARY_BYTES = 64 << 20
MAX_CACHED_PIECES = 1 << 19
MAX_CACHED_PIECE_LENGTH = 32

_PROBE_TEXT = "It's one,two.Three  four.\n\n five\tsix, 1,234.5 é."


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a local vocabulary file, so that it doesn't have to be installed on the workers."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer without truncation or padding. It must encode ``find_chunk_starts`` chunks independently."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> list[int]:
        return tokenizer.encode(text.decode(), add_special_tokens=False).ids

    probe = _PROBE_TEXT.encode()
    boundaries = [*find_chunk_starts(Ragged.from_arrow(pa.array([probe]))), len(probe)]
    if encode(probe) != list(
        chain.from_iterable(
            encode(probe[start:end]) for start, end in pairwise(boundaries)
        )
    ):
        raise ValueError(
            "the tokenizer must split at white space and between letters and punctuation"
        )
    return tokenizer


class PieceCache:
    """A bounded cache mapping text pieces to arrays that are expensive to compute.

    ``compute`` receives the distinct uncached pieces and returns the bytes of a ``dtype`` array for each.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], list[bytes]],
        dtype: np.dtype,
        capacity: int = MAX_CACHED_PIECES,
    ):
        self._compute = compute
        self._dtype = np.dtype(dtype)
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def expand(self, texts: Ragged, starts: np.ndarray) -> Ragged:
        """Map each piece to its array and concatenate the results per text."""
        dict_encoded = (
            Ragged(texts.values, np.append(starts, len(texts.values)))
            .to_binary()
            .dictionary_encode()
        )
        results = pa.array(
            self._look_up(to_python_list(dict_encoded.dictionary)), pa.large_binary()
        )
        expanded = Ragged.from_arrow(results.take(dict_encoded.indices))
        offsets = (
            expanded.offsets[np.searchsorted(starts, texts.offsets)]
            // self._dtype.itemsize
        )
        return Ragged(expanded.values.view(self._dtype), offsets)

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        cache = self._known
        results = list(map(cache.get, pieces))
        if miss_indices := [
            index for index, result in enumerate(results) if result is None
        ]:
            uncached_pieces = [pieces[index] for index in miss_indices]
            for index, piece, result in zip(
                miss_indices,
                uncached_pieces,
                self._compute(uncached_pieces),
                strict=True,
            ):
                results[index] = result
                if len(piece) <= MAX_CACHED_PIECE_LENGTH:
                    cache[piece] = result
        if len(cache) > self._capacity:
            # Evict the newest entries first (LIFO), since frequent pieces tend to be cached early.
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        return results
