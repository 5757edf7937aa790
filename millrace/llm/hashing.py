"""64-bit hashes of words and word sequences, used as compact keys for set operations and counting."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from millrace.llm.batches import Ragged, to_python_list, sizes

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def mix_hash64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer. Each seed gives a different pseudo-random permutation of the uint64 range."""
    mixed = values + (seed + 1) * _INCREMENT % 2**64
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def combine(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Combine the arrays element-wise into order-dependent hashes."""
    combined = np.uint64(0)
    for part in parts:
        combined = mix_hash64(combined + part)
    return combined


def hash_words(texts: pa.Array) -> Ragged:
    """Return the word hashes of each text in order, after ASCII lowercasing and splitting on whitespace."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = to_python_list(encoded.dictionary.cast(pa.binary()))
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    codes = encoded.indices.to_numpy()
    # Drop the empty tokens produced by leading or trailing whitespace.
    return Ragged.from_lengths(hashes[codes], sizes(tokens)).where(
        (sizes(encoded.dictionary) > 0)[codes]
    )
