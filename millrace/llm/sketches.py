"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import numpy as np
import pyarrow as pa

from millrace.llm.batches import Ragged
from millrace.llm.hashing import combine, mix_hash64, hash_words

EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 40


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles. A shorter text forms one shingle."""
    words = hash_words(texts)
    positions = words.positions()
    words_remaining = words.per_value(words.lengths) - positions
    hashes = combine(
        np.roll(words.values, -offset) * (words_remaining > offset)
        for offset in range(width)
    )
    shingles = Ragged(hashes, words.offsets).where(
        (words_remaining >= width) | (positions == 0)
    )
    for row in shingles:
        row.sort()
    return shingles.where(
        (shingles.values != np.roll(shingles.values, 1)) | (shingles.positions() == 0)
    )


def compute_minhash_sketches(sets: Ragged, bins: int) -> np.ndarray:
    """Return a sketch of ``bins`` values per set. The per-bin collision probability equals the Jaccard similarity.

    Each round hashes every element to one bin, and a bin keeps the minimum value from the first round that
    populates it. After ``bins`` such rounds, another ``bins`` rounds assign all elements to each bin in turn, so a
    non-empty set fills every bin. Completed sketches skip the remaining rounds, giving an expected cost of
    O(size + bins log bins), while the number of matching bins concentrates as for independent MinHash values.
    """
    sketches = np.full((len(sets), bins), EMPTY)
    elements = sets.values
    row_offsets = sets.row_numbers() * bins
    lengths = sets.lengths
    active_rows = np.flatnonzero(lengths)
    for i in range(2 * bins):
        if not len(active_rows):
            break
        hashes = mix_hash64(elements, i)
        bin_index = (
            ((hashes >> _VALUE_BITS) * bins >> 64 - _VALUE_BITS).view(np.int64)
            if i < bins
            else i - bins
        )
        np.minimum.at(
            sketches.reshape(-1),
            row_offsets + bin_index,
            hashes & (1 << _VALUE_BITS) - 1 | i << _VALUE_BITS,
        )
        has_empty_bin = sketches[active_rows].max(axis=1) == EMPTY
        if not has_empty_bin.all():
            keep_mask = np.repeat(has_empty_bin, lengths[active_rows])
            elements = elements[keep_mask]
            row_offsets = row_offsets[keep_mask]
            active_rows = active_rows[has_empty_bin]
    return sketches


def compute_band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Return one LSH key per sketch and band. Sketches share a key if they match in every bin of the band."""
    banded = sketches.reshape(len(sketches), bands, -1)
    return combine([np.arange(bands, dtype=np.uint64), *np.moveaxis(banded, 2, 0)])
