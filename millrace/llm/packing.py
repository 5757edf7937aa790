"""Compact binary encodings for the counts and hashes that dominate shuffle size.

Packed arrays can be split and concatenated at value boundaries.
"""

import numpy as np

from millrace.llm.batches import Ragged

FINGERPRINT_BYTES = 6

_VARINT_LIMITS = 1 << np.arange(7, 63, 7)


def pack_counts(counts: np.ndarray) -> Ragged:
    """Encode each non-negative count as one row of varint (unsigned LEB128) bytes.

    Each byte holds seven bits, least significant group first, with the continuation bit set on all but the last byte.
    """
    widths = np.searchsorted(_VARINT_LIMITS, counts, side="right") + 1
    packed = Ragged.from_lengths(np.empty(widths.sum(), np.uint8), widths)
    offsets = packed.offsets[:-1]
    while len(counts):
        has_more = counts > 0x7F
        packed.values[offsets] = (
            counts.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        )
        counts = counts[has_more] >> 7
        offsets = offsets[has_more] + 1
    return packed


def unpack_counts(data: np.ndarray) -> np.ndarray:
    offsets = np.flatnonzero(data <= 0x7F)
    counts = data[offsets].astype(np.int64)
    pending_indices = np.arange(len(offsets))
    while len(offsets):
        has_more = data[offsets - 1] > 0x7F
        pending_indices = pending_indices[has_more]
        offsets = offsets[has_more] - 1
        counts[pending_indices] = counts[pending_indices] << 7 | data[offsets] & 0x7F
    return counts


def pack_fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Return the low ``FINGERPRINT_BYTES`` bytes of each 64-bit hash as a flat byte array."""
    return (
        hashes.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, :FINGERPRINT_BYTES]
        .ravel()
    )


def unpack_fingerprints(data: np.ndarray) -> np.ndarray:
    return (
        np.pad(
            data.reshape(-1, FINGERPRINT_BYTES), [(0, 0), (0, 8 - FINGERPRINT_BYTES)]
        )
        .view("<u8")
        .ravel()
    )
