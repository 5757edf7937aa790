"""Batch decoding of small PNG files, for which Spark's decoder setup takes far longer than the read itself."""

import struct
import zlib

import numpy as np

MAX_FILE_BYTES = 1 << 15

_PNG_HEADER_PREFIX = b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR"
# Channel count keyed by (bit depth, colour type, compression method, filter method, interlace method).
_CHANNELS = {(8, 0, 0, 0, 0): 1, (8, 2, 0, 0, 0): 3, (8, 6, 0, 0, 0): 4}
_MAX_PIXELS = 64 * 64


def decompress_scanlines(content: bytes) -> tuple[tuple[int, int, int], bytes] | None:
    """Return the (height, width, channels) and scanlines of a small, valid 8-bit greyscale or RGB(A) PNG, else None."""
    if not content.startswith(_PNG_HEADER_PREFIX):
        return None
    try:
        width, height, *format_fields = struct.unpack_from(
            ">II5B", content, len(_PNG_HEADER_PREFIX)
        )
        channels, offset, idat_chunks = _CHANNELS.get(tuple(format_fields)), 8, []
        if channels is None or not 0 < width * height <= _MAX_PIXELS:
            return None
        while (chunk_header := struct.unpack_from(">I4s", content, offset))[
            1
        ] != b"IEND":
            if chunk_header[1] == b"IDAT":
                idat_chunks.append(content[offset + 8 : offset + 8 + chunk_header[0]])
            elif idat_chunks:
                break
            offset += 12 + chunk_header[0]
        stride = 1 + width * channels
        decompressor = zlib.decompressobj()
        scanlines = decompressor.decompress(b"".join(idat_chunks), height * stride + 1)
    except (struct.error, zlib.error):
        return None
    is_valid = (
        decompressor.eof
        and len(scanlines) == height * stride
        and max(scanlines[::stride]) <= 4
    )
    return ((height, width, channels), scanlines) if is_valid else None


def unfilter_scanlines(
    images: list[bytes], height: int, width: int, channels: int
) -> np.ndarray:
    """Reverse the PNG scanline filters and return pixel values indexed by image, row, column and channel.

    Each value is stored as the residual of a prediction from its left and upper neighbours, so all pixels on an
    anti-diagonal can be reconstructed in one vectorized step.
    """
    scanlines = np.frombuffer(b"".join(images), np.uint8).reshape(
        len(images), height, -1
    )
    filter_types = scanlines[:, :, :1]
    residuals = scanlines[:, :, 1:].reshape(-1, height, width, channels)
    padded = np.zeros((len(images), height + 1, width + 1, channels), dtype=np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(diagonal - width + 1, 0), min(diagonal + 1, height))
        x = diagonal - y
        left, above, upper_left = (
            padded[:, y + 1, x],
            padded[:, y, x + 1],
            padded[:, y, x],
        )
        dist_left, dist_above, dist_upper_left = (
            np.abs(left + above - upper_left - neighbour)
            for neighbour in (left, above, upper_left)
        )
        nearest_upper = np.where(dist_above <= dist_upper_left, above, upper_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_above, dist_upper_left), left, nearest_upper
        )
        prediction = np.choose(
            filter_types[:, y], [0, left, above, (left + above) // 2, paeth]
        )
        padded[:, y + 1, x + 1] = (residuals[:, y, x] + prediction) & 0xFF
    return padded[:, 1:, 1:]
