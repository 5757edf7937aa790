import struct
import zlib
from itertools import product

import numpy as np

from millrace.sources import pictures
from millrace.sources.small_png import decompress_scanlines
from tests.support import assert_same_rows, collect_tuples


def make_random_png(seed, width, height, channels):
    """Build a PNG in which each scanline has a random filter type followed by random filtered bytes."""

    def make_chunk(chunk_type, data):
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    scanlines = np.random.default_rng(seed).integers(
        256, size=(height, 1 + width * channels), dtype=np.uint8
    )
    scanlines[:, 0] %= 5
    header = make_chunk(
        b"IHDR",
        struct.pack(">II5B", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0),
    )
    compressed = zlib.compress(scanlines.tobytes())
    return (
        b"\x89PNG\r\n\x1a\n"
        + header
        + make_chunk(b"IDAT", compressed[:5])
        + make_chunk(b"IDAT", compressed[5:])
        + make_chunk(b"IEND", b"")
    )


def test_small_pngs_skip_image_scan_and_match_spark_decoder(
    spark, tmp_path, monkeypatch
):
    for seed, shape in enumerate(product((1, 7, 64), (1, 30), (1, 3, 4))):
        (tmp_path / f"{seed}.png").write_bytes(make_random_png(seed, *shape))
    expected = collect_tuples(pictures._scan(spark, str(tmp_path), [str(tmp_path)]))
    monkeypatch.delattr(pictures, "_scan")
    assert_same_rows(
        collect_tuples(pictures.read_images(spark, str(tmp_path))), expected
    )


def test_large_and_truncated_pngs_fall_back_to_batched_scans(
    spark, tmp_path, monkeypatch
):
    # The truncated file is synthetic test data.
    contents = dict.fromkeys(
        ["a.png", "b.png", "[c].png"], make_random_png(0, 70, 70, 1)
    )
    contents["cut.png"] = make_random_png(0, 9, 9, 1)[:70]
    for name, content in contents.items():
        assert decompress_scanlines(content) is None
        (tmp_path / name).write_bytes(content)
    batch_sizes, original_scan = [], pictures._scan
    monkeypatch.setattr(pictures, "_FILES_PER_SCAN", 2)
    monkeypatch.setattr(
        pictures,
        "_scan",
        lambda *args: batch_sizes.append(len(args[-1])) or original_scan(*args),
    )
    result_df = pictures.read_images(spark, str(tmp_path)).select("file_path", "width")
    assert_same_rows(
        collect_tuples(result_df),
        [("a.png", 70), ("b.png", 70), ("[c].png", 70), ("cut.png", None)],
    )
    assert batch_sizes == [2, 1, 1]
