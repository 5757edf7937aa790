"""Store token ids as length-delimited binary records, with a separate offset index for random access.

A folder contains ``records/part-NNNNNN.rec``, sorted by ascending ``doc_id``, and the Parquet table ``index``. Each
record has this little-endian layout::

    uint64 length of the payload | uint32 checksum of those 8 bytes | payload | uint32 checksum of the payload

The payload is ``int64 doc_id | bool has_id | uint8 bytes per token | unsigned token ids``. Checksums are masked
CRC-32 values, which remain reliable even when the data itself contains CRCs.

Executors write the files through ``pyarrow.fs``. Each file is written to a temporary path and renamed on completion,
and task retries are idempotent. The index is written last, so a folder without one is incomplete.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from millrace.functions.randomness import random_sort_key
from millrace.llm.batches import Ragged, split_batch_by_size, to_python_list, sizes
from millrace.llm.columns import text_or_empty
from millrace.llm.splitting import find_chunk_starts
from millrace.llm.vocabularies import PieceCache, load_tokenizer, broadcast_vocabulary
from millrace.operators.frames import get_shuffle_partitions
from millrace.sources.filesystem import SharedPath, resolve_executor_path
from millrace.workspace import materialize, ship_library

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PREAMBLE = struct.Struct("<q?B")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
# The constant that framed record formats commonly add to a rotated CRC.
_CRC_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(ValueError):
    """A record's length or checksums don't match its bytes."""


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text with a ``tokenizers`` file, append ``end_id``, and write one record per row.

    ``folder`` must be empty. Null or empty text produces only ``end_id``, and long text is never truncated. Null
    ``doc_id`` values sort first, ties are broken by a hash of the text, and rows are not deduplicated.
    """
    spark = docs.sparkSession
    output_path = SharedPath(spark, folder)
    if output_path.names():
        raise FileExistsError(f"{folder} is not empty")
    ship_library(spark)
    definition = broadcast_vocabulary(spark, tokenizer_path)
    uri = output_path.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            sub_batch
            for batch in batches
            for sub_batch in split_batch_by_size(batch, sizes(batch["text"]))
        )
        if (first_batch := next(sub_batches, None)) is not None:
            yield from _write_file(
                chain([first_batch], sub_batches),
                uri,
                _get_encoder(definition.value, end_id),
            )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    # Sort before tokenizing: text is smaller than its token ids, and range partitioning scans its input twice.
    partitioned = texts.repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
    schema = "doc_id bigint, part int, offset bigint, length bigint, n_tokens bigint, start bigint"
    entries = materialize(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(write_partition, schema)
    )

    file_totals = entries.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    token_offsets = file_totals.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - col("tokens")).alias("earlier"),
    )
    index = entries.join(token_offsets, "part").withColumn(
        "start", col("start") + col("earlier")
    )
    index.select(*entries.columns).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: ``doc_id``, file ``part``, byte ``offset`` and ``length``, ``n_tokens`` and ``start``."""
    return spark.read.parquet(f"{folder}/index")


def read_records(
    index: DataFrame, folder: str, shuffle_seed: int | None = None, packed: bool = False
) -> DataFrame:
    """Read and validate the records in ``index``, returning ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the record's global token offset. Rows are in file order unless ``shuffle_seed`` is given.
    With ``packed``, token ids are little-endian int32 bytes instead of an array, ready for a data loader.
    """
    spark = index.sparkSession
    ship_library(spark)
    uri = SharedPath(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries in split_batch_by_size(batch, batch["length"].to_numpy()):
                doc_ids, sequences = zip(
                    *map(unframe, _read_record_bytes(entries, uri))
                )
                ids = Ragged.from_lengths(
                    np.concatenate(sequences).astype("<i4"), list(map(len, sequences))
                )
                columns = {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": entries["start"],
                    "n_tokens": ids.lengths,
                }
                yield pa.record_batch(
                    {
                        **columns,
                        "token_ids": ids.to_binary() if packed else ids.to_lists(),
                    }
                )

    sort_key = (
        col("start")
        if shuffle_seed is None
        else random_sort_key(shuffle_seed, "record order", "start")
    )
    partitioned = index.select("part", "offset", "length", "start").repartitionByRange(
        get_shuffle_partitions(spark), sort_key
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return partitioned.sortWithinPartitions(sort_key).mapInArrow(read_partition, schema)


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialise an array of little-endian unsigned token ids as a framed record."""
    payload = (
        _PREAMBLE.pack(doc_id or 0, doc_id is not None, ids.itemsize) + ids.tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join([length, _checksum(length), payload, _checksum(payload)])


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    length = record[: _LENGTH.size]
    payload = record[_HEADER_BYTES : -_CHECKSUM.size]
    if record[_LENGTH.size : _HEADER_BYTES] != _checksum(
        length
    ) or length != _LENGTH.pack(len(payload)):
        raise CorruptRecordError(
            "a record's length is damaged, or the record is cut short"
        )
    if record[-_CHECKSUM.size :] != _checksum(payload):
        raise CorruptRecordError("a record's payload is damaged")
    doc_id, has_id, width = _PREAMBLE.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_PREAMBLE.size
    )


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) % 2**32)


class SequenceEncoder:
    """Tokenize texts and append the end token id, caching results so that repeated chunks aren't re-encoded."""

    def __init__(self, definition: bytes, end_id: int):
        self._tokenizer = load_tokenizer(definition)
        self._end_id = end_id
        self._dtype = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )
        self._cache = PieceCache(self._encode_chunks, self._dtype)

    def encode(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.from_arrow(texts)
        ids = self._cache.expand(text_bytes, find_chunk_starts(text_bytes))
        return Ragged.from_lengths(
            np.insert(ids.values, ids.offsets[1:], self._end_id), ids.lengths + 1
        )

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        words = [chunk.decode() for chunk in chunks]
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(chunks)
        )
        return to_python_list(
            Ragged.from_lengths(np.array(encoded.ids, self._dtype), lengths).to_binary()
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes, end_id: int) -> SequenceEncoder:
    """Return one shared encoder per worker process, so that its cache is reused across tasks."""
    return SequenceEncoder(definition, end_id)


def _file_name(part: int) -> str:
    return f"part-{part:06d}.rec"


def _write_file(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: SequenceEncoder
) -> Iterator[pa.RecordBatch]:
    """Write this partition's file and yield its index entries, with ``start`` relative to that file."""
    part = TaskContext.get().partitionId()
    fs, folder = resolve_executor_path(f"{uri}/records")
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    tokens_written = 0
    with fs.open_output_stream(temp_path) as stream:
        for batch in batches:
            sequences = encoder.encode(batch["text"])
            records = list(map(frame, batch["doc_id"].to_pylist(), sequences))
            lengths = np.array(list(map(len, records)), np.int64)
            entries = {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "part": np.full(len(records), part, np.int32),
                "offset": stream.tell() + np.cumsum(lengths) - lengths,
                "length": lengths,
                "n_tokens": sequences.lengths,
                "start": tokens_written + sequences.offsets[:-1],
            }
            stream.write(b"".join(records))
            tokens_written += len(sequences.values)
            yield pa.record_batch(entries)
    fs.move(temp_path, f"{folder}/{_file_name(part)}")


def _read_record_bytes(entries: pa.RecordBatch, uri: str) -> Iterator[bytes]:
    """Yield the raw record for each index entry, coalescing contiguous records into a single read."""
    fs, folder = resolve_executor_path(f"{uri}/records")
    parts, offsets, lengths = (
        entries[name].to_numpy() for name in ("part", "offset", "length")
    )
    ends = offsets + lengths
    run_boundaries = (
        np.flatnonzero((parts[1:] != parts[:-1]) | (offsets[1:] != ends[:-1])) + 1
    )
    for first, stop in pairwise([0, *run_boundaries, len(entries)]):
        base_offset = offsets[first]
        with fs.open_input_file(f"{folder}/{_file_name(parts[first])}") as file:
            data = file.read_at(ends[stop - 1] - base_offset, base_offset)
        yield from (
            data[start:end]
            for start, end in zip(
                offsets[first:stop] - base_offset, ends[first:stop] - base_offset
            )
        )
