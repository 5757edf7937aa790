import struct
import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from millrace.llm import token_records
from millrace.llm.jobs import resolve_vocabulary_path
from millrace.llm.token_records import (
    CorruptRecordError,
    frame,
    read_index,
    read_records,
    unframe,
    write_records,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_tuples

TOKENIZER_PATH = resolve_vocabulary_path("byte_bpe_50k.json")
ROWS = [
    *((1000 - 7 * seed, generate_text(seed, seed)) for seed in range(80)),
    *make_edge_case_rows(generate_text(1, 100_000)),
    (-4, "x  <|endoftext|>"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("token records")
    write_records(documents(spark, ROWS), str(path), TOKENIZER_PATH, end_id=0)
    return path


def test_records_match_reference_tokenizer_and_are_sorted_by_doc_id(spark, folder):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in ROWS
    ]
    doc_ids, starts, lengths, sequences = zip(
        *collect_tuples(read_records(read_index(spark, str(folder)), str(folder)))
    )
    assert sorted(zip(doc_ids, sequences), key=repr) == sorted(expected, key=repr)
    assert doc_ids[0] is None and list(doc_ids[1:]) == sorted(doc_ids[1:])
    assert lengths == tuple(map(len, sequences)) and starts == tuple(
        accumulate(lengths[:-1], initial=0)
    )


def test_files_can_be_read_without_the_index(spark, folder):
    files = sorted((folder / "records").iterdir())
    data = b"".join(path.read_bytes() for path in files)
    doc_ids = []
    while data:
        record_size = struct.unpack_from("<Q", data)[0] + 16
        doc_ids.append(unframe(data[:record_size])[0])
        data = data[record_size:]
    index_df = read_index(spark, str(folder)).orderBy("start")
    assert len(files) > 1 and doc_ids == [row.doc_id for row in index_df.collect()]


def test_seed_shuffles_selected_records_deterministically(spark, folder):
    selected_df = read_index(spark, str(folder)).where("doc_id > 100")
    unshuffled, shuffled, same_seed_rows, other_seed_rows = (
        collect_tuples(read_records(selected_df, str(folder), seed))
        for seed in (None, 1, 1, 2)
    )
    assert (
        len(unshuffled) == 80
        and unshuffled != shuffled == same_seed_rows != other_seed_rows
        and sorted(shuffled) == unshuffled
    )


def test_detects_corruption_in_any_byte():
    record = frame(5, np.array([1, 70_000], "<u4"))
    assert (
        unframe(record)[1].tolist() == [1, 70_000]
        and struct.pack("<I", zlib.crc32(record[:8])) not in record
    )
    # Simulate corruption by flipping one bit at each byte offset.
    bit_flipped_records = (
        record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for offset in range(len(record))
    )
    for corrupt_record in [*bit_flipped_records, record[:-1], b""]:
        with pytest.raises(CorruptRecordError):
            unframe(corrupt_record)


def test_incomplete_task_commits_no_file_and_retries_are_idempotent(tmp_path):
    encoder = token_records.SequenceEncoder(Path(TOKENIZER_PATH).read_bytes(), end_id=0)
    batch = pa.record_batch({"doc_id": [1, 2, 3], "text": ["one", "two", "three"]})

    def attempt_write(*batches):
        return token_records._write_file(iter(batches), tmp_path.as_uri(), encoder)

    def read_output_files():
        return {path.name: path.read_bytes() for path in tmp_path.glob("records/*.rec")}

    with patch.object(token_records, "TaskContext") as mock_context:
        mock_context.get().partitionId.return_value = 7
        next(attempt_write(batch[:1], batch[1:]))
        assert not read_output_files()
        index_entries = pa.Table.from_batches(attempt_write(batch[:2], batch[2:]))
        written_files = read_output_files()
        assert (
            pa.Table.from_batches(attempt_write(batch)) == index_entries
            and read_output_files() == written_files
        )
    assert list(written_files) == ["part-000007.rec"]


def test_write_raises_if_output_exists(spark, folder):
    with pytest.raises(FileExistsError):
        write_records(documents(spark, ROWS), str(folder), TOKENIZER_PATH, end_id=0)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_token_ids_above_uint16_and_empty_input(spark, tmp_path, rows):
    write_records(documents(spark, rows), str(tmp_path), TOKENIZER_PATH, end_id=70_000)
    assert collect_tuples(
        read_records(read_index(spark, str(tmp_path)), str(tmp_path))
    ) == [(1, 0, 1, [70_000])] * len(rows)
