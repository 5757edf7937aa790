"""Run the jobs on the sample tables and compare results with equivalent SQL or reference tokenizers."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from millrace import cli, llm
from millrace.llm import jobs
from millrace.plans import load_equivalent_sql
from millrace.sources.tables import read_table
from tests.llm.test_byte_bpe import library
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str]:
    return {
        row.doc_id: row.text or ""
        for row in read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    }


def reference_token_ids(vocabulary_name: str, texts: dict[int, str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(jobs.resolve_vocabulary_path(vocabulary_name))
    return [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts.values()
    ]


@pytest.mark.parametrize(
    "job", [jobs.near_duplicates, jobs.top_inner_products, jobs.cross_site_lines]
)
def test_job_matches_equivalent_sql(spark, medium_dir, job):
    assert_matches_sql(
        job(spark, medium_dir), medium_dir, load_equivalent_sql(llm, job.__name__)
    )


def test_round_trip_digests(spark, small_dir, texts):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        doc_id: library().encode_ordinary(text) for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            compute_digest(",".join(map(str, ids))),
            compute_digest(texts[doc_id]),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(collect_tuples(jobs.bpe_round_trip(spark, small_dir)), expected)


def test_record_offsets_and_checksums(spark, small_dir, texts):
    sequences = [
        np.array([*ids, 0], "<u4")
        for ids in reference_token_ids("byte_bpe_50k.json", texts)
    ]
    expected = zip(
        texts,
        accumulate(map(len, sequences), initial=0),
        map(len, sequences),
        map(zlib.crc32, sequences),
    )
    assert_same_rows(
        collect_tuples(jobs.token_record_files(spark, small_dir)), expected
    )


def test_token_totals(spark, small_dir, texts):
    counts = map(len, reference_token_ids("word_bpe_49k.json", texts))
    expected = [
        (doc_id, len(text.encode()), n, n > 2048)
        for (doc_id, text), n in zip(texts.items(), counts)
    ]
    assert_same_rows(
        collect_tuples(jobs.token_budget(spark, small_dir).drop("fitting_chars")),
        expected,
    )


def test_cli_runs_corpus_job(spark, small_dir, capsys):
    cli.main(["run", "quality_ablations", small_dir], [jobs])
    assert "many_symbols" in capsys.readouterr().out
