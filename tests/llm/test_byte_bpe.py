import base64
import random
import sys
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from millrace.llm import byte_bpe
from millrace.llm.batches import Ragged
from millrace.llm.jobs import MULTILINGUAL_RANKS, resolve_vocabulary_path
from millrace.llm.splitting import find_piece_starts
from millrace.llm.vocabularies import PieceCache
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_tuples

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_PATH = resolve_vocabulary_path(MULTILINGUAL_RANKS)


@cache
def library() -> tiktoken.Encoding:
    lines = map(bytes.split, Path(RANKS_PATH).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text("''  \n\tstrevlmdA1.é漢😀\u00a0\u3000\x1c", max_size=12), max_size=6
    )
)
def test_pieces_match_pretokenizer_regex(texts):
    data = Ragged.from_arrow(pa.array(texts, pa.string()))
    pieces = [
        data.values[start:end].tobytes().decode()
        for start, end in pairwise([*find_piece_starts(data), len(data.values)])
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_token_ids_match_tiktoken_for_all_scripts_and_long_pieces():
    rng = random.Random(0)
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points),
        "a" * 5001,
        " " * 777 + "x" + "=" * 300,
        *("".join(rng.choices("aaeehinrst", k=length)) for length in range(1, 200)),
    ]
    token_ids, _ = byte_bpe.Encoder(Path(RANKS_PATH).read_bytes()).encode(
        pa.array(texts)
    )
    assert [row.tolist() for row in token_ids] == [
        library().encode_ordinary(text) for text in texts
    ]


def test_full_cache_does_not_affect_results():
    piece_cache = PieceCache(
        lambda uncached: [piece.upper() for piece in uncached], "u1", capacity=4
    )
    for seed in range(4):
        data = Ragged.from_arrow(
            pa.array([text := generate_text(seed, 30, vocabulary=12)])
        )
        assert (
            piece_cache.expand(data, find_piece_starts(data)).values.tobytes().decode()
            == text.upper()
        )


def test_edge_case_rows_round_trip(spark):
    rows = make_edge_case_rows(generate_text(1, 300_000))
    encoded_df = byte_bpe.encode(documents(spark, rows), RANKS_PATH)
    expected_ids = [
        (doc_id, library().encode_ordinary(text or "")) for doc_id, text in rows
    ]
    end_offsets = [
        list(accumulate(map(len, library().decode_tokens_bytes(tokens))))
        for _, tokens in expected_ids
    ]
    assert collect_tuples(encoded_df) == [
        (*row, offsets) for row, offsets in zip(expected_ids, end_offsets)
    ]
    assert collect_tuples(byte_bpe.decode(encoded_df, RANKS_PATH)) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]


def test_decodes_tokens_covering_byte_range(spark):
    encoded_df = byte_bpe.encode(
        documents(spark, [(1, "the quick brown fox")]), RANKS_PATH
    )
    span_df = encoded_df.withColumn(
        "token_ids", byte_bpe.tokens_covering(lit(5), lit(15))
    )
    assert collect_tuples(byte_bpe.decode(span_df, RANKS_PATH)) == [
        (1, b" quick brown")
    ]


def test_malformed_bytes_become_replacement_characters(spark):
    # The input is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(x'61E262F0') AS text")
    assert (
        byte_bpe.decode(byte_bpe.encode(docs_df, RANKS_PATH), RANKS_PATH)
        .first()
        .decoded.decode()
        == "a\ufffdb\ufffd"
    )


def test_empty_input(spark):
    assert byte_bpe.decode(
        byte_bpe.encode(documents(spark, []), RANKS_PATH), RANKS_PATH
    ).isEmpty()
