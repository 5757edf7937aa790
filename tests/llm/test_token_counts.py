import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence
from tokenizers import Tokenizer

from millrace.llm.jobs import resolve_vocabulary_path
from millrace.llm.token_counts import (
    PrefixCounter,
    longest_prefix_within,
    count_prefix_tokens,
    tokens_in_prefix,
    total_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_tuples

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *["re", "ll", "the", "ing", "aaa", "!!", "12", "<|endoftext|>", "<|"],
    *"''S  \n\u3000\u2000.,éİΣ\u0301\u1100\u1161漢😀",
]


@cache
def counter(name: str) -> PrefixCounter:
    return PrefixCounter(Path(resolve_vocabulary_path(name)).read_bytes())


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(name))


def encoded_length(text: str, name: str = WORD_BPE) -> int:
    return len(library(name).encode(text, add_special_tokens=False).ids)


def assert_every_prefix_is_exact(name: str, texts: list[str]) -> None:
    counts, normalized_texts = counter(name).count(pa.array(texts, pa.string()))
    for text, prefix_counts, normalized in zip(
        texts, counts, normalized_texts.to_pylist()
    ):
        normalized = normalized or text
        assert prefix_counts.tolist() == [
            encoded_length(normalized[:end], name)
            for end in range(1, len(normalized) + 1)
        ]
        assert sum(prefix_counts[-1:]) == encoded_length(text, name)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join), max_size=4
    )
)
def test_edge_case_prefix_counts_match_reference_tokenizer(name, texts):
    assert_every_prefix_is_exact(name, texts)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_long_word_prefix_counts_match_reference_tokenizer(name):
    rng = random.Random(0)
    words = [
        "".join(rng.choices(alphabet, k=60))
        for alphabet in ("ab", "aehinorst", "!.-", "aéß漢")
        for _ in range(40)
    ]
    assert_every_prefix_is_exact(
        name,
        [
            *filter(None, EDGE_CASE_TEXTS),
            "a" * 200,
            "." * 200,
            generate_text(1, 40),
            *words,
        ],
    )


def test_edge_case_rows(spark):
    rows = make_edge_case_rows(f"{generate_text(1, 100_000)} {'ab' * 50_000}")
    counts_df = count_prefix_tokens(
        documents(spark, rows), resolve_vocabulary_path(WORD_BPE)
    )
    expected = [
        (doc_id, len((text or "").encode()), encoded_length(text or ""))
        for doc_id, text in rows
    ]
    assert (
        collect_tuples(counts_df.select("doc_id", "n_bytes", total_tokens()))
        == expected
    )
    assert count_prefix_tokens(
        documents(spark, []), resolve_vocabulary_path(WORD_BPE)
    ).isEmpty()


def test_token_budget_queries_use_stored_prefix_counts(spark):
    text = "Internationalisation isn't straightforward, 42 times."
    counts = [encoded_length(text[:end]) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = count_prefix_tokens(
        documents(spark, [(1, text)]), resolve_vocabulary_path(WORD_BPE)
    )
    queries_df = counts_df.withColumn("n", explode(sequence(lit(0), lit(60))))
    expected = [
        (
            counts[min(n, len(text))],
            max(i for i, count in enumerate(counts) if count <= n),
        )
        for n in range(61)
    ]
    assert (
        collect_tuples(
            queries_df.select(
                tokens_in_prefix(col("n")), longest_prefix_within(col("n"))
            )
        )
        == expected
    )
