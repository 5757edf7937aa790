import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.cross_entropy import NgramModel, cross_entropy_difference
from millrace.llm.packing import pack_counts, unpack_counts
from millrace.operators.frames import create_small_dataframe
from millrace.sources.tables import read_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, pairwise_auc, collect_tuples


def reference_scores(
    rows: list[tuple], target_ids: set[int], model: NgramModel
) -> list[tuple]:
    tokenized_docs = [
        re.findall(rb"\S+", (text or "").encode().lower()) for _, text in rows
    ]
    per_doc_counts = [
        Counter(
            tuple(words[i - n : i])
            for i in range(1, len(words) + 1)
            for n in range(min(model.order, i) + 1)
        )
        for words in tokenized_docs
    ]
    background = sum(per_doc_counts, Counter())
    target = sum(
        (
            counts
            for counts, (doc_id, _) in zip(per_doc_counts, rows)
            if doc_id in target_ids
        ),
        Counter(),
    )
    vocab_size = len({word for words in tokenized_docs for word in words})

    def compute_cross_entropy(
        words: list[bytes], counts: Counter, scale: float
    ) -> float:
        total_bits = 0.0
        for end in range(1, len(words) + 1):
            probability = 1 / vocab_size
            for n in range(1, min(model.order, end) + 1):
                ngram = tuple(words[end - n : end])
                prior = (
                    model.pseudo_count * vocab_size if n == 1 else model.prior_weight
                )
                probability = (scale * counts[ngram] + prior * probability) / (
                    scale * counts[ngram[:-1]] + prior
                )
            total_bits -= math.log2(probability)
        return total_bits / len(words)

    def compute_losses(
        words: list[bytes], target_counts: Counter, background_counts: Counter
    ) -> tuple:
        if not words:
            return None, None, None
        losses = compute_cross_entropy(
            words, target_counts, 1.0
        ), compute_cross_entropy(
            words, background_counts, target_counts[()] / background_counts[()]
        )
        return *losses, losses[0] - losses[1]

    return [
        (
            doc_id,
            len(words),
            in_target,
            *compute_losses(
                words, target - counts if in_target else target, background - counts
            ),
        )
        for (doc_id, _), words, counts in zip(rows, tokenized_docs, per_doc_counts)
        for in_target in [doc_id in target_ids]
    ]


@given(st.lists(st.integers(0, 2**63 - 1)))
def test_packed_counts_round_trip(counts):
    assert (
        unpack_counts(pack_counts(np.array(counts, np.int64)).values).tolist() == counts
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference(spark, order):
    rows = [
        *make_edge_case_rows(generate_text(0, 20_000, 9)),
        *((100 + seed, generate_text(seed, seed, 6 + seed % 9)) for seed in range(60)),
    ]
    target_ids = {3, 5, *range(100, 160, 3), 9999}
    model = NgramModel(order, prior_weight=5.0, block_words=1000)
    target_ids_df = create_small_dataframe(
        spark, [(doc_id,) for doc_id in [*target_ids, 3, None]], "doc_id int"
    )
    result_df = cross_entropy_difference(documents(spark, rows), target_ids_df, model)
    assert_same_rows(
        collect_tuples(result_df), reference_scores(rows, target_ids, model)
    )


def test_empty_target_and_empty_input(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "b c d")])
    assert [
        row.score
        for row in cross_entropy_difference(docs_df, docs_df.limit(0)).collect()
    ] == [0.0, 0.0]
    assert cross_entropy_difference(docs_df.limit(0), docs_df).isEmpty()


def test_low_quality_documents_score_higher_on_held_out_set(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scored_df = cross_entropy_difference(
        docs_df, labels_df.where("quality = 1 AND doc_id % 3 > 0")
    )
    held_out_df = (
        scored_df.where("NOT in_target")
        .join(labels_df, "doc_id")
        .selectExpr("score", "1 - quality")
    )
    assert pairwise_auc(held_out_df.collect()) > 0.8
