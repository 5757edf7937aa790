import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.batches import Ragged
from millrace.llm.components import connected_components
from millrace.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from millrace.llm.sketches import (
    EMPTY,
    compute_band_keys,
    build_shingle_sets,
    compute_minhash_sketches,
)
from millrace.operators.frames import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_words, generate_text
from tests.support import assert_same_rows, collect_tuples

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_duplicate_groups(
    texts: dict[int, str | None], width: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    group_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (
            group_ids[a] != group_ids[b]
            and shingle_sets[a]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 80 * len(shingle_sets[a] | shingle_sets[b])
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    ]


def test_shingle_set_sizes_match_reference():
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        "a b c",
        "A B C D",
        "a a a a a a",
        "É é É é É",
    ]
    assert build_shingle_sets(pa.array(texts), 4).lengths.tolist() == [
        len(shingles(text, 4)) for text in texts
    ]


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_minhash_fills_all_bins_and_estimates_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(0, 2**64, (300, size), np.uint64)
    full_sketches, subset_sketches = (
        compute_minhash_sketches(
            Ragged.from_lengths(rows.ravel(), [rows.shape[1]] * 300), 240
        )
        for rows in (elements, elements[:, : size * 4 // 5])
    )
    similarities = (full_sketches == subset_sketches).mean(axis=1)
    assert (subset_sketches != EMPTY).all() and similarities.mean() == pytest.approx(
        0.8, abs=0.01
    )
    assert similarities.std() < 1.1 * (0.8 * 0.2 / 240) ** 0.5
    assert (
        (compute_band_keys(full_sketches, 40) == compute_band_keys(subset_sketches, 40))
        .any(axis=1)
        .all()
    )


def test_single_element_fills_all_bins():
    assert (
        compute_minhash_sketches(Ragged.from_lengths(np.array([7], np.uint64), [1]), 64)
        != EMPTY
    ).all()


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 900)),
        (1000, 1000),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in range(201, 900)),
    ]
    assert_same_rows(
        collect_tuples(
            connected_components(
                create_small_dataframe(spark, edges, "a bigint, b bigint")
            )
        ),
        expected,
    )


def test_duplicate_groups_match_brute_force(spark, no_broadcast):
    rng = random.Random(2)
    article = generate_text(1, 100)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *["ONE", "two words", "TWO  words", "", None],
        *[generate_text(4, 80)] * 40,
        # A near-threshold cluster with no central document, so only tiled pairwise comparison finds its edges.
        *(
            replace_words(article, rng.sample(range(100), rng.randint(1, 3)), variant)
            for variant in range(120)
        ),
        *(
            f"{passage} {generate_text(100 + variant, rng.randint(2, 30))}"
            for variant in range(120)
        ),
        *(
            " ".join(generate_text(5, 400).split()[start : start + 103])
            for start in range(0, 290, 10)
        ),
        # Boundary cases with Jaccard similarities of exactly 80/100 and 79/100.
        *(
            " ".join(generate_text(seed, 103).split()[:length])
            for seed, length in [(6, 103), (6, 83), (7, 103), (7, 82)]
        ),
        *[
            long_text,
            replace_words(long_text, [5, 59_000], 0),
            f"{long_text[:200_000]} {generate_text(8, 30_000)}",
        ],
    ]
    texts_by_id = dict(zip(rng.sample(range(-50, 10_000), len(texts)), texts))
    result_df = find_near_duplicates(
        documents(spark, texts_by_id.items()),
        SimilarityConfig(shingle_words=4, block_shingles=1000),
    )
    assert_same_rows(
        collect_tuples(result_df), brute_force_duplicate_groups(texts_by_id, 4)
    )


def test_null_and_duplicate_ids(spark):
    first_text = generate_text(1, 60)
    second_text = generate_text(2, 60)
    rows = [
        *[(1, first_text), (None, first_text)] * 2,
        (2, replace_words(first_text, [59], 0)),
        (3, second_text),
        (4, None),
    ]
    docs_df = documents(spark, rows)
    expected = [
        *[(1, 1, True), (None, None, True)] * 2,
        (2, 1, False),
        (3, 3, True),
        (4, 4, True),
    ]
    assert_same_rows(
        collect_tuples(find_near_duplicates(docs_df).drop("n_shingles")), expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(deduplicated_df.select("doc_id", "kept")),
        [(doc_id, "extra") for doc_id in (1, None, None, 3, 4)],
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
