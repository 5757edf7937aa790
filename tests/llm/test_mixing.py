import random
from collections import Counter, defaultdict

import pytest

from millrace.llm.mixing import (
    MixConfig,
    plan_mix,
    resample,
    allocate_shard_quotas,
    compute_source_targets,
)
from millrace.operators.frames import create_small_dataframe
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

MIX = MixConfig((5, 2, 1), share=1.5, max_repeats=2, block_words=8, shards=3)


def reference_allocation(
    sizes: dict, weights: dict, budget: float, max_repeats: int
) -> dict:
    """Allocate the budget by weight, capping sources and redistributing the excess until none exceeds its limit."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            s: (budget - sum(capped.values())) * weight / sum(uncapped_weights.values())
            for s, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: float(max_repeats * sizes[s])
            for s, target in targets.items()
            if target > max_repeats * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["Z", "a", "é", "", None]
    regular_rows = [
        (100 + i, generate_text(i, rng.randint(1, 90)), rng.choice(sources))
        for i in range(300)
    ]
    return [
        *regular_rows,
        *make_edge_case_rows(generate_text(0, 20_000)),
        (99, None, "silent"),
    ]


def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = {
        "": 700,
        "B": 10,
        "a": 4000,
        "b": 0,
        "c": 900,
        "\uffff": 300,
        "\U00010000": 2500,
        None: 1200,
    }
    expected = reference_allocation(
        sizes, dict(zip(sizes, (5, 2, 1) * 3)), 1.5 * sum(sizes.values()), 2
    )
    result_df = compute_source_targets(
        create_small_dataframe(
            spark, sizes.items(), "source string, source_size bigint"
        ),
        MIX,
    )
    assert_same_rows(
        collect_tuples(result_df.select("source", "target")), expected.items()
    )


def test_named_weights_exclude_unlisted_sources(spark):
    sizes_df = create_small_dataframe(
        spark,
        [("a", 100), ("b", 100), (None, 100)],
        "source string, source_size bigint",
    )
    result_df = compute_source_targets(
        sizes_df, MixConfig({"a": 3, None: 1}, share=0.4)
    ).select("source", "target")
    assert_same_rows(collect_tuples(result_df), [("a", 90.0), ("b", 0.0), (None, 30.0)])


def test_shard_quotas_match_sainte_lague_apportionment(spark):
    targets = {
        "a": 5300.0,
        "b": 2400.0,
        "c": 2300.0,
        "d": 2300.0,
        "e": 3.0,
        **{f"f{i}": 13.0 for i in range(9)},
    }
    budget = sum(targets.values())
    n_blocks = int(budget / MIX.block_words + 0.5)
    ranked_blocks = sorted(
        (-target / (2 * block + 1), source)
        for source, target in targets.items()
        for block in range(n_blocks)
    )
    blocks_by_shard = [
        ranked_blocks[n_blocks * shard // 3 : n_blocks * (shard + 1) // 3]
        for shard in range(3)
    ]
    quotas = Counter(
        (shard, source)
        for shard, shard_blocks in enumerate(blocks_by_shard)
        for _, source in shard_blocks
    )
    schema = "source string, target double, budget double"
    targets_df = create_small_dataframe(
        spark, [(*item, budget) for item in targets.items()], schema
    )
    expected = [
        (shard, source, quotas[shard, source])
        for shard in range(3)
        for source in targets
    ]
    assert_same_rows(
        collect_tuples(
            allocate_shard_quotas(targets_df, MIX).select("shard", "source", "quota")
        ),
        expected,
    )


def test_sources_meet_targets_within_max_repeats(spark, no_broadcast, rows):
    plan_df = plan_mix(documents(spark, rows), MIX)
    assert not any(
        keyword in get_physical_plan(plan_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(rows)
    repeats_by_source = defaultdict(set)
    sampled_words = Counter()
    for row in plan_rows:
        repeat_counts = Counter(
            position
            for piece in row.pieces
            for position in range(piece.start, piece.end)
        )
        assert repeat_counts.total() == row.taken and set(repeat_counts) <= set(
            range(row.size)
        )
        repeats_by_source[row.source] |= {
            repeat_counts[position] for position in range(row.size)
        }
        sampled_words[row.source, row.target] += row.taken
    assert all(
        abs(n_words - target) <= 2 * MIX.block_words
        for (_, target), n_words in sampled_words.items()
    )
    assert all(
        repeat_counts <= {0, 1} or repeat_counts <= {1, 2}
        for repeat_counts in repeats_by_source.values()
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, configure, rows):
    docs_df = documents(spark, rows)
    baseline = collect_tuples(
        plan_mix(docs_df, MixConfig((1,), share=0.5)).select("doc_id", "taken")
    )
    configure("spark.sql.shuffle.partitions", "23")
    assert_same_rows(
        collect_tuples(
            plan_mix(docs_df.repartition(5), MixConfig((1,), share=0.5)).select(
                "doc_id", "taken"
            )
        ),
        baseline,
    )
    assert set(
        collect_tuples(
            plan_mix(docs_df, MixConfig((1,), share=0.5, seed=1)).select(
                "doc_id", "taken"
            )
        )
    ) != set(baseline)


def test_resampling_repeats_whole_documents_as_planned(spark, rows):
    docs_df = documents(spark, rows)
    non_empty_rows = plan_mix(docs_df, MIX).where("size > 0").collect()
    expected_ids = [
        row.doc_id
        for row in non_empty_rows
        for _ in range(int(row.taken / row.size + 0.5))
    ]
    resampled_df = resample(docs_df, MIX)
    assert resampled_df.columns == docs_df.columns
    result = resampled_df.collect()
    assert Counter(row.doc_id for row in result) == Counter(expected_ids) and set(
        result
    ) <= set(docs_df.collect())


def test_empty_input_and_null_text(spark):
    assert plan_mix(documents(spark, []), MIX).isEmpty()
    assert collect_tuples(plan_mix(documents(spark, [(1, None, None)]), MIX)) == [
        (1, 0, 0, 0.0, 0, None, [])
    ]


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig((1, -1))
