from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from millrace.operators import batches
from millrace.operators.correlation import pairwise_correlations
from millrace.operators.encoding import CategoryEncoder, Standardiser
from millrace.operators.frames import collect_at_most, create_small_dataframe
from millrace.operators.profiling import find_out_of_range_columns
from millrace.operators.quantiles import quantiles, value_counts
from millrace.operators.splits import train_test_split
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "large": rng.normal(size=5001),
        "tied": rng.integers(4, size=800) * 1.0,
        "one": [2.5],
        "two": [1.0, 4.0],
    }
    df = create_small_dataframe(
        spark,
        [
            ("one", None),
            *((name, v) for name, values in groups.items() for v in values),
        ],
        "g string, v double",
    )
    probabilities = {"low": 0.0, "odd": 0.137, "middle": 0.5, "top": 1.0}
    expected = [
        (name, *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        collect_tuples(quantiles(value_counts(df, "v", ["g"]), probabilities, ["g"])),
        expected,
    )


@pytest.mark.parametrize(
    ("round_up", "test_sizes"), [(False, {0: 18, 1: 2}), (True, {0: 19, 1: 3})]
)
def test_stratified_split_has_exact_sizes_and_ignores_input_order(
    spark, round_up, test_sizes
):
    df = spark.range(103).withColumn("label", (col("id") < 11).cast("int"))
    split_df, reordered_split_df = (
        train_test_split(
            input_df, ["id"], Fraction(1, 5), stratify=["label"], round_up=round_up
        )
        for input_df in (df, df.repartition(3).sortWithinPartitions(desc("id")))
    )
    assert (
        dict(split_df.where("split_name = 'test'").groupBy("label").count().collect())
        == test_sizes
    )
    assert_same_rows(collect_tuples(split_df), collect_tuples(reordered_split_df))


def test_one_hot_encodes_seen_categories_and_maps_unseen_to_zeros(spark):
    df = create_small_dataframe(
        spark, zip(["b", "b", "a", "a", "rare", None, "new"]), "kind string"
    )
    encoder = CategoryEncoder.fit(df.limit(6), ["kind"])
    encoded = collect_tuples(df.select(encoder.code("kind"), encoder.one_hot()))
    assert encoded[1:] == [
        (1, [0, 1, 0]),
        (0, [1, 0, 0]),
        (0, [1, 0, 0]),
        (2, [0, 0, 1]),
        *[(-1, [0, 0, 0])] * 2,
    ]


def test_constant_column_standardises_to_zero(spark):
    df = spark.range(0, 1001, 1, 7).select(lit(0.1).alias("x"))
    assert collect_tuples(
        df.select(Standardiser.fit(df, ["x"]).z_score("x")).distinct()
    ) == [(0.0,)]


def test_out_of_range_columns_are_reported(spark):
    df = create_small_dataframe(
        spark,
        [(1.0, 3, None), (-1.0, 0, None)],
        "inside double, outside int, blank double",
    )
    assert find_out_of_range_columns(df, df.columns, -1, 1) == {
        "outside": {"min": 0, "max": 3}
    }


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 labels"):
        collect_at_most(spark.range(4), 3, "labels")


def test_total_is_correct_when_partial_sums_merge_on_executors(spark, monkeypatch):
    monkeypatch.setattr(batches, "_SUMS_PER_MERGE", 2)
    totals = batches.total(
        spark.range(0, 100, 1, 9),
        lambda ids: (len(ids), {bool(ids[0]): int(ids.sum())}),
    )
    assert totals == (100, {False: 55, True: 4895})


def test_evicted_blocks_are_recomputed_from_source_and_checkpoint(spark, monkeypatch):
    def unpersist_all_rdds():
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    monkeypatch.setattr(batches, "_UPDATES_PER_CHECKPOINT", 2)
    with batches.Blocks(spark.range(100)) as blocks:
        for expected in (4950, 5050, 5150, 5250):
            assert blocks.total(np.sum) == expected
            unpersist_all_rdds()
            blocks.update(lambda ids: (ids + 1,))


def test_keyed_blocks_are_independent_of_partitioning_and_arrow_batch_size(
    spark, configure
):
    def collect_blocks(df):
        with batches.Blocks(
            df.selectExpr("id", "id * 2 AS double"), rows_per_task=100, key="id"
        ) as blocks:
            return blocks.total(lambda values: {tuple(values): 1})

    baseline = collect_blocks(spark.range(0, 450, 1, 1))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert len(baseline) == 5 and baseline == collect_blocks(
        spark.range(450).repartition(6)
    )


def test_correlations_use_pairwise_complete_rows(spark):
    values = np.random.default_rng(0).normal(size=(400, 2)) @ [[1, 1], [0, 1]]
    values[::3, 0], values[:150, 1] = np.nan, np.nan
    df = create_small_dataframe(
        spark,
        ((a, b, 0.1, None) for a, b in values),
        "a double, b double, flat double, none double",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(pairwise_correlations(df, df.columns))
    }
    complete = values[~np.isnan(values).any(axis=1)].T
    assert actual["a", "b"] == pytest.approx(
        (complete.shape[1], np.cov(complete)[0, 1], np.corrcoef(complete)[0, 1])
    )
    assert actual["b", "flat"] == (250, pytest.approx(0), None) and actual[
        "a", "none"
    ] == (0, None, None)


def test_one_hot_encoding_uses_whole_stage_codegen(spark):
    df = spark.range(4).selectExpr(
        "array('b', 'a', 'unseen', NULL)[id] AS kind", "'x' AS other"
    )
    encoded_df = df.select(
        CategoryEncoder({"kind": ["a", "b"], "other": []}).one_hot().alias("one_hot")
    )
    assert "* Project" in get_physical_plan(encoded_df)
    assert [row.one_hot for row in encoded_df.collect()] == [
        [0, 1],
        [1, 0],
        [0, 0],
        [0, 0],
    ]
