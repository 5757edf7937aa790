import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from millrace.operators.frames import create_small_dataframe
from millrace.operators.ordering import (
    with_dense_rank,
    lead,
    order_rows,
    key_sum,
    lag,
    remaining_min,
    row_number,
    running_min,
    running_sum,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    keys = ["hot"] * 40 + [None] * 30 + [f"k{i}" for i in range(30)]
    records = [
        (
            row_id,
            rng.choice(keys),
            rng.choice([None, -0.0, 0.0, float("nan"), *range(9)]),
            rng.choice([None, *range(-5, 400)]),
        )
        for row_id in range(3000)
    ]
    return create_small_dataframe(
        spark, records, "id bigint, key string, time double, value int"
    ).repartition(5)


@pytest.mark.parametrize("by", [[], ["key"], ["id"]])
def test_ordered_measures_match_spark_window_functions(rows, by):
    ordered = order_rows(rows, ["time", "id"], by).add(
        number=row_number(),
        so_far=running_sum("value"),
        total=key_sum("value"),
        lowest=running_min("value"),
        lowest_ahead=remaining_min("value"),
        before=lag("value"),
        after=lead("value"),
    )
    window = Window.partitionBy(*by).orderBy("time", "id")
    expected_df = rows.select(
        "*",
        F.row_number().over(window),
        coalesce(F.sum("value").over(window), lit(0)),
        coalesce(F.sum("value").over(Window.partitionBy(*by)), lit(0)),
        F.min("value").over(window),
        F.min("value").over(window.rowsBetween(0, Window.unboundedFollowing)),
        F.lag("value").over(window),
        F.lead("value").over(window),
        F.lag("value", 2).over(window),
    )
    assert_same_rows(
        collect_tuples(ordered.add(two_before=lag("before")).rows),
        collect_tuples(expected_df),
    )


def test_hot_key_is_split_into_small_ranges(rows):
    range_counts_df = (
        order_rows(rows, ["time", "id"], ["key"])
        .ranged.groupBy("key", "_range")
        .count()
    )
    assert range_counts_df.agg(F.max("count")).first()[0] < rows.count() / 10


def test_dense_rank_handles_ties_without_gaps(spark):
    totals_df = create_small_dataframe(
        spark,
        [("a", 5), ("a", 9), ("a", 5), ("a", -1), ("b", 2)],
        "level string, total int",
    )
    ranked_df = with_dense_rank(totals_df, "rank", "total", ["level"])
    assert_same_rows(
        collect_tuples(ranked_df),
        [("a", 9, 1), ("a", 5, 2), ("a", 5, 2), ("a", -1, 3), ("b", 2, 1)],
    )
