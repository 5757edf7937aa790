import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from millrace.operators.frames import create_small_dataframe
from millrace.operators.joins import (
    join_null_safe,
    skew_join,
    split_orphans,
    tiled_join,
    with_group_aggregates,
)
from millrace.workspace import materialize
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


@pytest.fixture
def facts(spark):
    """Return a skewed, single-partition fact table: a third of the rows have key 7 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 500)
    return spark.range(0, 60_000, 1, 1).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    rows = [
        (None, "nobody"),
        (7, "again"),
        *((key, f"name {key}") for key in range(400)),
    ]
    return create_small_dataframe(spark, rows, "key int, name string")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(no_broadcast, facts, lookup, how):
    salted_df = skew_join(facts, lookup, ["key"], how).drop("id")
    expected_df = facts.join(lookup, "key", how).drop("id")
    assert_same_rows(
        collect_tuples(salted_df.groupBy(*salted_df.columns).count()),
        collect_tuples(expected_df.groupBy(*expected_df.columns).count()),
    )


def test_salted_join_spreads_hot_key_across_partitions(
    no_broadcast, configure, facts, lookup
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = skew_join(facts, lookup, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert joined_df.where("key = 7").select("task").distinct().count() >= 4


def test_salted_join_allows_predicate_pushdown(no_broadcast, facts, lookup):
    plan = get_physical_plan(
        skew_join(materialize(facts), lookup, ["key"], spread_by=["id"]).where("id = 5")
    )
    assert "_salt" in plan and "EqualTo(id,5)" in plan


def test_group_aggregates_match_window_and_spread_hot_key_across_partitions(
    no_broadcast, configure, facts
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keyed_df = facts.dropna().repartition("key")
    result_df = with_group_aggregates(keyed_df, "key", "id", lowest=F.min("id"))
    assert result_df.exceptAll(
        keyed_df.selectExpr("*", "min(id) OVER (PARTITION BY key)")
    ).isEmpty()
    assert result_df.count() == keyed_df.count()
    assert (
        result_df.withColumn("task", spark_partition_id())
        .where("key = 7")
        .select("task")
        .distinct()
        .count()
        >= 4
    )


def test_tiled_join_matches_inner_join_and_spreads_hot_key_across_partitions(
    spark, no_broadcast, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left_df, right_df = (
        spark.range(90).selectExpr("least(id, 2) AS key", f"id AS {name}")
        for name in "ab"
    )
    pairs = collect_tuples(
        tiled_join(left_df, right_df, ["key"], 20).withColumn(
            "task", spark_partition_id()
        )
    )
    assert_same_rows(
        [row[:3] for row in pairs], collect_tuples(left_df.join(right_df, "key"))
    )
    assert len({partition_id for key, *_, partition_id in pairs if key == 2}) >= 4


def test_null_safe_joins_match_null_keys(no_broadcast, facts, lookup):
    assert (
        join_null_safe(facts, lookup, ["key"]).where("name = 'nobody'").count()
        == 10_000
    )
    assert (
        skew_join(facts, lookup, ["key"], null_safe=True)
        .where("name = 'nobody'")
        .count()
        == 10_000
    )


def test_split_orphans_separates_unmatched_rows_without_data_loss(facts, lookup):
    matched_df, orphans_df = split_orphans(facts, lookup, ["key"])
    assert matched_df.count() + orphans_df.count() == facts.count()
    assert orphans_df.where("key < 400").isEmpty()


def test_skew_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        skew_join(facts, lookup, ["key"], "full")
