"""Sequence analysis of each user's actions, ordered by timestamp and then id. Null timestamps are excluded."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    least,
    lit,
    struct,
    when,
)

from millrace.functions.numbers import flag, ratio_or_zero
from millrace.operators.frames import create_small_dataframe
from millrace.operators.ordering import (
    OrderedRows,
    order_rows,
    lag,
    running_min,
    running_sum,
)
from millrace.plans.bot.actions import ACTION_TYPES, classify_timestamped_actions
from millrace.sources.tables import read_table


def action_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition count and probability for every pair of action types."""
    transition_counts = (
        _read_user_histories(spark, data_dir)
        .add(previous_type=lag("action_type"))
        .rows.groupBy("previous_type", col("action_type").alias("next_type"))
        .agg(count("*").alias("transition_count"))
    )
    all_pairs = create_small_dataframe(
        spark, product(ACTION_TYPES, repeat=2), "previous_type string, next_type string"
    )
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("previous_type"))
    return (
        all_pairs.join(transition_counts, ["previous_type", "next_type"], "left")
        .fillna(0, "transition_count")
        .withColumn("probability", ratio_or_zero("transition_count", outgoing_total))
    )


def action_context_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's next action type from the previous two, using frequencies with add-one smoothing."""
    context_cols = ["user_id", "first_type", "second_type"]
    next_type_counts = (
        _read_user_histories(spark, data_dir)
        .add(second_type=lag("action_type"))
        .add(first_type=lag("second_type"))
        .rows.where(col("first_type").isNotNull())
        .groupBy(*context_cols)
        .agg(
            count("*").alias("observations"),
            array(
                *(
                    count_if(col("action_type") == type_name)
                    for type_name in ACTION_TYPES
                )
            ).alias("counts"),
        )
    )
    max_count = array_max("counts")
    predicted_type = element_at(
        lit(list(ACTION_TYPES)), array_position("counts", max_count).cast("int")
    )
    return next_type_counts.select(
        *context_cols,
        "observations",
        predicted_type.alias("predicted_type"),
        ((max_count + 1) / (col("observations") + len(ACTION_TYPES))).alias(
            "probability"
        ),
    )


def action_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's previous action type and most frequent prior type for each action.

    Ties are broken by the earliest first occurrence in the user's history.
    """
    window_exprs = {"previous_type": lag("action_type")}
    candidates = []
    for type_name in ACTION_TYPES:
        is_type = col("action_type") == type_name
        window_exprs[f"{type_name}_count"] = running_sum(flag(is_type))
        window_exprs[f"{type_name}_debut"] = running_min(
            when(is_type, struct("ts", "action_id"))
        )
        prior_count = col(f"{type_name}_count") - flag(is_type)
        first_seen = col(f"{type_name}_debut")
        sort_key = struct(
            (-prior_count).alias("rarity"),
            first_seen.alias("debut"),
            lit(type_name).alias("type"),
        )
        candidates.append(when(prior_count > 0, sort_key))
    history = _read_user_histories(spark, data_dir).add(**window_exprs).rows
    prior_mode = least(*candidates)["type"]
    return history.select(
        "action_id",
        "user_id",
        "action_type",
        "previous_type",
        prior_mode.alias("usual_type"),
    )


def _read_user_histories(spark: SparkSession, data_dir: str) -> OrderedRows:
    return order_rows(
        classify_timestamped_actions(read_table(spark, data_dir, "user_actions")),
        ["ts", "action_id"],
        by=["user_id"],
    )
