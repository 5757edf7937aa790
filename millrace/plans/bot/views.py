"""Analytic views over the action log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, lit, substr, when

from millrace.functions.dates import day_start, hour_start, seconds_between
from millrace.operators.joins import skew_join
from millrace.plans.bot.actions import (
    QUESTION_PREFIX,
    action_content,
    action_type,
    is_answer,
    is_error,
    is_question,
    question_text,
    classify_timestamped_actions,
    with_answer_time,
)
from millrace.sources.tables import read_table
from millrace.workspace import materialize

HOURLY_COUNT_COLUMNS = (
    "action_count",
    "questions_count",
    "answers_count",
    "errors_count",
)


def hourly_stats(actions: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute action counts per user and hour, followed by any ``extra_aggregates``."""
    return actions.groupBy("user_id", hour_start("ts").alias("hour_start")).agg(
        count("*").alias("action_count"),
        count_if(is_question()).alias("questions_count"),
        count_if(is_answer()).alias("answers_count"),
        count_if(is_error()).alias("errors_count"),
        *extra_aggregates,
    )


def select_action_events(actions: DataFrame) -> DataFrame:
    """Select the id, user, timestamp and type of each timestamped action, omitting its text."""
    return classify_timestamped_actions(actions).select(
        "action_id", "user_id", "ts", "action_type"
    )


def compute_question_latency(
    actions: DataFrame, events: DataFrame | None = None
) -> DataFrame:
    """Join each question to every answer at the user's next distinct timestamp and compute the response time.

    If ``events`` (persisted ``select_action_events`` output) is given, sorting and hot key detection read it
    instead of the full log.
    """
    events = select_action_events(actions) if events is None else events
    qa_times = (
        with_answer_time(events)
        .where(col("answer_time").isNotNull())
        .select("user_id", col("ts").alias("question_time"), "answer_time")
    )
    answers = events.where(col("action_type") == "answer").select(
        col("action_id").alias("answer_id"), "user_id", col("ts").alias("answer_time")
    )
    matched_answers = skew_join(answers, qa_times, ["user_id", "answer_time"])
    questions, question_events = (
        df.withColumnRenamed("ts", "question_time")
        for df in (
            actions.where(is_question()),
            events.where(col("action_type") == "question"),
        )
    )
    joined = skew_join(
        questions,
        matched_answers,
        ["user_id", "question_time"],
        sample_from=question_events,
        spread_by=["action_id"],
    )
    return joined.select(
        col("action_id").alias("question_id"),
        "answer_id",
        "user_id",
        "question_time",
        question_text().alias("question"),
        "answer_time",
        "country",
        seconds_between("question_time", "answer_time").alias("response_time_seconds"),
        hour_start("question_time").alias("hour_start"),
        day_start("question_time").alias("day_start"),
    )


def with_profile(
    df: DataFrame, profiles: DataFrame, *columns: str, row_id: str = "action_id"
) -> DataFrame:
    """Left join the given profile columns on ``user_id``; they are null for unknown users."""
    return skew_join(
        df,
        profiles.select("user_id", *columns),
        ["user_id"],
        "left",
        spread_by=[row_id],
    )


def build_actions_detailed(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    return with_profile(actions, profiles, "first_seen", "language_code").select(
        "action_id",
        "user_id",
        col("ts").alias("action_time"),
        action_type().alias("action_type"),
        action_content().alias("action_content"),
        "country",
        col("first_seen").alias("user_first_seen"),
        "language_code",
    )


def bot_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's actions, questions, answers and errors per hour.

    A user's actions with a null timestamp are grouped under a null hour, so the counts cover the whole log.
    """
    return hourly_stats(read_table(spark, data_dir, "user_actions"))


def bot_question_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency between each question and the answer that directly follows it."""
    actions = read_table(spark, data_dir, "user_actions")
    return compute_question_latency(actions, materialize(select_action_events(actions)))


def bot_actions_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each action and enrich it with the user's profile."""
    return build_actions_detailed(
        read_table(spark, data_dir, "user_actions"),
        read_table(spark, data_dir, "user_info"),
    )


def bot_actions_stored_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join actions to the stored Q&A pairs on user and question text."""
    qa_pairs = read_table(spark, data_dir, "qa_pairs").select(
        "qa_id",
        "user_id",
        concat(lit(f"{QUESTION_PREFIX} "), "question").alias("action_text"),
        col("ts").alias("stored_time"),
    )
    actions = read_table(spark, data_dir, "user_actions")
    # Derive the matched question from the join key to avoid shuffling the text twice.
    stored_question = when(col("qa_id").isNotNull(), substr(question_text(), lit(2)))
    joined = skew_join(
        actions, qa_pairs, ["user_id", "action_text"], "left", spread_by=["action_id"]
    )
    joined = joined.withColumn("question_text", stored_question)
    languages = read_table(spark, data_dir, "user_info").select(
        "user_id", "language_code"
    )
    return skew_join(
        joined,
        languages,
        ["user_id"],
        "left",
        sample_from=actions,
        spread_by=["action_id"],
    ).select(
        "action_id",
        "qa_id",
        "user_id",
        col("ts").alias("action_time"),
        "language_code",
        "question_text",
        seconds_between("ts", "stored_time").alias("response_time_seconds"),
    )
