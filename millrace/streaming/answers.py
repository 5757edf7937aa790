"""Streaming join of questions to their answers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, struct, when

from millrace.functions.dates import seconds_between
from millrace.operators.frames import union_by_name
from millrace.operators.ordering import order_rows, remaining_min
from millrace.plans.bot.actions import (
    is_answer,
    is_question,
    classify_timestamped_actions,
)
from millrace.sources.stored_table import MicroBatch
from millrace.streaming.base import TableStream, day_of, collect_partition_values
from millrace.workspace import materialize

MAX_ANSWER_DELAY = timedelta(hours=1)


class QuestionAnswerStream(TableStream):
    """Stores each question with its earliest answer so far, and retains all answers for late-arriving questions."""

    name = "question_answers"
    key = ("user_id", "action_id")

    def condense(self, batch_df: DataFrame) -> DataFrame:
        events_df = classify_timestamped_actions(batch_df).where(
            is_question() | is_answer()
        )
        return events_df.select(
            "user_id",
            "action_id",
            "ts",
            is_question().alias("is_question"),
            day_of("ts"),
        )

    def merge(self, updates_df: DataFrame, batch: MicroBatch | None) -> None:
        answers_table = self.outputs.table(
            "answers", key=self.key, partition_by=self.partition_by
        )
        null_answer = lit(None).cast("struct<ts: timestamp_ntz, action_id: bigint>")
        events_df = updates_df.withColumns(
            {"answer": null_answer, "is_fresh": lit(True)}
        )
        if self.table.exists():
            users_df = updates_df.select("user_id")
            candidate_days = collect_partition_values(
                updates_df,
                day_of(col("ts") - MAX_ANSWER_DELAY),
                day_of(col("ts") + MAX_ANSWER_DELAY),
            )
            events_df = materialize(
                union_by_name(
                    [
                        events_df,
                        self.table.read(candidate_days, users_df),
                        answers_table.read(candidate_days, users_df),
                    ]
                )
            )
        answers_table.upsert(updates_df.where(~col("is_question")), batch)
        self.table.upsert(_find_updated_matches(events_df), batch)

    def result(self) -> DataFrame:
        return self.stored().select(
            col("action_id").alias("question_id"),
            "user_id",
            col("ts").alias("question_time"),
            col("answer.action_id").alias("answer_id"),
            col("answer.ts").alias("answer_time"),
            seconds_between("ts", "answer.ts").alias("response_time_seconds"),
        )


def stream_question_answer_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each question to the same user's earliest answer within an hour, keeping unanswered questions."""
    return QuestionAnswerStream(spark, data_dir, output_dir).drain()


def _find_updated_matches(events_df: DataFrame) -> DataFrame:
    """Return questions that are new in this batch or whose earliest answer has changed.

    A single ordered pass avoids a range join, whose output would grow quadratically with a user's action count.
    Answers sort before questions with the same timestamp, so only strictly later answers can match.
    """
    answer_struct = when(~col("is_question"), struct("ts", "action_id"))
    ordered_events = order_rows(
        events_df, ["ts", "is_question", "action_id"], by=["user_id"]
    ).add(ahead=remaining_min(answer_struct))
    earliest_answer = least(
        "answer", when(col("ahead.ts") <= col("ts") + MAX_ANSWER_DELAY, col("ahead"))
    )
    changed_df = ordered_events.rows.where(
        col("is_question")
        & (col("is_fresh") | ~earliest_answer.eqNullSafe(col("answer")))
    )
    return changed_df.withColumn("answer", earliest_answer).drop("ahead", "is_fresh")
