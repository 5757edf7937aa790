"""Parsing and classification of logged action text. Matching is case- and whitespace-sensitive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substr, when

from millrace.operators.ordering import lead, order_rows

QUESTION_PREFIX = "question:"
ERROR_PREFIX = "error:"
ACTION_TYPES = ("answer", "error", "other", "question", "start")


def is_question() -> Column:
    return col("action_text").startswith(QUESTION_PREFIX)


def is_answer() -> Column:
    return col("action_text") == "answer"


def is_error() -> Column:
    return col("action_text").startswith(ERROR_PREFIX)


def action_type() -> Column:
    return (
        when(is_question(), "question")
        .when(is_answer(), "answer")
        .when(is_error(), "error")
        .when(col("action_text") == "start", "start")
        .otherwise("other")
    )


def question_text() -> Column:
    """Return the text after the question prefix, including any leading space."""
    return substr("action_text", lit(len(QUESTION_PREFIX) + 1))


def action_content() -> Column:
    return when(is_question(), question_text()).otherwise(col("action_text"))


def classify_timestamped_actions(actions: DataFrame) -> DataFrame:
    """Drop actions with a null timestamp and add ``action_type``."""
    return actions.where(col("ts").isNotNull()).withColumn("action_type", action_type())


def with_answer_time(actions: DataFrame) -> DataFrame:
    """Set each question's ``answer_time`` to the user's next distinct timestamp, if it has an answer.

    Within a timestamp, answers sort first and questions last, so ``lead`` can replace a self-join. If several
    questions share a timestamp, only the last gets a value. Expects ``classify_timestamped_actions`` output.
    """
    type_col = col("action_type")
    sort_priority = (
        when(type_col == "answer", 0).when(type_col == "question", 2).otherwise(1)
    )
    ordered = order_rows(actions, ["ts", sort_priority, "action_id"], by=["user_id"])
    df = ordered.add(answer_time=lead(when(type_col == "answer", col("ts")))).rows
    is_answered = (type_col == "question") & (col("answer_time") > col("ts"))
    return df.withColumn("answer_time", when(is_answered, col("answer_time")))
