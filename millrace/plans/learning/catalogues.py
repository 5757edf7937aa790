"""Join the learning log to the question and lecture catalogues, whose ids overlap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, when

from millrace.operators.frames import union_by_name
from millrace.operators.joins import skew_join
from millrace.plans.learning.accuracy import LECTURE, QUESTION, is_graded
from millrace.sources.formats import LANDED_CSV

QUESTIONS_SCHEMA = "question_id bigint, test_section int"
LECTURES_SCHEMA = "lecture_id bigint, test_section int, type_of string"


def with_catalogues(log: DataFrame, questions_csv: str, lectures_csv: str) -> DataFrame:
    """Left-join question and lecture rows to their catalogues and union them, filling missing columns with null."""

    def join_catalogue(content_type: int, path: str, schema: str) -> DataFrame:
        catalogue = LANDED_CSV.read(log.sparkSession, path, schema)
        lookup = catalogue.withColumnRenamed(catalogue.columns[0], "content_id")
        events = log.where(col("content_type_id") == content_type)
        return skew_join(events, lookup, ["content_id"], "left", spread_by=["row_id"])

    questions = join_catalogue(QUESTION, questions_csv, QUESTIONS_SCHEMA)
    return union_by_name(
        [questions, join_catalogue(LECTURE, lectures_csv, LECTURES_SCHEMA)]
    )


def summarise_sections(
    log: DataFrame, questions_csv: str, lectures_csv: str
) -> DataFrame:
    """Compute row count, learner count and correct-answer rate by content type, test section and lecture type."""
    return (
        with_catalogues(log, questions_csv, lectures_csv)
        .groupBy(
            col("content_type_id").cast("int").alias("content_type_id"),
            "test_section",
            "type_of",
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("learner_count"),
            avg(when(is_graded(), col("answered_correctly"))).alias("correct_rate"),
        )
    )
