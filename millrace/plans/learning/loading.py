"""Load, profile and sample the learning log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.randomness import DEFAULT_SEED, uniform
from millrace.operators.profiling import approximate_profile, audit_data_quality
from millrace.operators.splits import in_fixed_sample
from millrace.plans.learning.accuracy import QUESTION
from millrace.sources.formats import SINGLE_LINE_CSV
from millrace.sources.outputs import Outputs
from millrace.sources.tables import SCHEMAS, read_table

PROFILED_COLUMNS = (
    "ts_ms",
    "user_id",
    "content_id",
    "task_container_id",
    "prior_question_elapsed_time",
)


def load_learning_log(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load the log from CSV into a table with narrow types, and audit its nulls, duplicates and unknown answers.

    A value that does not fit its column type fails the load and leaves the existing table unchanged.
    """
    extract = SINGLE_LINE_CSV.read(spark, csv_path, SCHEMAS["learning_log"])
    log = Outputs(spark, output_dir).publish("learning_log", extract)
    return audit_data_quality(
        log,
        ignore_for_duplicates=["row_id"],
        unknown_answers=col("answered_correctly") == -1,
    )


def learning_approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the log in one pass, with approximate distinct counts and quartiles."""
    return approximate_profile(
        read_table(spark, data_dir, "learning_log"), PROFILED_COLUMNS
    )


def learning_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    size: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag the question rows in two reproducible random samples: one fractional and one fixed-size."""
    questions = read_table(spark, data_dir, "learning_log").where(
        col("content_type_id") == QUESTION
    )
    return questions.select(
        "row_id",
        col("answered_correctly").cast("int"),
        (uniform(seed, "fraction sample", "row_id") < fraction).alias("in_fraction"),
        in_fixed_sample(questions, "row_id", size, seed).alias("in_fixed"),
    )
