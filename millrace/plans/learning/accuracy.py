"""Reports on learners' correct-answer rates and related factors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, lit

from millrace.functions.numbers import is_finite, integer_divide
from millrace.operators.binning import aggregate_bins, equal_width_bins
from millrace.operators.frames import unpivot
from millrace.operators.ordering import order_rows, row_number, running_sum
from millrace.operators.quantiles import QUARTILES, box_statistics
from millrace.sources.tables import read_table

QUESTION, LECTURE = 0, 1
DIMENSIONS = {
    "explanation": "prior_question_had_explanation",
    "user_answer": "user_answer",
    "task_container": "task_container_id",
}


def is_graded() -> Column:
    """Match rows where ``answered_correctly`` is 0 or 1. Lectures and ungraded rows use -1."""
    return col("answered_correctly").isin(0, 1)


def learning_accuracy_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correct-answer rate by prior explanation, chosen answer and task container."""
    count_columns = ["answer_count", "correct_count"]
    grouped = _read_graded_answers(spark, data_dir).groupBy(*DIMENSIONS.values())
    counts = grouped.agg(
        count("*").alias("answer_count"),
        F.sum("answered_correctly").alias("correct_count"),
    )
    dimension_exprs = {
        dimension: col(name).cast("string") for dimension, name in DIMENSIONS.items()
    }
    return (
        unpivot(counts, dimension_exprs, "dimension", "group_value", count_columns)
        .dropna(subset="group_value")
        .groupBy("dimension", "group_value")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumn("wrong_count", col("answer_count") - col("correct_count"))
        .withColumn("correct_rate", col("correct_count") / col("answer_count"))
    )


def learning_time_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute the correct-answer rate over equal-width bins of the previous question's duration in seconds."""
    correct_rate = avg("answered_correctly").alias("correct_rate")
    return equal_width_bins(
        _read_timed_answers(spark, data_dir),
        "seconds",
        bins,
        "answer_count",
        correct_rate,
    )


def learning_user_accuracy_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Count learners by correct-answer rate. Bins include their lower edge, and the last bin also includes 1."""
    graded = read_table(spark, data_dir, "learning_log").where(is_graded())
    bin_index = integer_divide(F.sum("answered_correctly") * bins, count("*"))
    learner_bins = graded.groupBy("user_id").agg(
        least(bin_index, lit(bins - 1)).alias("bin")
    )
    edges = [(i, i / bins, (i + 1) / bins) for i in range(bins)]
    return aggregate_bins(learner_bins, col("bin"), edges, "learner_count")


def learning_elapsed_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of the previous question's duration for correct and incorrect answers."""
    return box_statistics(
        _read_timed_answers(spark, data_dir), "seconds", ["answered_correctly"]
    ).select(
        col("answered_correctly").cast("int"),
        col("value_count").alias("answer_count"),
        *QUARTILES,
        "iqr",
        "lower_whisker",
        "upper_whisker",
        "outlier_count",
    )


def learning_running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each learner's cumulative correct-answer rate after every answer."""
    ordered = order_rows(
        _read_graded_answers(spark, data_dir), ["ts_ms", "row_id"], by=["user_id"]
    )
    running_totals = ordered.add(
        answer_nbr=row_number(), correct=running_sum("answered_correctly")
    ).rows
    rate = col("correct") / col("answer_nbr")
    return running_totals.select(
        "row_id", "user_id", "answer_nbr", rate.alias("running_rate")
    )


def _read_graded_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "learning_log").where(
        (col("content_type_id") == QUESTION) & is_graded()
    )


def _read_timed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    elapsed = col("prior_question_elapsed_time")
    return (
        _read_graded_answers(spark, data_dir)
        .where(is_finite(elapsed))
        .withColumn("seconds", elapsed.cast("double") / 1000)
    )
