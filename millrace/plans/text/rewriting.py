"""Text features and transformations for the bot's questions and answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, try_divide

from millrace.functions import text
from millrace.functions.numbers import integer_divide
from millrace.functions.randomness import DEFAULT_SEED
from millrace.operators.frames import repartition_small_scan
from millrace.plans.bot.actions import is_question, question_text
from millrace.sources.tables import read_table


def text_structure_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each question's word count, run-length compression ratio, bracket balance and first title.

    Keyboard mashing compresses well, and truncated code snippets leave brackets unbalanced.
    """
    questions = read_table(spark, data_dir, "user_actions").where(is_question())
    texts = repartition_small_scan(
        questions.select("action_id", question_text().alias("text"))
    )
    return texts.withColumn("packed", text.pack_runs("text")).select(
        "action_id",
        size(text.words("text")).alias("word_count"),
        "packed",
        try_divide(length("packed"), length("text")).alias("packed_ratio"),
        text.has_balanced_brackets("text").alias("balanced"),
        text.first_title("text").alias("title"),
    )


def text_word_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse the word order of every answer line, and list each answer's distinct words sorted by length."""
    return repartition_small_scan(read_table(spark, data_dir, "qa_pairs")).select(
        "qa_id",
        text.reverse_words("answer").alias("reversed_text"),
        text.distinct_words_by_length("answer").alias("words_by_length"),
    )


def text_word_masking(
    spark: SparkSession, data_dir: str, percent: int = 30, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Mask random words in each answer until the given percentage of its characters is masked."""
    target = integer_divide(length("answer").cast("bigint") * percent, lit(100)).cast(
        "int"
    )
    answers = repartition_small_scan(
        read_table(spark, data_dir, "qa_pairs")
    ).withColumn("target_chars", target)
    masked = answers.withColumn(
        "masked", text.mask_words("answer", col("target_chars"), col("qa_id"), seed)
    )
    return masked.select("qa_id", "target_chars", "masked.*")
