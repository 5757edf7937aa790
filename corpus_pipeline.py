"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous stage. All stages except the last preserve the input columns and
pass extra columns through unchanged. Every stage returns an empty DataFrame for empty input and processes texts of
any length without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from millrace.llm import byte_bpe
from millrace.llm.boilerplate import remove_boilerplate
from millrace.llm.jobs import MULTILINGUAL_RANKS, TRAINING_MIX, resolve_vocabulary_path
from millrace.llm.mixing import resample
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.quality import drop_low_quality
from millrace.operators.frames import repartition_small_scan
from millrace.sources.tables import read_table
from millrace.workspace import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Rows are evaluated independently."""
    return drop_low_quality(repartition_small_scan(docs))


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in five or more sources, drop documents left empty as a result, and update ``n_chars``.

    Each line is kept in the first document that contains it, so a widely copied article is not removed entirely.
    A null source counts as one source, null texts remain null, and duplicate rows produce the same result.
    """
    return remove_boilerplate(docs, keep_first=True).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping one row with the smallest id.

    Documents with no words or a null id never match and are always kept.
    """
    return drop_near_duplicates(repartition_small_scan(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights. Upsampled copies keep their id.

    Null is treated as a regular source, duplicate rows count separately, and documents with no words are dropped.
    """
    return resample(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``token_ids`` and ``n_tokens`` for each row. Null text yields no tokens."""
    encoded_df = byte_bpe.encode(
        repartition_small_scan(docs),
        resolve_vocabulary_path(MULTILINGUAL_RANKS),
        keep=["doc_id", "source"],
    )
    return encoded_df.select(
        "doc_id",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_shared_lines),
    ("near_dedup", deduplicate),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{create_scratch_folder(spark, name)}/documents"
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(output_path)
        docs = spark.read.schema(result_df.schema).parquet(output_path)
    return docs
