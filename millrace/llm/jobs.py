"""Jobs that run each corpus operator on a full table with production settings.

Large outputs, such as token ids, are reported as digests; call the operators directly for the full results.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    sha2,
    size,
    transform,
)

from millrace.functions.numbers import finite_or_null
from millrace.llm import byte_bpe, quality
from millrace.llm.boilerplate import build_boilerplate_report
from millrace.llm.cross_entropy import cross_entropy_difference
from millrace.llm.mixing import MixConfig, plan_mix
from millrace.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from millrace.llm.search import top_k
from millrace.llm.secret_scan import BASE_DETECTORS, find_secrets
from millrace.llm.token_counts import (
    longest_prefix_within,
    count_prefix_tokens,
    total_tokens,
)
from millrace.llm.token_records import read_index, read_records, write_records
from millrace.operators.frames import repartition_small_scan
from millrace.sources.outputs import Outputs
from millrace.sources.tables import read_table
from millrace.workspace import create_scratch_folder

__all__ = [
    "bpe_round_trip",
    "cross_site_lines",
    "near_duplicates",
    "quality_ablations",
    "quality_verdicts",
    "secret_spans",
    "source_mix",
    "target_likeness",
    "token_budget",
    "token_record_files",
    "top_inner_products",
]

TRAINING_MIX = MixConfig(weights=(5, 2, 1), share=1.5, max_repeats=2)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by four-word shingle Jaccard similarity (at least 80%), marking each cluster's first as kept."""
    return find_near_duplicates(
        documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document and which shards receive them."""
    plan = plan_mix(documents(spark, data_dir), TRAINING_MIX)
    return plan.withColumn(
        "shards", _comma_separated(array_distinct("pieces.shard"))
    ).drop("pieces")


def top_inner_products(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` embeddings by inner product for each id divisible by ``query_every``.

    Embeddings are quantized to steps of 1/256.
    """
    fixed_point = transform(
        "embedding", lambda value: floor(256 * finite_or_null(value.cast("double")))
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", fixed_point.alias("vector")
    )
    return top_k(vectors.where(col("vec_id") % query_every == 0), vectors, k)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual BPE ranks, returning digests of the ids and decoded bytes."""
    ranks_path = resolve_vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir)
    ids = col("token_ids")
    summary = {
        "n_tokens": size(ids).cast("bigint"),
        "ids_sha256": sha2(_comma_separated(ids), 256),
    }
    encoded = byte_bpe.encode(documents(spark, data_dir), ranks_path).withColumns(
        summary
    )
    decoded = byte_bpe.decode(encoded, ranks_path, keep=["doc_id", *summary])
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document, with counts and a digest for the three base detectors."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return _comma_separated(
            transform(
                secrets,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            )
        )

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the quality rule results and ablations, then apply the base and prose policies to each document."""
    outputs = Outputs(spark, output_dir)
    rule_results = outputs.publish(
        "quality_ledger", quality.evaluate_rules(documents(spark, data_dir))
    )
    outputs.publish("quality_ablations", quality.compute_rule_ablations(rule_results))
    verdicts = quality.apply_policy(
        rule_results.withColumn("base_failed", quality.BASE_POLICY.rejects())
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    reordered = verdicts.select(
        *leading_columns,
        *(name for name in verdicts.columns if name not in leading_columns),
    )
    return reordered.withColumn("failed_rules", _comma_separated(col("failed_rules")))


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many documents fail each quality rule, and how many documents and words only that rule removes."""
    return quality.compute_rule_ablations(
        quality.evaluate_rules(documents(spark, data_dir))
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled high quality and non-toxic as the target."""
    target_ids = read_table(spark, data_dir, "labels").where(
        (col("quality") == 1) & (col("toxic") == 0)
    )
    return cross_entropy_difference(documents(spark, data_dir), target_ids)


def token_record_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to record files, read them back, and return each record's position and CRC-32."""
    records_dir = output_dir or create_scratch_folder(spark, "records")
    tokenizer_path = resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    write_records(
        read_table(spark, data_dir, "documents"), records_dir, tokenizer_path, end_id=0
    )
    records = read_records(read_index(spark, records_dir), records_dir, packed=True)
    return records.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")


def token_budget(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's tokens and find the length in characters of its longest prefix within ``limit`` tokens."""
    prefix_counts = count_prefix_tokens(
        documents(spark, data_dir),
        resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir),
    )
    return prefix_counts.select(
        "doc_id",
        "n_bytes",
        total_tokens().alias("n_tokens"),
        (total_tokens() > limit).alias("over_limit"),
        longest_prefix_within(lit(limit)).alias("fitting_chars"),
    )


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in five or more sources from each document."""
    return build_boilerplate_report(read_table(spark, data_dir, "documents"))


def _comma_separated(values: Column) -> Column:
    return concat_ws(",", values.cast("array<string>"))
