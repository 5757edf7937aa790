"""Read sequence records and encode them as integers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_union,
    col,
    explode,
    split,
    transform,
)

from millrace.functions.literals import array_literal
from millrace.operators.encoding import MAX_CATEGORIES
from millrace.operators.frames import collect_at_most
from millrace.sources.layouts import read_sequence_records
from millrace.sources.outputs import Outputs

HEADER_FIELDS = ("species", "accession", "type_name", "variant_name")
GAP_TOKEN = "-"


def fit_vocabulary(records: DataFrame) -> list[str]:
    """Build a vocabulary of all sequence characters, type names and the gap token, sorted by code point."""
    tokens = (
        records.select(explode(array_union(_split_residues(), array("type_name"))))
        .dropna()
        .distinct()
    )
    return sorted(
        {
            GAP_TOKEN,
            *(token for (token,) in collect_at_most(tokens, MAX_CATEGORIES, "tokens")),
        }
    )


def encode_records(records: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add vocabulary indices for each record's characters and type name. Out-of-vocabulary tokens map to -1."""

    def encode(token: Column) -> Column:
        return (array_position(array_literal(vocabulary, "string"), token) - 1).cast(
            "int"
        )

    return records.withColumns(
        {
            "encoded": transform(_split_residues(), encode),
            "target": encode(col("type_name")),
        }
    )


def encode_sequence_files(
    spark: SparkSession, records_path: str, output_dir: str | None = None
) -> DataFrame:
    """Parse multi-line sequence records and encode them as integers, saving the vocabulary for decoding."""
    records = read_sequence_records(spark, records_path, HEADER_FIELDS)
    vocabulary = fit_vocabulary(records)
    Outputs(spark, output_dir).save("vocabulary", vocabulary)
    return encode_records(
        records.select("accession", "species", "type_name", "variant_name", "residues"),
        vocabulary,
    )


def _split_residues() -> Column:
    return array_remove(split("residues", ""), "")
