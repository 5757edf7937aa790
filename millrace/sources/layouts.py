"""Readers for text layouts that Spark has no data source for. Columns are matched by position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType

from millrace.operators.frames import to_struct_type
from millrace.operators.ordering import lead, order_rows, row_number
from millrace.sources.formats import SINGLE_LINE_CSV
from millrace.workspace import materialize

MISSING_MARKER = "?"


def read_headerless_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return SINGLE_LINE_CSV.with_options(header="false", nullValue=MISSING_MARKER).read(
        spark, path, schema
    )


def read_spaced(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read whitespace-delimited records, one per line. Blank lines are skipped."""
    lines = spark.read.text(path).where(col("value").rlike(r"\S"))
    return _cast_fields(
        lines.select(_split_fields(col("value"))), to_struct_type(schema)
    )


def read_two_line_records(
    spark: SparkSession, path: str, schema: str, banner_lines: int
) -> DataFrame:
    """Read whitespace-delimited records that span two lines, skipping the first ``banner_lines`` of each file.

    Only the line number identifies which half of a record a line holds. Lines are numbered across each file's
    input splits, so large files can still be read in parallel.
    """
    # The id increases within a split. Materialize it immediately, as it depends on how splits are packed into tasks.
    lines = spark.read.text(path).select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("id"),
    )
    ordered = order_rows(materialize(lines), ["split", "id"], by=["file"])
    paired = ordered.add(line_nbr=row_number(), second=lead("value")).rows
    data_line_nbr = col("line_nbr") - banner_lines
    records = paired.where(
        (data_line_nbr > 0) & (data_line_nbr % 2 == 1) & col("value").rlike(r"\S")
    )
    return _cast_fields(
        records.select(_split_fields(concat_ws(" ", "value", "second"))),
        to_struct_type(schema),
    )


def read_parallel_arrays(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON documents with a ``data`` array of rows and an equal-length ``target`` array for the last column.

    Values are read as variants, because large ids would lose precision as doubles.
    """
    reader = spark.read.options(multiLine="true", mode="FAILFAST")
    documents = reader.schema("data array<array<variant>>, target array<variant>").json(
        path
    )
    records = documents.select(inline(arrays_zip("data", "target")))
    fields = concat("data", array("target")).cast("array<string>")
    return _cast_fields(records.select(fields.alias("fields")), to_struct_type(schema))


def read_sequence_records(
    spark: SparkSession, path: str, header_fields: Sequence[str]
) -> DataFrame:
    """Read FASTA-style records: a '>' header of pipe-delimited fields, then ``residues`` over any number of lines."""
    records = spark.read.text(path, lineSep="\n>").where(col("value").rlike(r"\S"))
    header = split(regexp_extract("value", r"\A>?([^\r\n]*)", 1), r"\|")
    return records.select(
        *(get(header, index).alias(name) for index, name in enumerate(header_fields)),
        regexp_replace("value", r"\A[^\n]*|\s+", "").alias("residues"),
    )


def _split_fields(line: Column) -> Column:
    return regexp_extract_all(line, lit(r"\S+"), 0).alias("fields")


def _cast_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast the ``fields`` string array to the schema's columns, failing on records with the wrong field count."""
    message = concat(
        lit(f"expected {len(schema)} values, found: "), concat_ws(" ", "fields")
    )
    validated_fields = when(size("fields") == len(schema), col("fields")).otherwise(
        raise_error(message)
    )
    return records.select(validated_fields.alias("fields")).select(
        *(
            nullif(col("fields")[index], lit(MISSING_MARKER))
            .cast(field.dataType)
            .alias(field.name)
            for index, field in enumerate(schema)
        )
    )
