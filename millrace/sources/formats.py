"""File formats with read and write options that round-trip values without loss."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    source: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def with_options(self, **options: str) -> "FileFormat":
        return FileFormat(
            self.source,
            {**self.read_options, **options},
            {**self.write_options, **options},
        )

    def read(
        self, spark: SparkSession, paths: str | list[str], schema: StructType | str
    ) -> DataFrame:
        return (
            spark.read.format(self.source)
            .options(**self.read_options)
            .schema(schema)
            .load(paths)
        )

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to a new directory, failing if the path already exists."""
        df.write.format(self.source).options(**self.write_options).partitionBy(
            *partition_by
        ).save(path)


PARQUET = FileFormat("parquet")

# Preserves surrounding whitespace, quotes and newlines, distinguishes empty strings ("") from nulls (empty
# fields), and fails on a value or header that doesn't match the schema.
CSV = FileFormat(
    "csv",
    read_options={
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "multiLine": "true",
        # Spark reads a quoted empty string as null unless nullValue is set to a different sentinel.
        "nullValue": "\uffffnull\uffff",
    },
    # Multiline CSV files aren't splittable, so cap the file size.
    write_options={"lineSep": "\n", "maxRecordsPerFile": "1000000"},
).with_options(
    header="true",
    escape='"',
    charToEscapeQuoteEscaping='"',
    ignoreLeadingWhiteSpace="false",
    ignoreTrailingWhiteSpace="false",
)

# For extracts from upstream systems, which don't distinguish empty strings from nulls.
LANDED_CSV = CSV.with_options(nullValue="")

# For tables without free text. One record per line makes large files splittable across tasks.
SINGLE_LINE_CSV = LANDED_CSV.with_options(multiLine="false")

# Set lineSep explicitly: with no header, a carriage return in the first record would be detected as the line ending.
HEADERLESS_TSV = CSV.with_options(header="false", sep="\t", lineSep="\n")
