from itertools import product

import pytest
from pyspark.errors import PySparkException

from millrace.operators.frames import create_small_dataframe
from millrace.sources import layouts
from millrace.sources.formats import CSV, HEADERLESS_TSV
from tests.support import assert_same_rows, collect_tuples

SCHEMA = "id bigint, x double, y double"
RECORDS = [(2**62 + 1, 1.5, None), (-2, None, 1e-7)]


def write_input_file(tmp_path, content: str) -> str:
    (tmp_path / "input.txt").write_bytes(content.encode())
    return str(tmp_path)


@pytest.mark.parametrize("file_format", [CSV, HEADERLESS_TSV])
def test_csv_round_trip_preserves_nulls_and_special_characters(
    spark, tmp_path, file_format
):
    texts = [
        None,
        "",
        *map(
            "".join,
            product(
                ["", "é", '"', "\\", "\n", "\r", " ", ",", "\t", "#", "\0"], repeat=3
            ),
        ),
    ]
    df = create_small_dataframe(
        spark,
        ((i, text, text) for i, text in enumerate(texts)),
        "id int, a string, b string",
    )
    file_format.write(df, str(tmp_path / "out"))
    assert_same_rows(
        collect_tuples(file_format.read(spark, str(tmp_path / "out"), df.schema)),
        collect_tuples(df),
    )


@pytest.mark.parametrize(
    ("reader", "content"),
    [
        (layouts.read_headerless_csv, "4611686018427387905,1.5,?\n-2,?,1e-7\n"),
        (layouts.read_spaced, "  4611686018427387905 \t1.5   ?\n\n-2 ? 1e-7  \n"),
        (
            layouts.read_parallel_arrays,
            '{"data": [[4611686018427387905, 1.5],\n[-2, null]], "target": [null, 1e-7]}',
        ),
    ],
)
def test_readers_map_fields_to_schema_by_position(spark, tmp_path, reader, content):
    assert_same_rows(
        collect_tuples(reader(spark, write_input_file(tmp_path, content), SCHEMA)),
        RECORDS,
        tolerance=0,
    )


def test_two_line_records_are_paired_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    content = "banner\n\n1 2\n" + "".join(f" {i}  {i}.5\n   {-i}\n" for i in range(500))
    result_df = layouts.read_two_line_records(
        spark, write_input_file(tmp_path, content), SCHEMA, banner_lines=3
    )
    assert_same_rows(
        collect_tuples(result_df), [(i, i + 0.5, float(-i)) for i in range(500)]
    )


def test_read_fails_on_record_with_too_many_values(spark, tmp_path):
    with pytest.raises(PySparkException, match="expected 3 values"):
        layouts.read_spaced(
            spark, write_input_file(tmp_path, "1 2 3 4\n"), SCHEMA
        ).collect()


def test_reads_multiline_and_empty_sequence_records(spark, tmp_path):
    path = write_input_file(tmp_path, ">a|1\r\nAB\r\nC\r\n>b>c|2\n>d\nXY\n\nZ")
    result_df = layouts.read_sequence_records(spark, path, ["name", "id"])
    assert_same_rows(
        collect_tuples(result_df),
        [("a", "1", "ABC"), ("b>c", "2", ""), ("d", None, "XYZ")],
    )
