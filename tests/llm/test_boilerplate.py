from pyspark.sql.functions import explode, lit, sequence, xxhash64

from millrace.llm.boilerplate import (
    build_boilerplate_report,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpus import documents
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

ROWS = [
    (1, "Home\nfirst\n\nOur motto\nHome", "a"),
    (2, " Home\r\nsecond\n\nOur motto\nOn two sites", "b"),
    (3, "Home", None),
    (4, "Our motto\n\nOn two sites", "a"),
    (4, "Our motto\n\nOn two sites", "a"),
    (4, "Home\nsame id", "a"),
    (None, "no id\nHome\n", "b"),
    (5, None, "c"),
    (6, "", "c"),
]


def test_removes_only_lines_meeting_min_sites(spark, no_broadcast):
    report_df = build_boilerplate_report(documents(spark, ROWS), min_sites=3)
    assert not any(
        keyword in get_physical_plan(report_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    expected = [
        (1, 5, 2, "first\n\nOur motto"),
        (2, 5, 1, "second\n\nOur motto\nOn two sites"),
        (3, 1, 1, ""),
        *[(4, 3, 0, "Our motto\n\nOn two sites")] * 2,
        (4, 2, 1, "same id"),
        (None, 3, 1, "no id\n"),
        (5, 0, 0, None),
        (6, 1, 0, ""),
    ]
    assert_same_rows(collect_tuples(report_df), expected)


def test_keep_first_preserves_first_document_and_drops_emptied_documents(spark):
    docs_df = documents(spark, ROWS)
    cleaned_df = remove_boilerplate(docs_df, min_sites=3, keep_first=True)
    assert cleaned_df.columns == docs_df.columns
    texts = {
        row.doc_id: row.text
        for row in cleaned_df.where("n_removed = 'extra'").collect()
    }
    assert (
        texts.keys() == {1, 2, 4, None, 5, 6}
        and texts[1] == ROWS[0][1]
        and "Home" not in texts[2]
    )


def test_site_threshold_is_exact_despite_approximate_counts(spark, no_broadcast):
    site_counts = [10, 1500, *range(1990, 2010), 3000]
    lines_df = spark.range(1).select(explode(lit(site_counts)).alias("line"))
    lines_df = lines_df.withColumn("doc_id", explode(sequence(lit(1), "line")))
    lines_df = lines_df.withColumn("site", xxhash64("line", "doc_id"))
    assert_same_rows(
        collect_tuples(find_boilerplate_lines(lines_df.union(lines_df), 2000)),
        [(n, 1) for n in site_counts if n >= 2000],
    )


def test_handles_document_with_many_lines(spark):
    unique_lines = [f"line {number}" for number in range(100_000)]
    docs_df = documents(
        spark, [(1, "\nmenu\n".join(unique_lines), "a"), (2, "menu", "b")]
    )
    assert [row.text for row in remove_boilerplate(docs_df, min_sites=2).collect()] == [
        "\n".join(unique_lines)
    ]


def test_empty_input(spark):
    assert build_boilerplate_report(documents(spark, [])).isEmpty()
