from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from millrace.workspace import materialize
from tests.llm.corpus import documents, replace_words, generate_text
from tests.llm.test_byte_bpe import library
from tests.support import write_tables

FOOTER = "All rights reserved."


def test_each_stage_produces_expected_output(spark, no_broadcast):
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(30)}
    rows = [
        *(
            (doc_id, f"{text}\n{FOOTER}", f"site{doc_id % 6}")
            for doc_id, text in clean_texts.items()
        ),
        *[(40, None, None), (41, "", "site0"), (42, clean_texts[1].upper(), "site1")],
        *((50 + site, clean_texts[2], f"site{site}") for site in range(6)),
        (60, replace_words(clean_texts[3], [99], 0), "site4"),
        *[(61, generate_text(61, 100), None)] * 2,
        (None, generate_text(62, 100), "site0"),
        (63, generate_text(63, 30_000), "site0"),
    ]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    input_columns, stage_outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        stage_outputs[name] = docs_df.collect()
        assert docs_df.columns == input_columns or name == "byte_bpe"
    id_counts = {
        name: Counter(row.doc_id for row in output_rows)
        for name, output_rows in stage_outputs.items()
    }

    assert id_counts["quality_rules"] == Counter(
        row[0] for row in rows if row[0] not in (40, 41, 42)
    )
    assert id_counts["line_dedup"] == id_counts["quality_rules"] - Counter(
        range(50, 56)
    )
    assert [
        row.doc_id for row in stage_outputs["line_dedup"] if FOOTER in row.text
    ] == [0]
    assert all(row.n_chars == len(row.text) for row in stage_outputs["line_dedup"])
    assert id_counts["near_dedup"] == id_counts["line_dedup"] - Counter([60, 61])
    assert (
        set(stage_outputs["source_mix"]) <= set(stage_outputs["near_dedup"])
        and max(id_counts["source_mix"].values()) == 2
    )
    decoded = [library().decode(row.token_ids) for row in stage_outputs["byte_bpe"]]
    assert sorted(decoded) == sorted(row.text for row in stage_outputs["source_mix"])


def test_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, documents=[]))
    assert (
        result_df.columns == ["doc_id", "source", "token_ids", "n_tokens"]
        and result_df.isEmpty()
    )
