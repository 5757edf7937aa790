import re
from collections import Counter

from millrace.llm.quality import (
    BASE_POLICY,
    Policy,
    Rule,
    apply_policy,
    drop_low_quality,
    compute_rule_ablations,
    evaluate_rules,
)
from millrace.sources.tables import read_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import get_physical_plan, collect_tuples

CLEAN_TEXT = generate_text(1, 120)
LINES = [generate_text(seed, 8) for seed in range(10)]

# Synthetic low-quality texts, each failing exactly one rule.
LOW_QUALITY_TEXTS = {
    Rule.FEW_WORDS: generate_text(1, 49),
    Rule.REPEATED_PHRASES: f"{CLEAN_TEXT} {CLEAN_TEXT}",
    Rule.MANY_SYMBOLS: CLEAN_TEXT.replace(" ", "# "),
    Rule.REPEATED_LINES: "\n".join(
        f"{line[:35]}\nreadmorereadmore clickhereclickhere" for line in LINES
    ),
    Rule.ODD_WORD_LENGTH: " ".join(word * 3 for word in CLEAN_TEXT.split()),
    Rule.SHOUTING: CLEAN_TEXT.upper(),
    Rule.FEW_LETTERS: f"{CLEAN_TEXT} {' '.join(map(str, range(100, 140)))}",
    Rule.BULLET_LIST: "\n".join(f"• {line}" for line in LINES),
    Rule.CUT_OFF_LINES: "\n".join(f"{line}..." for line in LINES),
}


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark):
    repetitive_texts = [
        "a a a",
        "a a a a",
        "x\n \nx\n \nx \nx\r\n#<>",
        *(generate_text(seed, 5 + seed, 3) for seed in range(30)),
    ]
    rows = [
        *make_edge_case_rows(generate_text(2, 200_000, 90)),
        *enumerate(repetitive_texts, 100),
    ]
    rule_results_df = evaluate_rules(documents(spark, rows))
    actual = collect_tuples(
        rule_results_df.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    assert actual == [
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    ]


def test_each_rule_sets_distinct_failure_bit(spark):
    half_repeated = " ".join(
        [generate_text(2, 25), generate_text(3, 50), generate_text(2, 25)]
    )
    rows = [
        (0, CLEAN_TEXT),
        (0, generate_text(1, 50)),
        (0, half_repeated),
        (1, None),
        (1, ""),
        *LOW_QUALITY_TEXTS.items(),
    ]
    assert set(LOW_QUALITY_TEXTS) == set(Rule)
    assert collect_tuples(
        evaluate_rules(documents(spark, rows)).select("failures")
    ) == [(bitmask,) for bitmask, _ in rows]


def test_policies_and_ablations_require_only_rule_results(spark):
    rows = enumerate(
        [CLEAN_TEXT, CLEAN_TEXT.upper(), "FEW WORDS", "few words", "other words"]
    )
    rule_results_df = evaluate_rules(documents(spark, rows)).select(
        "doc_id", "n_words", "failures"
    )
    assert [
        row.kept for row in apply_policy(rule_results_df, BASE_POLICY).collect()
    ] == [True, True, False, False, False]
    assert apply_policy(rule_results_df).collect()[2].failed_rules == [
        "few_words",
        "shouting",
    ]
    ablations = {
        row[0]: row[1:]
        for row in collect_tuples(
            compute_rule_ablations(rule_results_df, Policy(3, Rule.FEW_WORDS))
        )
    }
    assert ablations["few_words"] == (True, 3, 3, 6) and ablations["shouting"] == (
        False,
        2,
        1,
        120,
    )
    assert {
        row.rule: row.n_flipped
        for row in compute_rule_ablations(rule_results_df).collect()
    }["few_words"] == 2


def test_filter_computes_metrics_once_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (1, CLEAN_TEXT),
            (1, CLEAN_TEXT),
            (None, CLEAN_TEXT),
            (2, None),
            *LOW_QUALITY_TEXTS.items(),
        ],
    )
    filtered_df = drop_low_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.collect() == docs_df.head(3)
    )
    plan = get_physical_plan(filtered_df)
    assert plan.count("xxhash64") == 1 and not any(
        keyword in plan for keyword in ("Exchange", "Python", "Arrow")
    )
    assert (
        drop_low_quality(docs_df.limit(0)).isEmpty()
        and compute_rule_ablations(evaluate_rules(docs_df.limit(0))).isEmpty()
    )


def test_filter_decisions_match_quality_labels(spark, medium_dir):
    decisions_df = apply_policy(
        evaluate_rules(read_table(spark, medium_dir, "documents"))
    ).where("n_words >= 50")
    labelled_df = decisions_df.join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    ).selectExpr("quality", "int(kept) AS kept")
    pass_rates = dict(labelled_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
