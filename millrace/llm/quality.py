"""Text quality rules with failures stored as a bitmask. Uses only Spark SQL and never shuffles the text.

Metrics and rules are evaluated once per document. The resulting table of metrics and failure bits is small enough
to persist, so policies and their ablations run as bitwise operations on it without rereading the text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import IntFlag
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.functions.numbers import integer_divide
from millrace.llm.columns import (
    LINE_PADDING,
    WORD_PATTERN,
    bind,
    wrap_in_struct,
    text_or_empty,
    words,
)

PHRASE_WORDS = 3


class Rule(IntFlag):
    """Rule failure flags. Persisted results depend on these values: append new rules and never change existing ones."""

    FEW_WORDS = 1 << 0
    REPEATED_PHRASES = 1 << 1
    MANY_SYMBOLS = 1 << 2
    REPEATED_LINES = 1 << 3
    ODD_WORD_LENGTH = 1 << 4
    SHOUTING = 1 << 5
    FEW_LETTERS = 1 << 6
    BULLET_LIST = 1 << 7
    CUT_OFF_LINES = 1 << 8


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document passes the policy if it fails none of them."""

    version: int
    rules: Rule

    def rejects(self) -> Column:
        return col("failures").bitwiseAND(int(self.rules)) != 0


BASE_POLICY = Policy(1, Rule.FEW_WORDS | Rule.REPEATED_PHRASES)
PROSE_POLICY = Policy(
    2,
    BASE_POLICY.rules
    | Rule.MANY_SYMBOLS
    | Rule.REPEATED_LINES
    | Rule.ODD_WORD_LENGTH
    | Rule.SHOUTING
    | Rule.FEW_LETTERS
    | Rule.BULLET_LIST
    | Rule.CUT_OFF_LINES,
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return one row per input row with ``doc_id``, metrics for the full text, and the ``failures`` bitmask.

    Null or empty text has all-zero metrics and fails only ``FEW_WORDS``. A value exactly at a rule's threshold
    passes. Rows are processed independently, so null and duplicate ids pass through unchanged.
    """
    return _assess_quality(docs, "doc_id", col("text"))


def apply_policy(rule_results: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add ``policy_version``, the ``kept`` flag, and ``failed_rules``, the names of the enforced rules that failed."""
    rule_names = (when(_fails_rule(rule), rule.name.lower()) for rule in policy.rules)
    result_cols = {
        "kept": ~policy.rejects(),
        "failed_rules": array_compact(array(*rule_names)),
    }
    return rule_results.withColumns(
        {"policy_version": lit(policy.version), **result_cols}
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: Policy = PROSE_POLICY
) -> DataFrame:
    """Return each rule's ``enforced`` flag, its ``n_failed`` document count, and the effect of toggling it.

    ``n_flipped`` and ``flipped_words`` count the documents and words that would be recovered by disabling an
    enforced rule, or dropped by enabling an unenforced one.
    """
    mask_counts = rule_results.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = array(
        *(
            struct(lit(rule.name.lower()).alias("rule"), lit(int(rule)).alias("bit"))
            for rule in Rule
        )
    )
    failures, bit = col("failures"), col("bit")
    flips_outcome = failures.bitwiseAND(bit.bitwiseOR(int(policy.rules))) == bit

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        mask_counts.select("*", inline(rules))
        .groupBy("rule", (bit.bitwiseAND(int(policy.rules)) != 0).alias("enforced"))
        .agg(
            sum_if("n_docs", failures.bitwiseAND(bit) != 0).alias("n_failed"),
            sum_if("n_docs", flips_outcome).alias("n_flipped"),
            sum_if("n_words", flips_outcome).alias("flipped_words"),
        )
    )


def drop_low_quality(docs: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Return the documents that pass the policy, using the same checks as ``evaluate_rules``."""
    return (
        _assess_quality(wrap_in_struct(docs), "document", col("document.text"))
        .where(~policy.rejects())
        .select("document.*")
    )


def _fails_rule(rule: Rule) -> Column:
    return col("failures").bitwiseAND(int(rule)) != 0


def _assess_quality(df: DataFrame, passthrough_col: str, text: Column) -> DataFrame:
    # A generator stops the optimiser from inlining the metric expressions into every rule and downstream filter.
    metrics_df = df.select(
        passthrough_col, inline(array(bind(text_or_empty(text), _compute_text_metrics)))
    )
    return metrics_df.withColumn("failures", _failure_bits())


def _failure_bits() -> Column:
    def exceeds(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * col(count_col) > percent * col(total_col)

    failure_conditions = {
        Rule.FEW_WORDS: col("n_words") < 50,
        Rule.REPEATED_PHRASES: exceeds("n_repeat_words", 50, "n_words"),
        Rule.MANY_SYMBOLS: exceeds("n_symbols", 10, "n_words"),
        Rule.REPEATED_LINES: exceeds("n_dup_lines", 30, "n_lines")
        & exceeds("dup_line_chars", 30, "line_chars"),
        Rule.ODD_WORD_LENGTH: ~col("word_chars").between(
            3 * col("n_words"), 12 * col("n_words")
        ),
        Rule.SHOUTING: exceeds("n_capitals", 40, "word_chars"),
        Rule.FEW_LETTERS: exceeds("n_letterless_words", 20, "n_words"),
        Rule.BULLET_LIST: exceeds("n_bullet_lines", 90, "n_lines"),
        Rule.CUT_OFF_LINES: exceeds("n_cut_off_lines", 30, "n_lines"),
    }
    return sum(
        when(failure_conditions[rule], int(rule)).otherwise(0) for rule in Rule
    ).cast("bigint")


def _compute_text_metrics(text: Column) -> Column:
    def count_chars(parts: Column) -> Column:
        return length(concat_ws("", parts))

    def filter_by_regex(parts: Column, pattern: str) -> Column:
        return F.filter(parts, lambda part: part.rlike(pattern))

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = rtrim(line, lit(LINE_PADDING))
        return trimmed.endswith("...") | trimmed.endswith("…")

    def build_metrics(all_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": count_chars(all_words),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_phrases(all_words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letterless_words": regexp_count(
                concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")
            ),
            "n_lines": size(lines),
            "line_chars": count_chars(lines),
            "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
            "n_bullet_lines": size(filter_by_regex(lines, r"\A\s*+[-*•◦▪]\s")),
            "n_cut_off_lines": size(F.filter(lines, ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines_with_words = filter_by_regex(split(text, "\n"), WORD_PATTERN)
    return bind(
        words(text),
        lambda all_words: bind(
            lines_with_words, lambda lines: build_metrics(all_words, lines)
        ),
    )


def _count_words_in_repeated_phrases(all_words: Column) -> Column:
    """Count the words covered by a phrase (word n-gram) that occurs at least twice, sorting to find duplicates.

    Integers sort much faster than strings, so only phrases with a duplicate hash are compared as text.
    """
    n_words = size(all_words)

    def get_phrase_words(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(PHRASE_WORDS)]

    def get_hash(packed: Column) -> Column:
        return integer_divide(packed, n_words)

    def pack_phrase(start: Column) -> Column:
        return (
            get_hash(shiftrightunsigned(xxhash64(*get_phrase_words(start)), 2))
            * n_words
            + start
        )

    def unpack_phrase(packed: Column) -> Column:
        start = (packed % n_words).cast("int")
        phrase = concat_ws(" ", *get_phrase_words(start))
        return struct(
            get_hash(packed).alias("hash"), phrase.alias("phrase"), start.alias("start")
        )

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(PHRASE_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    candidates = _find_duplicate_entries(
        transform(sequence(lit(0), n_words - PHRASE_WORDS), pack_phrase), get_hash
    )
    duplicates = _find_duplicate_entries(
        transform(candidates, unpack_phrase), lambda entry: entry["phrase"]
    )
    return when(
        n_words > PHRASE_WORDS, bind(sort_array(duplicates["start"]), count_covered)
    ).otherwise(0)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the entries and return those that share a key with an adjacent entry."""

    def is_duplicate(sorted_entries: Column, entry: Column, i: Column) -> Column:
        return key(entry).isin(
            *(key(get(sorted_entries, i + offset)) for offset in (-1, 1))
        )

    return bind(
        sort_array(entries), lambda arr: F.filter(arr, partial(is_duplicate, arr))
    )
