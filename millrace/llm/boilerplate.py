"""Remove boilerplate lines shared across many sites, using only Spark SQL.

Boilerplate is identified by distinct site count rather than frequency, so a line repeated within a single site is
kept. Each line's site count is estimated with a HyperLogLog sketch. Sketches merge during partial aggregation, so
even the most common line produces one small row per task. Exact counts are computed only for lines whose estimate
is within the error margin of the threshold.

Lines are split on line feeds, trimmed of surrounding whitespace and compared by a 64-bit hash.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.llm.columns import LINE_PADDING, WORD_PATTERN, bind, wrap_in_struct
from millrace.operators.joins import join_null_safe, skew_join
from millrace.workspace import materialize

MIN_SITES = 5
SKETCH_BITS = 10
# Six times the relative standard error of the HyperLogLog estimate.
_SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(2**SKETCH_BITS)


def build_boilerplate_report(
    docs: DataFrame, min_sites: int = MIN_SITES, keep_first: bool = False
) -> DataFrame:
    """Return ``doc_id``, the original ``n_lines``, ``n_removed`` and the cleaned ``text`` for each input row.

    A line is removed if it appears in at least ``min_sites`` distinct ``source`` values, with null counting as one.
    With ``keep_first``, it is kept in the document with the smallest id, preserving one copy of a widely duplicated
    article. Blank lines are always kept. Null text remains null and has zero lines, and long texts are never
    truncated. Ids may be null or duplicated, and duplicate rows produce the same result.
    """
    cleaned_df = _strip_boilerplate_lines(
        docs.select("doc_id", "text", "source"), min_sites, keep_first
    )
    n_lines = coalesce(regexp_count("document.text", lit("\n")) + 1, lit(0)).cast(
        "bigint"
    )
    return cleaned_df.select("doc_id", n_lines.alias("n_lines"), "n_removed", "text")


def remove_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, keep_first: bool = False
) -> DataFrame:
    """Clean each text as in ``build_boilerplate_report`` and drop documents that contained only boilerplate."""
    cleaned_df = _strip_boilerplate_lines(docs, min_sites, keep_first).where(
        (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return cleaned_df.select(
        col("document").withField("text", col("text")).alias("document")
    ).select("document.*")


def find_boilerplate_lines(lines_df: DataFrame, min_sites: int) -> DataFrame:
    """Return each ``line`` found on at least ``min_sites`` sites, with its smallest ``doc_id`` as ``first_id``.

    The input must have the columns ``line``, ``site`` and ``doc_id``.
    """
    margin = math.ceil(min_sites * _SKETCH_ERROR_MARGIN)
    approx_site_count = hll_sketch_estimate(hll_sketch_agg("site", SKETCH_BITS))
    estimates_df = lines_df.groupBy("line").agg(
        approx_site_count.alias("sites"), F.min("doc_id").alias("first_id")
    )
    candidates_df = materialize(estimates_df.where(col("sites") >= min_sites - margin))
    is_above_margin = col("sites") > min_sites + margin
    exact_counts_df = (
        skew_join(
            lines_df,
            candidates_df.where(~is_above_margin).select("line"),
            ["line"],
            "semi",
            spread_by=["doc_id"],
        )
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"), F.min("doc_id").alias("first_id"))
    )
    return (
        candidates_df.where(is_above_margin)
        .union(exact_counts_df.where(col("sites") >= min_sites))
        .drop("sites")
    )


def _strip_boilerplate_lines(
    docs: DataFrame, min_sites: int, keep_first: bool
) -> DataFrame:
    """Return ``document``, ``doc_id``, ``n_removed`` and the cleaned ``text``. Texts are shuffled at most once."""
    lines_df = materialize(_hash_lines(docs))
    matched_df = skew_join(
        lines_df,
        materialize(find_boilerplate_lines(lines_df, min_sites)),
        ["line"],
        spread_by=["doc_id", "place"],
    )
    if keep_first:
        matched_df = matched_df.where(~col("doc_id").eqNullSafe(col("first_id")))
    removals_df = materialize(
        matched_df.groupBy("doc_id", "version").agg(
            collect_set("place").alias("places")
        )
    )

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(all_lines) - 1), "places")
        return array_join(
            transform(retained_indices, lambda index: all_lines[index]), "\n"
        )

    original_text = col("document.text")
    text = when(col("places").isNull(), original_text).otherwise(
        bind(split(original_text, "\n"), rebuild_text)
    )
    n_removed = coalesce(array_size("places"), lit(0)).cast("bigint")
    keyed_df = wrap_in_struct(docs).select(
        "document", "document.doc_id", xxhash64(original_text).alias("version")
    )
    joined_df = join_null_safe(keyed_df, removals_df, ["doc_id", "version"], "left")
    return joined_df.select(
        "document", "doc_id", n_removed.alias("n_removed"), text.alias("text")
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line. ``version`` hashes the text to distinguish rows with duplicate or null ids."""

    def build_line_structs(text_hash: Column) -> Column:
        def build_line_struct(line: Column, index: Column) -> Column:
            trimmed_line = btrim(line, lit(LINE_PADDING))
            line_hash = when(trimmed_line != "", xxhash64(trimmed_line))
            return struct(
                text_hash.alias("version"),
                index.alias("place"),
                line_hash.alias("line"),
            )

        return transform(split("text", "\n"), build_line_struct)

    lines_df = docs.select(
        "doc_id",
        xxhash64("source").alias("site"),
        inline(bind(xxhash64("text"), build_line_structs)),
    )
    return lines_df.where(col("line").isNotNull())
