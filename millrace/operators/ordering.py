"""Skew-resistant window functions: row numbers, running totals, lag and lead.

A window function sorts each key in a single task, which fails when there is no partition key or one key holds
a third of the table. This module splits hot keys into sort-order ranges, with boundaries from a bounded sample.
The window is partitioned by key and range, and contributions from the key's other ranges are carried in from
one summary row per range. Other keys are not split and cost no more than a regular window.

Range boundaries are literals in the query plan, so range assignment is deterministic across task retries.
The input is read several times: materialize it first if it is expensive to compute.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    expr,
    from_json,
    get,
    least,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from millrace.functions.numbers import column
from millrace.operators.frames import get_shuffle_partitions, create_small_dataframe
from millrace.operators.joins import join_null_safe, skew_join
from millrace.workspace import materialize

_RANGE_COLUMN = "_range"
_IS_SPLIT_COLUMN = "_is_cut"
_SAMPLES_PER_RANGE = 32
_RANGES_PER_TASK = 4
_TARGET_ROWS_PER_RANGE = 4_000_000
_MAX_RANGES = 16_384
_EXACT_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per range and merged across a key's ranges.

    ``summarise`` aggregates one range, given the sort key. ``combine`` merges the summaries of the ranges
    selected by ``looks``, nearest last, into a carry value. ``finish`` computes a row's result from the window
    over its own range and the carry value, which is null if there are no such ranges.
    """

    summarise: Callable[[Column], Column]
    combine: Callable[[Any, Any], Any]
    finish: Callable[[WindowSpec, Column], Column]
    looks: Literal["back", "ahead", "everywhere"] = "back"


def running_sum(value: Column | str) -> WindowMeasure:
    """Compute the cumulative sum up to and including the current row, treating nulls as 0."""
    total = F.sum(coalesce(value, lit(0)))
    return WindowMeasure(
        lambda sort_key: total,
        operator.add,
        lambda window, carry: total.over(_cumulative_window(window))
        + coalesce(carry, lit(0)),
    )


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within each key."""
    return running_sum(lit(1))


def key_sum(value: Column | str) -> WindowMeasure:
    """Compute the sum over all rows of the key, treating nulls as 0."""
    total = F.sum(coalesce(value, lit(0)))

    def finish(window: WindowSpec, carry: Column) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return coalesce(carry, total.over(unbounded_window))

    return WindowMeasure(lambda sort_key: total, operator.add, finish, "everywhere")


def running_min(value: Column | str) -> WindowMeasure:
    """Compute the minimum non-null value up to and including the current row. Struct fields must not be null."""
    return WindowMeasure(
        lambda sort_key: F.min(value),
        lambda a, b: min(
            a,
            b,
            key=lambda summary: (
                tuple(summary.values()) if isinstance(summary, dict) else summary
            ),
        ),
        lambda window, carry: least(
            F.min(value).over(_cumulative_window(window)), carry
        ),
    )


def remaining_min(value: Column | str) -> WindowMeasure:
    """Compute the minimum non-null value over the current and all following rows."""
    return replace(running_min(value), looks="ahead")


def lag(value: Column | str) -> WindowMeasure:
    """Get the previous row's value, or null for the first row of a key."""
    return _adjacent_row_measure(column(value), max_by, "back")


def lead(value: Column | str) -> WindowMeasure:
    """Get the next row's value, or null for the last row of a key."""
    return _adjacent_row_measure(column(value), min_by, "ahead")


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame with a sort order within each key. Created by ``order_rows``."""

    ranged: DataFrame
    by: Sequence[str]
    order: Sequence[Column]
    has_cuts: bool

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop(_RANGE_COLUMN, _IS_SPLIT_COLUMN)

    def add(self, **measures: WindowMeasure) -> "OrderedRows":
        """Add a column per measure. Chained calls can reference earlier measures and share one shuffle."""
        carry_cols = {name: f"_carried_{name}" for name in measures}
        summary_df = (
            self.ranged.where(_IS_SPLIT_COLUMN)
            .groupBy(_RANGE_COLUMN, *self.by)
            .agg(
                *(
                    measures[name]
                    .summarise(struct(*self.order))
                    .alias(carry_cols[name])
                    for name in measures
                )
            )
        )
        if self.has_cuts:
            # Safe to collect: at most two rows per range boundary, regardless of input size.
            summaries = [
                tuple(row.values()) for row in summary_df.toArrow().to_pylist()
            ]
            carry_rows = _compute_carry_values(summaries, list(measures.values()))
            carry_df = broadcast(
                create_small_dataframe(
                    self.ranged.sparkSession, carry_rows, summary_df.schema
                )
            )
            df = join_null_safe(
                self.ranged, carry_df, [_RANGE_COLUMN, *self.by], "left"
            )
        else:
            null_carries = {
                name: lit(None).cast(summary_df.schema[name].dataType)
                for name in carry_cols.values()
            }
            df = self.ranged.withColumns(null_carries)
        measure_exprs = {
            name: measure.finish(self._window(measure), F.col(carry_cols[name]))
            for name, measure in measures.items()
        }
        return replace(
            self, ranged=df.withColumns(measure_exprs).drop(*carry_cols.values())
        )

    def _window(self, measure: WindowMeasure) -> WindowSpec:
        order_by = (
            [col.desc() for col in self.order]
            if measure.looks == "ahead"
            else self.order
        )
        return Window.partitionBy(_RANGE_COLUMN, *self.by).orderBy(*order_by)


def order_rows(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> OrderedRows:
    """Order rows within each ``by`` key, ascending with nulls first. Negate a numeric column to sort descending.

    ``order_by`` must uniquely identify each row within a key.
    """
    order_by = [column(col) for col in order_by]
    key_hash = xxhash64(lit(0), *by)
    sort_key = struct(
        key_hash.alias("key"), *(col.alias(f"v{i}") for i, col in enumerate(order_by))
    )
    sort_keys_df = df.select(sort_key.alias("position"))
    boundaries = _choose_range_boundaries(sort_keys_df)
    if not boundaries:
        return OrderedRows(
            df.withColumns({_RANGE_COLUMN: lit(0), _IS_SPLIT_COLUMN: lit(False)}),
            by,
            order_by,
            False,
        )

    boundary_array = from_json(
        lit("[" + ",".join(boundary_json for _, boundary_json in boundaries) + "]"),
        f"array<{sort_keys_df.schema['position'].dataType.simpleString()}>",
        _EXACT_TIMESTAMP_FORMATS,
    )
    binary_search = aggregate(
        lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))]),
        lit(0),
        lambda index, step: when(
            get(boundary_array, index + step - 1) <= sort_key, index + step
        ).otherwise(index),
    )
    is_split = expr(
        f"_key_hash IN ({', '.join(f'{key}L' for key in sorted({key for key, _ in boundaries}))})"
    )
    ranged_df = (
        df.withColumn("_key_hash", key_hash)
        .withColumn(_IS_SPLIT_COLUMN, is_split)
        .drop("_key_hash")
    )
    ranged_df = ranged_df.withColumn(
        _RANGE_COLUMN, when(F.col(_IS_SPLIT_COLUMN), binary_search).otherwise(0)
    )
    return OrderedRows(ranged_df, by, order_by, True)


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str], start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers in the given sort order."""
    return (
        order_rows(df, order_by)
        .add(**{output_col: row_number()})
        .rows.withColumn(output_col, F.col(output_col) + (start - 1))
    )


def with_dense_rank(
    df: DataFrame, output_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based descending dense rank of a non-null numeric column. Ties share a rank, with no gaps."""
    distinct_df = materialize(df.select(*by, value_col).distinct())
    ranks_df = (
        order_rows(distinct_df, [-F.col(value_col)], by)
        .add(**{output_col: row_number()})
        .rows
    )
    return skew_join(df, ranks_df, [*by, value_col])


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _adjacent_row_measure(
    value: Column, select_nearest: Callable[[Column, Column], Column], direction: str
) -> WindowMeasure:
    def finish(window: WindowSpec, carry: Column) -> Column:
        return when(F.row_number().over(window) == 1, carry["value"]).otherwise(
            F.lag(value).over(window)
        )

    # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row.
    value_struct = struct(value.alias("value"))
    return WindowMeasure(
        lambda sort_key: select_nearest(value_struct, sort_key),
        lambda acc, summary: summary,
        finish,
        direction,
    )


def _choose_range_boundaries(sort_keys_df: DataFrame) -> list[tuple[int, str]]:
    """Return ascending (key hash, sort key as JSON) boundaries for splitting keys that span multiple ranges."""
    row_count = sort_keys_df.count()
    target_ranges = max(
        _RANGES_PER_TASK * get_shuffle_partitions(sort_keys_df.sparkSession),
        row_count // _TARGET_ROWS_PER_RANGE,
    )
    sample_size = _SAMPLES_PER_RANGE * min(target_ranges, _MAX_RANGES)
    # A table smaller than the sample size is split into about sqrt(row_count) ranges.
    stride = min(_SAMPLES_PER_RANGE, math.isqrt(row_count) + 1)
    sample = (
        sort_keys_df.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
        .orderBy("position")
        .limit(2 * sample_size)
        .select("position.key", to_json("position", _EXACT_TIMESTAMP_FORMATS))
        .collect()[::stride]
    )
    return [
        tuple(boundary)
        for previous, boundary in zip(sample, sample[1:])
        if previous.key == boundary.key
    ]


def _compute_carry_values(
    summaries: list[tuple], measures: list[WindowMeasure]
) -> Iterator[tuple]:
    """Convert rows of (range, key..., summaries...) to rows of (range, key..., carry values...)."""
    measure_offset = -len(measures)
    summaries_by_key = defaultdict(list)
    for summary in sorted(summaries, key=operator.itemgetter(0)):
        summaries_by_key[repr(summary[1:measure_offset])].append(summary)
    for key_summaries in summaries_by_key.values():
        carries = [
            _accumulate_summaries(
                measure, [row[measure_offset + i] for row in key_summaries]
            )
            for i, measure in enumerate(measures)
        ]
        yield from (
            row[:measure_offset] + values
            for row, values in zip(key_summaries, zip(*carries))
        )


def _accumulate_summaries(measure: WindowMeasure, summaries: list) -> list:
    def combine(a: Any, b: Any) -> Any:
        return b if a is None else a if b is None else measure.combine(a, b)

    if measure.looks == "ahead":
        return [None, *accumulate(reversed(summaries), combine)][-2::-1]
    cumulative = [None, *accumulate(summaries, combine)]
    return (
        cumulative[:-1] if measure.looks == "back" else cumulative[-1:] * len(summaries)
    )
