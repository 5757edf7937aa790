"""Equi-joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    xxhash64,
)

from millrace.operators.frames import fits_broadcast, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 256


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on same-named columns, treating null keys as equal."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform an inner, left, semi or anti join of a possibly skewed ``fact_df`` with ``lookup_df``.

    A lookup table within the session's broadcast threshold is broadcast. Otherwise both sides are shuffled,
    with each hot key's fact rows salted across several tasks and its lookup rows replicated to each of them.
    Hot keys are detected by sampling ``fact_df``; pass ``sample_from`` to sample a cheaper source with the same keys.

    The salt is a hash of the ``spread_by`` columns (all columns by default), so retries are deterministic and
    predicate pushdown still works. Pass the fact table's ID column to avoid reading the others. Exact duplicate
    rows get the same salt; only Spark's adaptive skew join can split them.

    Spark estimates a narrow projection of a wide table from its share of the compressed files, which can be 1% of
    its in-memory size. Set ``may_broadcast=False`` for such a lookup table, so that neither side is ever broadcast.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"copies of unmatched lookup rows would show in a {how} join")

    def join(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
        return (
            join_null_safe(left, right, key, how)
            if null_safe
            else left.join(right, key, how)
        )

    if not may_broadcast:
        lookup_df = lookup_df.hint("merge")
    elif fits_broadcast(lookup_df):
        return join(fact_df, lookup_df, list(on))
    key_hash = xxhash64(*(col(name).cast(fact_df.schema[name].dataType) for name in on))
    tasks_per_hot_key = _estimate_tasks_per_hot_key(
        fact_df if sample_from is None else sample_from, key_hash
    )
    if not tasks_per_hot_key:
        return join(fact_df, lookup_df, list(on))
    tasks_by_hash = map_from_arrays(
        lit(list(tasks_per_hot_key)).cast("array<bigint>"),
        lit(list(tasks_per_hot_key.values())),
    )
    num_salts = coalesce(tasks_by_hash[key_hash], lit(1))
    salted_df = fact_df.withColumn(
        "_salt", pmod(xxhash64(*(spread_by or fact_df.columns)), num_salts).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join(salted_df, replicated_df, [*on, "_salt"]).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, key: str, spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-``key`` aggregates to each row, dropping rows with a null key.

    A window function would send all rows of a key to one task. This instead aggregates partially before the
    shuffle, salts the rows by ``spread_by``, and replicates each key's aggregates across its salt values.
    """
    salted_df = rows.withColumn(
        "_salt",
        pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows.sparkSession))),
    )
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated_df = salted_df.groupBy(key).agg(
        collect_set("_salt").alias("_salt"), *agg_exprs
    )
    return salted_df.join(
        aggregated_df.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_block: int
) -> DataFrame:
    """An inner join for keys with many rows on both sides. It reads its inputs more than once.

    Each side's rows of a key are dealt into blocks, and every pair of blocks is a join key of its own.
    """
    sides = {"_left": left, "_right": right}
    block_counts = (
        df.groupBy(*on).agg(ceil(F.count("*") / rows_per_block).alias(name))
        for name, df in sides.items()
    )
    block_counts_df = next(block_counts).join(next(block_counts), list(on))

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        salted_df = skew_join(sides[side], block_counts_df, on).withColumn(
            side, pmod(xxhash64(*sides[side].columns), side)
        )
        return salted_df.withColumn(
            other_side, explode(sequence(lit(0), col(other_side) - 1))
        )

    return (
        salt_and_replicate("_left", "_right")
        .join(salt_and_replicate("_right", "_left"), [*on, *sides])
        .drop(*sides)
    )


def split_orphans(
    fact_df: DataFrame, parent_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``fact_df`` into rows with a matching key in ``parent_df`` and orphans. Null keys count as orphans."""
    parent_keys_df = parent_df.select(*on)
    matched_df, orphans_df = (
        skew_join(fact_df, parent_keys_df, on, how).select(*fact_df.columns)
        for how in ("semi", "anti")
    )
    return matched_df, orphans_df


def _estimate_tasks_per_hot_key(fact_df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Estimate from a sample how many tasks to use for each key hash with more rows than an average partition."""
    num_partitions = get_shuffle_partitions(fact_df.sparkSession)
    counts_df = (
        fact_df.select(key_hash.alias("key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
    )
    top_counts = dict(
        counts_df.orderBy(desc("count")).limit(_MAX_HOT_KEYS + 1).collect()
    )
    sample_size = top_counts.pop(None, 0)
    rows_per_partition = max(sample_size / num_partitions, 1)
    return {
        key: math.ceil(4 * count / rows_per_partition)
        for key, count in top_counts.items()
        if count > rows_per_partition
    }
