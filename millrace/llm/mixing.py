"""Mix sources to target weights by Sainte-Lague apportionment of fixed-size blocks, using only Spark SQL.

Each source's documents are concatenated in seeded random order into a circular sequence (``ring``), which is split
into blocks with equal word counts. Output slots (``seat``) are allocated to sources by the highest quotient
``target / (2 * seat - 1)`` and fill the shards in order, so every shard gets integer quotas close to the weights.
A source fills its slots with consecutive blocks from a seeded starting block. It repeats no word until all of its
words have been used, and only the documents at either end of its sampled range are partially included.

The largest single-task sort covers a few rows per source. Documents are sorted within range buckets (``arc``), with
many buckets per source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from millrace.functions.numbers import integer_divide
from millrace.functions.randomness import DEFAULT_SEED, random_sort_key, uniform
from millrace.llm.columns import wrap_in_struct, text_or_empty, words
from millrace.operators.frames import get_shuffle_partitions
from millrace.workspace import materialize

_RANGES_PER_TASK = 4


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling a weighted mix of sources from a corpus.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence that is cycled over
    the sources in code point order, nulls last. The total budget is ``share`` times the corpus word count. Each
    source is capped at ``max_repeats`` times its size, and the shortfall is redistributed to the others by weight.
    A source whose target is less than half of ``block_words`` usually gets no blocks.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_repeats: int = 1
    block_words: int = 64
    shards: int = 16
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.share) < 0
            or min(self.max_repeats, self.block_words, self.shards) < 1
        ):
            raise ValueError(
                "a mix needs weights, no negative weight or share, and counts of at least 1"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Plan which word ranges of each document are sampled into each shard.

    Returns one row per input row with ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and
    ``pieces``. Sizes are in words. ``pieces`` lists the ``shard``, ``start`` and exclusive ``end`` of each sampled
    range, and ``taken`` is their total length.

    A null text has size 0 and contributes nothing; a long text spans as many blocks as it needs. A null source is
    treated as a regular source, ids may be null, and duplicate rows are counted separately. Ties between quotients
    go to the source that sorts first.
    """
    df = docs.select(
        "doc_id", *_ring_columns(col("doc_id"), col("text"), col("source"), config)
    )
    return _assign_rows_to_shards(df, config).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "pieces"
    )


def resample(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each whole document as many times as ``plan_mix`` samples it, rounded to the nearest integer."""
    document = col("document")
    df = wrap_in_struct(docs).select(
        document,
        *_ring_columns(document["doc_id"], document["text"], document["source"], config)
    )
    n_copies = coalesce(F.round(try_divide("taken", "size")), lit(0)).cast("int")
    return (
        _assign_rows_to_shards(df, config)
        .select(document, explode(array_repeat(lit(0), n_copies)))
        .select("document.*")
    )


def compute_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count and the sum of all targets as ``budget``.

    Expects one row per source, with ``source`` and ``source_size``.
    """
    weight = col("weight")
    cap = col("source_size") * config.max_repeats
    global_window = Window.partitionBy()
    weighted = source_sizes.withColumn("weight", _source_weight(config)).withColumn(
        "cap", when(weight > 0, cap).otherwise(0)
    )
    budget = least(
        F.sum("source_size").over(global_window) * float(config.share),
        F.sum("cap").over(global_window),
    )
    # Water-filling: each row's level assumes that only the preceding sources are capped. The maximum is the true level.
    cap_ratio_window = Window.orderBy(try_divide("cap", weight), "source")
    uncapped_weight = F.sum(weight).over(global_window) - _exclusive_running_sum(
        weight, cap_ratio_window
    )
    level = when(
        weight > 0,
        try_divide(
            col("budget") - _exclusive_running_sum("cap", cap_ratio_window),
            uncapped_weight,
        ),
    )
    with_levels = weighted.withColumn("budget", budget).withColumn("level", level)
    target = least("cap", weight * F.max("level").over(global_window))
    return with_levels.select(*source_sizes.columns, target.alias("target"), "budget")


def allocate_shard_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the block ``quota`` and ``blocks_before`` offset per ``shard`` for each ``compute_source_targets`` row.

    A source's allocation never shrinks as the total grows (house monotonicity), so the cumulative block count up to
    each shard (``house``) is apportioned independently. Two divisors give lower and upper bounds on the result, so
    only the slots between them, about two per source, need to be ranked.
    """
    total_blocks = F.round(col("budget") / config.block_words).cast("bigint")
    shard_targets = (
        targets.where(col("target") > 0)
        .withColumn("sources", count("*").over(Window.partitionBy()))
        .withColumn("shard", explode(sequence(lit(0), lit(config.shards - 1))))
        .withColumn(
            "house",
            integer_divide(total_blocks * (col("shard") + 1), lit(config.shards)),
        )
        .repartition("shard")
    )

    def compute_rounded_share(n_blocks: Column) -> Column:
        return floor(col("target") / col("budget") * greatest(n_blocks, lit(0)) + 0.5)

    shard_window = Window.partitionBy("shard")
    quotient_window = shard_window.orderBy(
        (col("target") / (2 * col("seat") - 1)).desc(), asc_nulls_last("source")
    )
    candidate_slots = (
        shard_targets.withColumn(
            "sure", compute_rounded_share(col("house") - col("sources"))
        )
        .withColumn("vacant", col("house") - F.sum("sure").over(shard_window))
        .withColumn("most", compute_rounded_share(col("house") + col("sources")) + 1)
        .withColumn("seat", explode(sequence(col("sure") + 1, "most")))
        .withColumn("is_won", row_number().over(quotient_window) <= col("vacant"))
    )
    allocations = candidate_slots.groupBy(*targets.columns, "shard").agg(
        (F.max("sure") + count_if("is_won")).alias("seats")
    )
    blocks_before = lag("seats", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return allocations.withColumns(
        {"blocks_before": blocks_before, "quota": col("seats") - blocks_before}
    ).drop("seats")


def _source_weight(config: MixConfig) -> Column:
    if isinstance(config.weights, Mapping):
        named_weights = {
            source: float(weight)
            for source, weight in config.weights.items()
            if source is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)), lit(list(named_weights.values()))
        ).cast("map<string, double>")
        weight = when(col("source").isNull(), config.weights.get(None)).otherwise(
            weight_map[col("source")]
        )
        return coalesce(weight, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in config.weights])[
        source_index % len(config.weights)
    ]


def _exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _ring_columns(
    doc_id: Column, text: Column, source: Column, config: MixConfig
) -> list[Column]:
    return [
        source.alias("source"),
        # Unlike the source, this key is never null, so a join and a window on it can share one shuffle.
        coalesce(concat(lit("="), source), lit("")).alias("ring"),
        size(words(text_or_empty(text))).cast("bigint").alias("size"),
        uniform(config.seed, "ring order", doc_id, text).alias("draw"),
    ]


def _assign_rows_to_shards(df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's word offset within its source and the shard ranges that overlap the row."""
    df = df.withColumn(
        "arc",
        floor(col("draw") * _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)),
    )
    buckets = materialize(
        df.groupBy("source", "ring", "arc").agg(F.sum("size").alias("arc_size"))
    )
    source_sizes = buckets.groupBy("source", "ring").agg(
        F.sum("arc_size").alias("source_size")
    )
    targets = compute_source_targets(source_sizes, config)
    source_ranges = targets.select("ring", "source_size", "target").join(
        _build_shard_ranges(allocate_shard_quotas(targets, config), config),
        "ring",
        "left",
    )
    buckets = (
        buckets.withColumn(
            "arc_start",
            _exclusive_running_sum(
                "arc_size", Window.partitionBy("ring").orderBy("arc")
            ),
        )
        .join(source_ranges, "ring")
        .withColumn(
            "runs",
            _clip_ranges(coalesce("runs", array()), col("arc_start"), col("arc_size")),
        )
        .select("ring", "arc", "source_size", "target", "runs")
    )
    sampled_words = aggregate(
        "pieces",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        df.join(buckets, ["ring", "arc"])
        .withColumn(
            "start",
            _exclusive_running_sum(
                "size", Window.partitionBy("ring", "arc").orderBy("draw", "size")
            ),
        )
        .withColumn("pieces", _clip_ranges(col("runs"), col("start"), col("size")))
        .withColumn("taken", sampled_words)
    )


def _build_shard_ranges(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Build each source's word ranges, one per shard, splitting a range wherever it wraps around the source's end."""
    length = col("source_size")
    first_block = pmod(
        random_sort_key(config.seed, "first block", "ring"),
        ceil(length / config.block_words),
    )

    def to_word_offset(n_blocks: Column) -> Column:
        return first_block * config.block_words + least(
            n_blocks * config.block_words, length * config.max_repeats
        )

    start = to_word_offset(col("blocks_before"))
    end = to_word_offset(col("blocks_before") + col("quota"))
    pass_indices = sequence(
        integer_divide(start, length), integer_divide(end - 1, length)
    )
    span = _clip_range(
        struct("shard", start.alias("start"), end.alias("end")),
        col("lap") * length,
        length,
    )
    quotas_by_pass = quotas.where(start < end).withColumn("lap", explode(pass_indices))
    return quotas_by_pass.groupBy("ring").agg(
        sort_array(collect_list(span)).alias("runs")
    )


def _clip_range(span: Column, offset: Column, length: Column) -> Column:
    """Clip a word range to ``[offset, offset + length)`` and return it relative to ``offset``."""
    start = greatest(span["start"] - offset, lit(0))
    end = least(span["end"] - offset, length)
    return struct(span["shard"].alias("shard"), start.alias("start"), end.alias("end"))


def _clip_ranges(spans: Column, offset: Column, length: Column) -> Column:
    return F.filter(
        transform(spans, lambda span: _clip_range(span, offset, length)),
        lambda span: span["start"] < span["end"],
    )
