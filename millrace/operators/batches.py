"""Run NumPy over Arrow batches, for linear algebra that Spark SQL can't express.

Spark handles partitioning and shuffling; each task processes one batch at a time. A scalar column becomes
a 1-D array, a column of equal-length arrays a 2-D array, and any other array column a 1-D array of arrays.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.frames import (
    estimate_tasks,
    get_shuffle_partitions,
    to_struct_type,
)
from millrace.workspace import checkpoint, ship_library

Batches = Iterator[pa.RecordBatch]

# Approximate number of partial sums merged at each level of the tree aggregation (its fan-in).
_SUMS_PER_MERGE = 32
_UPDATES_PER_CHECKPOINT = 16


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if pa.types.is_list(values.type) and len(values.value_lengths().unique()) == 1:
        return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
    return values.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray, data_type: pa.DataType) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values).cast(data_type)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel())).cast(data_type)


def map_batches(
    rows: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with this library on the executors. Columns are positional and empty batches are skipped."""
    ship_library(rows.sparkSession)
    positional_df = rows.toDF(*(f"_{index}" for index in range(len(rows.columns))))
    return positional_df.mapInArrow(
        lambda batches: transform(batch for batch in batches if batch.num_rows), schema
    )


def with_arrays(
    rows: DataFrame,
    compute: Callable[..., np.ndarray | Sequence[np.ndarray]],
    input_cols: Sequence[Column | str],
    output_schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns plus those that ``compute`` derives from ``input_cols``, one row per input row."""
    selected_df = rows.select(*keep, *input_cols)
    computed_schema = to_struct_type(output_schema)
    schema = StructType(
        [*selected_df.schema.fields[: len(keep)], *computed_schema.fields]
    )
    names = schema.names
    types = to_arrow_schema(computed_schema).types

    def transform(batches: Batches) -> Batches:
        for batch in batches:
            results = compute(*map(to_numpy, batch.columns[len(keep) :]))
            results = [results] if len(types) == 1 else results
            yield pa.record_batch(
                [*batch.columns[: len(keep)], *map(to_arrow, results, types)],
                names=names,
            )

    return map_batches(selected_df, transform, schema)


def total(rows: DataFrame, aggregate: Callable[..., Any]) -> Any:
    """Apply ``aggregate`` to each batch's columns and sum the results in one pass. Return None for empty input.

    A partial result must support ``+``, or be a tuple or dict of such results. Its size must not depend on the data.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        yield _pickle_to_batch(
            reduce(
                _add,
                (aggregate(*map(to_numpy, batch.columns)) for batch in batches),
                None,
            )
        )

    return _tree_sum(
        _unpickle_rows(map_batches(rows, aggregate_partition, "content binary"))
    )


class Blocks:
    """Context manager that caches rows as tuples of NumPy arrays for iterative algorithms.

    A small input is repartitioned across cores, targeting ``rows_per_task`` rows each to justify the task overhead.
    With a ``key`` column, which is not passed to ``prepare``, blocks have about that many rows at any input size,
    and the key's hash alone determines each row's block and position. Without one, each task coalesces its batches
    until a block has ``rows_per_block`` rows. Blocks on a lost executor are recomputed.
    """

    def __init__(
        self,
        rows: DataFrame,
        prepare: Callable[..., tuple] = lambda *columns: columns,
        rows_per_task: int = 4000,
        key: str | None = None,
        rows_per_block: int = 1,
    ):
        if key is None:
            packed_df = _pack_blocks_by_batch(
                rows, prepare, rows_per_task, rows_per_block
            )
        else:
            packed_df = _pack_blocks_by_key(rows, prepare, rows_per_task, key)
        self._cached = [_unpickle_rows(packed_df).persist(StorageLevel.MEMORY_AND_DISK)]
        self._updates = 0

    def total(self, aggregate: Callable[..., Any]) -> Any:
        """Apply ``aggregate`` to each prepared block and sum the results, like the module-level ``total``."""
        result = _tree_sum(self._cached[-1].map(lambda block: aggregate(*block)))
        self._release(keep=1)
        return result

    def total_by_key(
        self, aggregate: Callable[..., Iterator[tuple]], finalise: Callable[[Any], Any]
    ) -> dict:
        """Sum partial results by key and collect ``finalise`` of each sum. The sums stay on the executors."""
        blocks = self._cached[-1]
        partials = blocks.flatMap(lambda block: aggregate(*block))
        result = (
            partials.reduceByKey(_add, max(blocks.getNumPartitions(), 1))
            .mapValues(finalise)
            .collectAsMap()
        )
        self._release(keep=1)
        return result

    def update(self, transform: Callable[..., tuple]) -> None:
        """Lazily apply ``transform`` to every block, checkpointing periodically to truncate the lineage."""
        self._cached.append(
            self._cached[-1]
            .map(lambda block: transform(*block))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            checkpoint(self._cached[-1])

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def _pack_blocks_by_batch(
    rows: DataFrame,
    prepare: Callable[..., tuple],
    rows_per_task: int,
    rows_per_block: int,
) -> DataFrame:
    def pack_blocks(batches: Batches) -> Batches:
        return (
            _pickle_to_batch(prepare(*map(to_numpy, block.columns)))
            for block in _coalesce_batches(batches, rows_per_block)
        )

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if estimate_tasks(rows) < parallelism:
        rows = rows.repartition(min(parallelism, 1 + rows.count() // rows_per_task))
    return map_batches(rows, pack_blocks, "content binary")


def _coalesce_batches(batches: Batches, rows: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_blocks_by_key(
    rows: DataFrame, prepare: Callable[..., tuple], rows_per_block: int, key: str
) -> DataFrame:
    ship_library(rows.sparkSession)
    num_blocks = 1 + rows.count() // rows_per_block
    value_cols = [name for name in rows.columns if name != key]

    def pack_block(block: pa.Table) -> pa.Table:
        return pa.table(
            _pickle_to_batch(
                prepare(
                    *map(to_numpy, block.sort_by("_draw").select(value_cols).columns)
                )
            )
        )

    bucketed_df = rows.select(*value_cols, xxhash64(key).alias("_draw")).withColumn(
        "_block", pmod("_draw", lit(num_blocks))
    )
    num_partitions = min(num_blocks, get_shuffle_partitions(rows.sparkSession))
    return (
        bucketed_df.repartitionByRange(num_partitions, "_block")
        .groupBy("_block")
        .applyInArrow(pack_block, "content binary")
    )


def _tree_sum(partials: RDD) -> Any:
    if not (num_partitions := partials.getNumPartitions()):
        return None
    return partials.treeAggregate(
        None,
        _add,
        _add,
        depth=max(math.ceil(math.log(num_partitions, _SUMS_PER_MERGE)), 1),
    )


def _add(a: Any, b: Any) -> Any:
    if a is None or b is None:
        return b if a is None else a
    if isinstance(a, tuple):
        return tuple(map(_add, a, b))
    if isinstance(a, dict):
        return {key: _add(a.get(key), b.get(key)) for key in a | b}
    return a + b


def _pickle_to_batch(value: Any) -> pa.RecordBatch:
    return pa.record_batch({"content": [pickle.dumps(value)]})


def _unpickle_rows(rows: DataFrame) -> RDD:
    return rows.rdd.map(lambda row: pickle.loads(row.content))
