"""Apply NumPy functions to string or array columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from millrace.operators.frames import to_struct_type
from millrace.workspace import ship_library

# Target batch size in text bytes or list elements. Rows are never split, so a batch may exceed it by up to one row.
BATCH_SIZE = 2 << 20


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, array: pa.Array) -> "Ragged":
        """Build a ragged array from Arrow list elements or string bytes. The input must not contain null rows."""
        if pa.types.is_list(array.type):
            return cls.from_lengths(array.flatten().to_numpy(), sizes(array))
        array = array.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def per_value(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``row_values`` once for every element in the corresponding row."""
        return np.repeat(row_values, self.lengths)

    def row_numbers(self) -> np.ndarray:
        return self.per_value(np.arange(len(self)))

    def positions(self) -> np.ndarray:
        """Return the zero-based index of each value within its row."""
        return np.arange(len(self.values)) - self.per_value(self.offsets[:-1])

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def running_sums(self) -> "Ragged":
        """Return the inclusive cumulative sum within each row as int32."""
        prefix_sums = np.zeros(len(self.values) + 1, np.int32)
        np.cumsum(self.values, dtype=np.int32, out=prefix_sums[1:])
        return Ragged(
            prefix_sums[1:] - self.per_value(prefix_sums[self.offsets[:-1]]),
            self.offsets,
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, offsets.buffers()[1], pa.py_buffer(self.values)],
        )


def sizes(array: pa.Array) -> np.ndarray:
    return (
        pc.list_value_length(array)
        if pa.types.is_list(array.type)
        else pc.binary_length(array)
    ).to_numpy()


def to_python_list(array: pa.Array) -> list:
    """Convert an Arrow string or binary array to a Python list. Several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def split_batch_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    chunk_ids = (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // BATCH_SIZE
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def map_column(
    df: DataFrame,
    keep: Sequence[str],
    input_col: Column,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the non-null ``input_col``, returning the ``keep`` columns followed by those in ``schema``."""
    ship_library(df.sparkSession)
    output_schema = StructType([*df.select(*keep).schema, *to_struct_type(schema)])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_size(batch, sizes(batch.columns[-1])):
                *passthrough_cols, values = chunk.columns
                yield pa.record_batch(
                    [*passthrough_cols, *func(values)], names=output_schema.names
                )

    return df.select(*keep, input_col.alias("_source")).mapInArrow(
        process_batches, output_schema
    )
