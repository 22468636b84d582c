"""Helpers for applying Python functions to size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.operators.batches import Columns, map_arrow

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It yields named columns as lists, NumPy arrays or Arrow arrays.

    Lowers the session's Arrow batch size, because intermediate arrays are many times larger than the input text.
    Python workers are reused across tasks, so each task releases unused Arrow memory when it finishes.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    df.sparkSession.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
    return map_arrow(df, process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each batch independently, using `map_partitions`."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as one Arrow table. The caller must ensure that group sizes are bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return groups.applyInArrow(process_group, schema)


def stream_groups(
    groups: GroupedData,
    func: Callable[[tuple, Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group's key and batches. Groups are streamed, so they need not fit in memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(tuple(part.as_py() for part in key), batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return groups.applyInArrow(process_group, schema)


def split_batch(
    batch: pa.RecordBatch, weights: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose total weight exceeds `limit` by at most one row's weight."""
    split_points = np.flatnonzero(np.diff(np.cumsum(weights) // limit)) + 1
    for start, end in pairwise([0, *split_points, batch.num_rows]):
        yield batch.slice(start, end - start)
