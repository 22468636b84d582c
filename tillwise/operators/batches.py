"""Run NumPy over each partition's Arrow batches, for the few steps that Spark's built-in functions cannot express.

Task code is pickled by value, so executors need numpy and pyarrow installed but not this package.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillwise

cloudpickle.register_pickle_by_value(tillwise)

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]


def map_arrow(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's batches. It yields mappings of column name to list, NumPy array or Arrow array."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def split_batches(batches: Iterable[pa.RecordBatch], max_rows: int) -> Batches:
    """Split batches into slices of at most `max_rows` rows. A limit below 1 is treated as 1."""
    max_rows = max(max_rows, 1)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, batch.num_rows, max_rows)
    )


def as_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a float64 matrix. Null elements become NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(list_array), width)
    )


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def sum_arrays(
    df: DataFrame, func: Callable[[Batches], Iterable[np.ndarray]], shape: tuple
) -> np.ndarray:
    """Return the element-wise sum of the same-shaped arrays that `func` yields from each partition's batches.

    Each task computes a partial sum and Spark aggregates these by element, so the driver receives a single array
    regardless of the partition count.
    """

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        subtotal = sum(func(batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(subtotal)
        yield {"cell": nonzero_indices, "value": subtotal[nonzero_indices]}

    subtotals = map_arrow(df, sum_partition, "cell long, value double")
    cell_totals = subtotals.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[cell_totals["cell"].to_numpy()] = cell_totals["value"].to_numpy()
    return total
