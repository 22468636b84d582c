"""Split a corpus into shards of roughly equal byte size using histogram sort.

Each row has a hexadecimal sort key. Every pass computes exact cumulative byte and row counts at a set of key
prefixes, and the next pass refines the histogram wherever no prefix is close enough to a target split point. These
passes read only keys and sizes; the texts are shuffled once, after all split points are known.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from tillwise.functions.numbers import array_literal
from tillwise.llm.common.storage import store
from tillwise.operators.rows import create_literal_table
from tillwise.sources.scratch import release_materialized_tables

DIGITS_PER_PASS = 2
HEX_UPPER_BOUND = "G"
RANGE_TOLERANCE = 0.25


class SplitPoint(NamedTuple):
    """A boundary between keys, with the exact number of bytes and rows that sort below it."""

    key: str
    bytes_below: int
    rows_below: int


START_SPLIT_POINT = SplitPoint("", 0, 0)


def _sort_key(order: Sequence[Column]) -> Column:
    """Encode integer columns as an order-preserving hex string, treating null as the minimum value."""
    unsigned = (
        coalesce(column.cast("long").bitwiseXOR(-(1 << 63)), lit(0)) for column in order
    )
    return concat(*(lpad(F.hex(column), 16, "0") for column in unsigned))


def _histogram(
    sizes: DataFrame, prefixes: set[str], depth: int
) -> dict[str, list[Row]]:
    """Return the non-empty next-level histogram cells for each prefix of `depth` digits, in key order."""
    prefixes_df = create_literal_table(
        sizes.sparkSession, [(prefix,) for prefix in prefixes], "prefix string"
    )
    matched_df = sizes.join(
        broadcast(prefixes_df),
        substring("key", 1, depth) == prefixes_df.prefix,
        "left_semi",
    )
    cells = matched_df.groupBy(
        substring("key", 1, depth + DIGITS_PER_PASS).alias("prefix")
    ).agg(
        F.sum("size").alias("n_bytes"),
        count("*").alias("n_rows"),
        (F.min("key") < F.max("key")).alias("divisible"),
    )
    return {
        prefix: list(group)
        for prefix, group in groupby(
            sorted(cells.collect()), lambda cell: cell.prefix[:depth]
        )
    }


def _find_enclosing_cell(
    target_bytes: float, boundary: SplitPoint, cells: list[Row]
) -> tuple[SplitPoint, SplitPoint, bool]:
    """Return the bounds of the cell where cumulative bytes reach the target, and whether it has multiple keys."""
    for cell in cells:
        lower = boundary._replace(key=cell.prefix)
        boundary = SplitPoint(
            cell.prefix + HEX_UPPER_BOUND,
            lower.bytes_below + cell.n_bytes,
            lower.rows_below + cell.n_rows,
        )
        if boundary.bytes_below >= target_bytes:
            break
    return lower, boundary, cell.divisible


def find_split_points(
    sizes: DataFrame, targets: Sequence[tuple[float, float]]
) -> list[SplitPoint]:
    """Find a split point within tolerance of each target, falling back to the nearest available one.

    Each target is a (position, tolerance) pair, both as fractions of total bytes. `sizes` has `key` and `size`
    columns. Each pass collects at most 256 rows per unresolved split point, regardless of the data.
    """
    split_points, pending = [START_SPLIT_POINT] * len(targets), dict.fromkeys(
        range(len(targets)), START_SPLIT_POINT
    )
    depth = total_bytes = 0
    while pending and (
        cells := _histogram(sizes, {point.key for point in pending.values()}, depth)
    ):
        total_bytes = total_bytes or sum(cell.n_bytes for cell in cells[""])
        next_pending = {}
        for index, start in pending.items():
            target, tolerance = (total_bytes * fraction for fraction in targets[index])
            lower, upper, divisible = _find_enclosing_cell(
                target, start, cells[start.key]
            )
            split_points[index] = (
                lower
                if target - lower.bytes_below <= upper.bytes_below - target
                else upper
            )
            if divisible and abs(split_points[index].bytes_below - target) > tolerance:
                next_pending[index] = lower
        pending, depth = next_pending, depth + DIGITS_PER_PASS
    return split_points


def _range_index(key: Column, starts: Sequence[str]) -> Column:
    """Binary search the ascending `starts` for the index of the last value less than or equal to `key`."""
    bounds = split(lit(",".join(starts)), ",")
    steps = lit([1 << power for power in reversed(range(len(starts).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(get(bounds, acc + step) <= key, acc + step).otherwise(
            acc
        ),
    )


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.002,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Return each row's `shard`, its contiguous zero-based `slot` in that shard, its `size` and the `original` row.

    Row size is the UTF-8 byte length of the text plus one, so null or empty text has size 1. Rows are sorted by the
    integer columns in `order`, which default to hashes of text and doc_id. The default randomizes the corpus order
    and keeps identical texts adjacent. Each boundary is within `tolerance` (a fraction of one shard's bytes) of its
    ideal position, unless a single key spans that position, as with a very long text. Identical texts are split
    across shards only when the tolerance requires it. Duplicate rows and rows with a null id are kept, and rows with
    the same key get adjacent slots. Some shards are empty if there are fewer rows than shards, and empty input
    produces an empty result.

    Each shard is sorted in parallel as several range partitions. The histograms provide each range's row offset, so
    assigning slots needs no extra pass, and neither shards nor slots depend on the number of ranges.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    size = (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size")
    key = _sort_key(order or [xxhash64("text"), xxhash64("doc_id")]).alias("key")
    keyed_df = docs.select(key, size, struct("*").alias("original"))

    ranges_per_shard = -(
        -int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards
    )
    n_ranges = shards * ranges_per_shard
    targets = [(i / shards, tolerance / shards) for i in range(1, shards)]
    targets += [
        (i / n_ranges, RANGE_TOLERANCE / n_ranges)
        for i in range(n_ranges)
        if i % ranges_per_shard
    ]
    sizes = store(keyed_df.select("key", "size"))
    split_points = [START_SPLIT_POINT, *find_split_points(sizes, targets)]
    release_materialized_tables(sizes)

    shard_starts = sorted(split_points[:shards])
    range_starts = sorted(set(split_points))
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in range_starts]
    slot_offsets = [
        start.rows_below - shard_starts[shard].rows_below
        for start, shard in zip(range_starts, shard_ids)
    ]
    ranged_df = keyed_df.withColumn(
        "range", _range_index(col("key"), [start.key for start in range_starts])
    )
    position_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    )
    return ranged_df.repartitionById(len(range_starts), "range").select(
        array_literal(shard_ids, "int")[col("range")].alias("shard"),
        (array_literal(slot_offsets, "bigint")[col("range")] + position_in_range).alias(
            "slot"
        ),
        "size",
        "original",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `shard_by_bytes` output partitioned by shard, with consecutive slots per file. `path` must not exist."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
