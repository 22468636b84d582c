"""Verify candidates in bounded-size tiles, without materializing candidate pairs as rows.

Documents that are likely to be compared are packed into blocks. A tile is one block or a pair of blocks, and a
single task compares its candidates using the original text.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwise.llm.common.batches import Columns, map_groups
from tillwise.llm.common.storage import store
from tillwise.operators.skew import skew_join

# A document uses one block slot per this many shingles, with a minimum of one slot.
SHINGLES_PER_SLOT = 512

# Blocks that share a signature are joined on a grid, with about this many from each side per cell.
BLOCKS_PER_CELL = 64

EDGE_COLUMNS = ("left_id", "right_id", "n_shared", "n_union")


def assign_blocks(members: DataFrame, slots_per_block: int) -> DataFrame:
    """Add `block` to materialized documents, splitting each `family` into blocks of about `slots_per_block` slots."""
    total_slots = F.sum(greatest(col("n_shingles") / SHINGLES_PER_SLOT, lit(1)))
    block_counts = members.groupBy("family").agg(
        ceil(total_slots / slots_per_block).alias("blocks")
    )
    block = xxhash64("family", pmod(xxhash64("doc_id"), col("blocks")))
    return store(
        skew_join(members, block_counts, "family").select(
            *members.columns, block.alias("block")
        )
    )


def _replicate_across_grid(
    blocks: DataFrame, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Hash each block to one row or column of its signature's grid and replicate it along the other axis."""
    replica_index = explode(sequence(lit(0), col(f"{replica_axis}s") - 1))
    return blocks.withColumn(
        hash_axis, pmod(xxhash64("block"), col(f"{hash_axis}s"))
    ).withColumn(replica_axis, replica_index)


def find_candidate_block_pairs(
    block_postings: DataFrame, cell_blocks: int = BLOCKS_PER_CELL
) -> DataFrame:
    """Return the (`block`, `other_block`) pairs that share a signature across components, in at least one order.

    `block_postings` is a materialized table of the `lowest` and `highest` component per `signature` and `block`.
    Blocks that contain a signature only in its dominant component are not paired with each other, so a component of
    any size costs one pair per block and non-dominant block. Joining on grid cells spreads out skewed signatures.
    """
    sole_component = when(col("lowest") == col("highest"), col("lowest"))
    block_counts = block_postings.groupBy(
        "signature", sole_component.alias("component")
    ).agg(count("*").alias("blocks"))
    dominant = F.max(when(col("component").isNotNull(), struct("blocks", "component")))
    grids = block_counts.groupBy("signature").agg(
        dominant["component"].alias("leading"),
        ceil(
            (F.sum("blocks") - coalesce(dominant["blocks"], lit(0))) / cell_blocks
        ).alias("grid_rows"),
        ceil(F.sum("blocks") / cell_blocks).alias("grid_columns"),
    )
    with_grid = skew_join(
        block_postings, store(grids.where("grid_rows > 0")), "signature"
    )
    join_keys = ["signature", "grid_row", "grid_column"]
    block_columns = ["block", "lowest", "highest"]
    is_dominant = coalesce(sole_component == col("leading"), lit(False))
    non_dominant_blocks = _replicate_across_grid(
        with_grid.where(~is_dominant), "grid_row", "grid_column"
    )
    other_columns = (col(name).alias(f"other_{name}") for name in block_columns)
    all_blocks = _replicate_across_grid(with_grid, "grid_column", "grid_row").select(
        *join_keys, *other_columns
    )
    pairs = non_dominant_blocks.select(*join_keys, *block_columns).join(
        all_blocks.hint("merge"), join_keys
    )
    return pairs.where("least(lowest, other_lowest) < greatest(highest, other_highest)")


def build_cross_component_tiles(
    postings: DataFrame, doc_blocks: DataFrame
) -> DataFrame:
    """Pair blocks that share a signature across components, and assign their documents to the resulting tiles.

    `postings` has `signature`, `doc_id` and `component_id`; `doc_blocks` has each document's `component_id` and
    `block`. A document is replicated once per block pair, however many documents and signatures the blocks share.
    """
    grouped = postings.join(doc_blocks.select("doc_id", "block"), "doc_id").groupBy(
        "signature", "block"
    )
    block_postings = store(
        grouped.agg(
            F.min("component_id").alias("lowest"),
            F.max("component_id").alias("highest"),
        )
    )
    pair_columns = "block", "other_block"
    tiles = (
        find_candidate_block_pairs(block_postings)
        .select(least(*pair_columns), greatest(*pair_columns))
        .toDF("tile_row", "tile_column")
        .distinct()
    )
    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("tile_row", "tile_column")))
    )
    return tile_blocks.join(
        doc_blocks.select("doc_id", "component_id", "block"), "block"
    )


def _shingles(text: str, width: int) -> Iterable[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    return zip(*(words[start:] for start in range(min(width, len(words)))))


def _to_bitsets(sets: Iterable[Iterable[Hashable]]) -> list[int]:
    """Encode sets as integer bitsets, with one bit per distinct element across all sets."""
    bit_index, bitsets = {}, []
    for elements in sets:
        positions = [
            bit_index.setdefault(element, len(bit_index)) for element in elements
        ]
        bits = np.zeros(len(bit_index), bool)
        bits[positions] = True
        bitsets.append(
            int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
        )
    return bitsets


class Tile:
    """The documents in one tile, sorted by eccentricity (most central first)."""

    def __init__(self, rows: pa.Table, width: int, percent: int):
        docs = rows.sort_by(
            [("eccentricity", "ascending"), ("doc_id", "ascending")]
        ).to_pydict()
        self.ids = docs["doc_id"]
        self.blocks = docs["block"]
        self.components = docs["component_id"]
        self.is_one_block = docs["tile_row"][0] == docs["tile_column"][0]
        self.signatures = [set(doc_signatures) for doc_signatures in docs["signatures"]]
        self.sets = _to_bitsets(_shingles(text, width) for text in docs["text"])
        self.sizes = [bits.bit_count() for bits in self.sets]
        self.percent = percent

    def _verified(self, labels: list[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield the indices, intersection size and union size of each matching pair whose labels currently differ."""
        for i, j in combinations(range(len(self.ids)), 2):
            should_compare = labels[i] != labels[j] and (
                self.is_one_block or self.blocks[i] != self.blocks[j]
            )
            if should_compare and not self.signatures[i].isdisjoint(self.signatures[j]):
                n_shared = (self.sets[i] & self.sets[j]).bit_count()
                n_union = self.sizes[i] + self.sizes[j] - n_shared
                if 100 * n_shared >= self.percent * n_union:
                    yield i, j, n_shared, n_union

    def links(self) -> Columns:
        edges = [
            (*sorted((self.ids[i], self.ids[j])), *sizes)
            for i, j, *sizes in self._verified(self.ids)
        ]
        return {
            name: [edge[index] for edge in edges]
            for index, name in enumerate(EDGE_COLUMNS)
        }

    def connections(self) -> Columns:
        """Assign each document a `root`: the component of the most central document connected to it in this tile.

        Pairs that are already connected are skipped.
        """
        roots = [self.components.index(component) for component in self.components]
        for i, j, *_ in self._verified(roots):
            new_root, old_root = sorted((roots[i], roots[j]))
            roots[:] = [new_root if root == old_root else root for root in roots]
        return {
            "doc_id": self.ids,
            "component_id": self.components,
            "root": [self.components[index] for index in roots],
        }


def verify_tiles(
    tiles: DataFrame,
    entries: DataFrame,
    width: int,
    percent: int,
    process_tile: Callable[[Tile], Columns],
    *columns: str,
) -> DataFrame:
    """Group texts and signatures by tile, apply `process_tile` to each, and return the named output columns."""
    tile_docs = tiles.join(
        entries.select("doc_id", "eccentricity", "signatures", "text"), "doc_id"
    )
    groups = tile_docs.groupBy("tile_row", "tile_column")
    schema = ", ".join(f"{name} long" for name in columns)
    return map_groups(
        groups, lambda rows: process_tile(Tile(rows, width, percent)), schema
    )
