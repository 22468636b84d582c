"""Jaccard similarity self-join that finds verified near-duplicate pairs and their connected components."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillwise.llm.common.batches import Columns, map_batches
from tillwise.llm.common.components import connected_components
from tillwise.llm.common.joins import (
    join_annotations,
    select_id_and_text,
    deduplicate_by_id,
)
from tillwise.llm.common.storage import store
from tillwise.llm.jaccard.frequencies import build_ranked_sets
from tillwise.llm.jaccard.prefixes import signatures
from tillwise.llm.jaccard.verification import (
    EDGE_COLUMNS,
    Tile,
    assign_blocks,
    build_cross_component_tiles,
    verify_tiles,
)
from tillwise.operators.skew import skew_join
from tillwise.sources.scratch import release_materialized_tables


def _compute_signatures(batch: pa.RecordBatch, percent: int) -> Columns:
    sizes = batch["n_shingles"].to_numpy()
    sorted_ranks = (
        np.sort(ranks.values.to_numpy()).tolist() for ranks in batch["ranks"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sizes,
        "own_share": 1 - batch["ranks"].value_lengths().to_numpy() / sizes,
        "signatures": [
            signatures(ranks, size, percent)
            for ranks, size in zip(sorted_ranks, sizes.tolist())
        ],
    }


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least `percent` per cent.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingles are its distinct n-grams of
    `width` words, or the whole text if it is shorter. Null text or text without words has an empty set and matches
    nothing. Text is never truncated. Rows with a null doc_id are dropped, and duplicate ids keep the
    lexicographically greatest text. Other columns are ignored, and empty input gives empty results.

    The constructor builds the index. Documents with identical sets are represented by their smallest id.
    `block_places` controls the size of a verification task and does not affect `components` or `links`.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        block_places: int = 256,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")
        self.width = width
        self.percent = percent
        self.block_places = block_places
        docs = deduplicate_by_id(select_id_and_text(docs))

        can_match = (col("n_shingles") > 0) & (
            F.size("ranks").cast("long") * 100 >= col("n_shingles") * percent
        )
        masked_columns = {
            name: when(can_match, col(name)) for name in ("fingerprint", "ranks")
        }
        self.sets = store(build_ranked_sets(docs, width).withColumns(masked_columns))
        candidates = self.sets.where(col("fingerprint").isNotNull())
        self.firsts = store(
            candidates.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
        )

        representatives = candidates.join(self.firsts, "doc_id", "left_semi")
        schema = (
            "doc_id long, n_shingles long, own_share double, signatures array<long>"
        )
        prefixes = store(
            map_batches(
                representatives, partial(_compute_signatures, percent=percent), schema
            )
        )
        # The document with the lowest fraction of unshared shingles is the most likely to match all the others.
        tiebreaker = shiftrightunsigned(xxhash64("doc_id"), 12)
        eccentricity = shiftleft(floor(col("own_share") * 1024), 52) + tiebreaker
        self.entries = store(
            join_annotations(docs, prefixes, "inner").withColumn(
                "eccentricity", eccentricity
            )
        )
        release_materialized_tables(prefixes)

    def membership(self) -> DataFrame:
        """Return each document's `n_shingles` and `representative_id`."""
        return self._for_all_documents(
            self.firsts.withColumnRenamed("doc_id", "representative_id")
        )

    def components(self) -> DataFrame:
        """Return each document's `n_shingles`, `component_id` (the smallest connected id) and `representative_id`.

        The first pass compares each document within its block and against the centre of its candidate cluster, which
        connects a group of near-duplicates in linear time. The second pass verifies all candidate pairs that are
        still in different components, so no edge between components is missed.
        """
        assignments = self._connect_around_centres()
        unresolved_postings = self._undecided_postings(assignments)
        if not unresolved_postings.isEmpty():
            component_edges = self._connect(
                self._tiles_for(unresolved_postings)
            ).select("component_id", "root")
            merged = connected_components(component_edges).toDF(
                "component_id", "merged_id"
            )
            component_id = coalesce("merged_id", "component_id").alias("component_id")
            assignments = skew_join(assignments, merged, "component_id", "left").select(
                "doc_id", component_id
            )
        labelled = self.firsts.join(assignments, "doc_id", "left").select(
            "fingerprint",
            coalesce("component_id", "doc_id").alias("component_id"),
            col("doc_id").alias("representative_id"),
        )
        return self._for_all_documents(store(labelled))

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives, with `left_id` < `right_id`, `n_shared` and `n_union`.

        Together with `membership`, this is the full join result. Unlike `components`, the output is quadratic in the
        size of a near-duplicate group.
        """
        empty_assignments = self.entries.select(
            "doc_id", col("doc_id").alias("component_id")
        ).limit(0)
        tiles = self._tiles_for(self._undecided_postings(empty_assignments))
        return verify_tiles(
            tiles, self.entries, self.width, self.percent, Tile.links, *EDGE_COLUMNS
        )

    def _for_all_documents(self, ids_by_fingerprint: DataFrame) -> DataFrame:
        """Join the id columns onto every document by fingerprint, defaulting to its own doc_id."""
        id_columns = (
            coalesce(name, "doc_id").alias(name)
            for name in ids_by_fingerprint.drop("fingerprint").columns
        )
        return skew_join(self.sets, ids_by_fingerprint, "fingerprint", "left").select(
            "doc_id", "n_shingles", *id_columns
        )

    def _connect(self, tiles: DataFrame) -> DataFrame:
        return verify_tiles(
            tiles,
            self.entries,
            self.width,
            self.percent,
            Tile.connections,
            "doc_id",
            "component_id",
            "root",
        )

    @staticmethod
    def _contested(entries: DataFrame, id_column: str) -> DataFrame:
        """Return postings of signatures spanning multiple `id_column` values, with each signature's `centre`."""
        postings = entries.withColumn("signature", explode("signatures")).drop(
            "signatures", "text", "own_share"
        )
        has_multiple_ids = F.min(id_column) < F.max(id_column)
        centres = postings.groupBy("signature").agg(
            when(has_multiple_ids, F.min("eccentricity")).alias("centre")
        )
        return skew_join(
            postings.drop("eccentricity"), store(centres.dropna()), "signature"
        )

    def _connect_around_centres(self) -> DataFrame:
        """Assign each document with a candidate an initial component: the smallest id known to be connected to it."""
        postings = self._contested(self.entries, "doc_id")
        members = store(
            postings.groupBy("doc_id", "n_shingles").agg(
                F.min("centre").alias("family")
            )
        )
        blocks = assign_blocks(members, self.block_places)
        centres = self.entries.select("doc_id", col("eccentricity").alias("family"))
        replicated_centres = (
            blocks.select("family", "block").distinct().join(centres, "family")
        )
        doc_blocks = (
            blocks.select("doc_id", "block")
            .union(replicated_centres.select("doc_id", "block"))
            .distinct()
        )
        block = col("block")
        tiles = doc_blocks.withColumns(
            {"component_id": col("doc_id"), "tile_row": block, "tile_column": block}
        )
        doc_roots = store(
            self._connect(tiles).groupBy("doc_id").agg(F.min("root").alias("root"))
        )
        component_ids = doc_roots.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        return store(
            skew_join(doc_roots, component_ids, "root").select("doc_id", "component_id")
        )

    def _undecided_postings(self, assignments: DataFrame) -> DataFrame:
        entries = self.entries.join(assignments, "doc_id", "left")
        labelled = entries.withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )
        return store(self._contested(labelled, "component_id"))

    def _tiles_for(self, postings: DataFrame) -> DataFrame:
        # Put documents already merged into a component in separate blocks, so pairs of those blocks can be skipped.
        blocking_key = xxhash64(F.min("centre"), col("doc_id") == col("component_id"))
        members = store(
            postings.groupBy("doc_id", "n_shingles", "component_id").agg(
                blocking_key.alias("family")
            )
        )
        return build_cross_component_tiles(
            postings, assign_blocks(members, self.block_places)
        )
