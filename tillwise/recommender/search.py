"""Top-N category search per member using a factor model and business rules, without materializing the full slate."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, struct

from tillwise.codes import CATEGORY_COL, MEMBER_COL
from tillwise.operators.batches import (
    Batches,
    Columns,
    as_matrix,
    split_batches,
    map_arrow,
)
from tillwise.operators.rows import create_literal_table, collect_settings_rows
from tillwise.recommender import rules
from tillwise.recommender.eligibility import Eligibility
from tillwise.recommender.matrix import Interactions
from tillwise.recommender.model import BLOCK_CELLS, FactorModel, to_dense_matrix

BLOCK_CATEGORIES = 128

# Tolerance that keeps floating-point rounding from pushing an upper bound below an attainable score.
BOUND_MARGIN = 1 + 1e-9

PICKS_SCHEMA = f"{MEMBER_COL} bigint, {CATEGORY_COL} string, eligible int, score double, rank int, past_trips long, probability double"


@dataclass(frozen=True)
class InnerProductSearch:
    """Exact search for the top `n` signed inner products of at least `least_score`, breaking ties by lowest id.

    Categories are scanned in blocks, in descending order of factor norm. A score is bounded by the product of the member
    and category norms (Cauchy-Schwarz), so a member is pruned once that bound falls below their n-th best score.
    """

    categories: Sequence[str]
    traits: np.ndarray
    n: int
    least_score: float = -np.inf
    admits_unbought: bool = True
    block: int = BLOCK_CATEGORIES

    def products(self, member_factors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Compute inner products, summing factor by factor so that results are bit-identical to `FactorModel`."""
        return sum(
            np.outer(member_factor, category_factor)
            for member_factor, category_factor in zip(
                member_factors.T, self.traits[ids].T
            )
        )

    def best(
        self,
        member_factors: np.ndarray,
        eligible: np.ndarray,
        candidate_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's top category ids and scores in rank order, padded with `-inf` scores.

        Scores are negated where `eligible` is false. Categories are excluded where `candidate_mask` is false.
        """
        category_norms = np.linalg.norm(self.traits.astype(np.float64), axis=1)
        scan_order = np.argsort(-category_norms)
        member_bounds = BOUND_MARGIN * np.linalg.norm(member_factors, axis=1)
        shape = len(member_factors), min(self.n, len(category_norms))
        top_ids = np.zeros(shape, int)
        top_scores = np.full(shape, -np.inf)
        active_rows = np.arange(len(member_factors))
        for start in range(0, len(category_norms), self.block):
            ids = scan_order[start : start + self.block]
            thresholds = np.maximum(
                top_scores[active_rows].min(axis=1, initial=np.inf), self.least_score
            )
            active_rows = active_rows[
                member_bounds[active_rows] * category_norms[ids[0]] >= thresholds
            ]

            block_index = np.ix_(active_rows, ids)
            products = self.products(member_factors[active_rows], ids)
            scores = np.where(eligible[block_index], products, 0 - products)
            scores[~candidate_mask[block_index] | (scores < self.least_score)] = -np.inf
            ids = np.hstack([top_ids[active_rows], np.broadcast_to(ids, scores.shape)])
            scores = np.hstack([top_scores[active_rows], scores])
            top_indices = np.lexsort((ids, -scores))[:, : shape[1]]
            top_ids[active_rows], top_scores[active_rows] = (
                np.take_along_axis(array, top_indices, 1) for array in (ids, scores)
            )
        return top_ids, top_scores

    def picks(self, batches: Batches) -> Iterator[Columns]:
        num_categories, num_factors = self.traits.shape
        for batch in split_batches(batches, BLOCK_CELLS // max(num_categories, 1)):
            eligible = (
                batch["eligible"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, num_categories)
            )
            candidate_mask = to_dense_matrix(
                batch["bought"], "admitted", num_categories, self.admits_unbought
            )
            ids, scores = self.best(
                as_matrix(batch["taste"], num_factors), eligible, candidate_mask
            )
            rows, positions = np.nonzero(scores > -np.inf)
            selected_ids = ids[rows, positions]
            yield {
                MEMBER_COL: batch[MEMBER_COL].take(rows),
                CATEGORY_COL: pc.take(pa.array(self.categories), selected_ids),
                "eligible": eligible[rows, selected_ids].astype(np.int32),
                "score": scores[rows, positions],
                "rank": positions + 1,
                "past_trips": to_dense_matrix(
                    batch["bought"], "past_trips", num_categories, 0
                )[rows, selected_ids],
                "probability": batch["probability"].take(rows),
            }


def find_top_categories(
    model: FactorModel,
    interactions: Interactions,
    eligibility: Eligibility,
    level: str,
    n: int,
    filters: rules.Filters = rules.Filters(),
) -> DataFrame:
    """Return the top `n` categories for each member, with their `rank`.

    Equivalent to applying `rules.recommend` to the model's slate after eligibility checks and labelling. Spark
    evaluates the filters on purchased pairs and the rules per shopper profile. The search then takes one input row
    per member and emits rows only for the selected categories.
    """
    available_categories = {
        row[CATEGORY_COL] for row in collect_settings_rows(interactions.categories)
    }
    model_indices = [
        index
        for index, category in enumerate(model.categories)
        if category in available_categories
    ]
    categories = [model.categories[index] for index in model_indices]
    category_ids = create_literal_table(
        model.tastes.sparkSession,
        enumerate(categories),
        f"id int, {CATEGORY_COL} string",
    )

    history = interactions.matrix.select(
        MEMBER_COL, CATEGORY_COL, col("trips").alias("past_trips")
    )
    purchased_pairs = interactions.with_relative_trips(
        history.join(broadcast(category_ids), CATEGORY_COL)
    )
    labelled_pairs = purchased_pairs.join(
        eligibility.probabilities, MEMBER_COL, "left"
    ).withColumn("label", rules.label())
    members = (
        labelled_pairs.withColumn("admitted", filters.admits_history())
        .groupBy(MEMBER_COL, col("probability").cast("double").alias("probability"))
        .agg(collect_list(struct("id", "past_trips", "admitted")).alias("bought"))
        .join(model.tastes, MEMBER_COL)
    )
    min_score = -np.inf if filters.least_score is None else filters.least_score
    search = InnerProductSearch(
        categories, model.traits[model_indices], n, min_score, filters.admits_unbought
    )
    recommendations = map_arrow(
        eligibility.with_verdicts(members, category_ids, level),
        search.picks,
        PICKS_SCHEMA,
    )
    return (
        interactions.with_relative_trips(recommendations)
        .withColumn("label", rules.label())
        .drop("probability")
    )
