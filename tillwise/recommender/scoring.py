"""Recommender training and scoring pipeline for a single product hierarchy level."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.categories.exclusions import filter_to_level
from tillwise.categories.metrics import ProductStatistics
from tillwise.codes import CATEGORY_COL, LEVELS, MEMBER_COL
from tillwise.features.transactions import compute_activity
from tillwise.functions.members import trip_probability, tenure_days
from tillwise.loading.conform import purchases
from tillwise.operators.rows import left_join_all, create_literal_table, union_labelled
from tillwise.operators.statistics import scale_within_groups, summarize
from tillwise.recommender import ratings, rules
from tillwise.recommender.baseline import build_baseline_slate, get_category_parents
from tillwise.recommender.eligibility import Eligibility
from tillwise.recommender.matrix import (
    Interactions,
    MatrixSpec,
    aggregate_purchase_pairs,
)
from tillwise.recommender.model import FactorModel, FactorSettings, TrainingSet
from tillwise.recommender.ratings import RatingSpec
from tillwise.recommender.search import find_top_categories
from tillwise.session import run_in_parallel, shared_property
from tillwise.sources.outputs import Outputs
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables

SCORED_LEVELS = ("AH5", "AH4")
PICKS_PER_MEMBER = 215
PREDICTION_COLUMNS = (CATEGORY_COL, "eligible", "label", "score", "rank")
MERGED_PREDICTIONS = "recommender/predictions"


def predictions_name(level: str) -> str:
    return f"recommender/{level}/predictions"


def _read_predictions(outputs: Outputs, levels: Sequence[str]) -> DataFrame:
    return union_labelled(
        "level", {level: outputs.read(predictions_name(level)) for level in levels}
    )


def merge_levels(outputs: Outputs, levels: Sequence[str]) -> DataFrame:
    return outputs.table(
        MERGED_PREDICTIONS,
        _read_predictions(outputs, levels).select(
            MEMBER_COL, "level", *PREDICTION_COLUMNS
        ),
    )


def read_positive_scores(outputs: Outputs, levels: Sequence[str]) -> DataFrame:
    """Read the positive published scores for the given levels, excluding those negated by business rules."""
    return _read_predictions(outputs, levels).where(col("score") > 0)


def get_score_outputs(tables: Tables) -> Outputs:
    """Return the recommender outputs published under `config.scores_dir`."""
    return Outputs(
        tables.spark, replace(tables.config, output_dir=tables.config.scores_dir)
    )


class Recommender:
    """Builds a scored slate from purchase history. Each step is computed lazily and cached.

    Set `trips_only` when sales and units are not needed. Duplicate lines do not affect trip counts, so
    deduplication is then skipped, unless sales are needed to select which categories to keep.
    """

    def __init__(
        self,
        tables: Tables,
        statistics: ProductStatistics | None = None,
        trips_only: bool = False,
        **matrix_options,
    ):
        self.tables = tables
        self.statistics = statistics or ProductStatistics(tables)
        self.trips_only = trips_only
        self.spec = MatrixSpec.ending(tables.as_of, **matrix_options)
        self.level = self.spec.level
        self.folder = f"recommender/{self.level}"
        self.model_name = f"{self.folder}/model"
        self._ratings: dict[RatingSpec, DataFrame] = {}

    @shared_property
    def interactions(self) -> Interactions:
        tables, spec = self.tables, self.spec
        if (
            self.trips_only
            and tables.items.select(LEVELS[self.level]).distinct().count()
            <= spec.max_categories
        ):
            pairs = aggregate_purchase_pairs(
                purchases(tables.lines_with_repeats), tables.members, spec
            ).drop("sales", "units")
        else:
            pairs = aggregate_purchase_pairs(tables.purchases, tables.members, spec)
        return Interactions(materialize(pairs), spec.max_categories)

    @shared_property
    def cycles(self) -> DataFrame:
        cycles = self.statistics.cycle_days([self.level])
        return materialize(cycles.select(col("code").alias(CATEGORY_COL), "cycle_days"))

    def values(self, rating_spec: RatingSpec) -> DataFrame:
        """Return member-category pairs with a positive measure `value`, optionally normalised by purchase cycle."""
        if not rating_spec.by_cycle:
            values = self.interactions.matrix.select(
                MEMBER_COL,
                CATEGORY_COL,
                ratings.measure_column(rating_spec).alias("value"),
            )
            return values.where(col("value") > 0)
        matrix, cycles = run_in_parallel(
            self.tables.spark, lambda: self.interactions.matrix, lambda: self.cycles
        )
        return ratings.normalise_by_cycle(
            matrix,
            cycles,
            (self.spec.end - self.spec.start).days + 1,
            ratings.measure_column(rating_spec),
        )

    def ratings(self, rating_spec: RatingSpec) -> DataFrame:
        if rating_spec not in self._ratings:
            rating = (
                scale_within_groups("value", [MEMBER_COL], "mean")
                if rating_spec.by_member
                else col("value").cast("double")
            )
            ratings_df = self.values(rating_spec).select(
                MEMBER_COL, CATEGORY_COL, rating.alias("rating")
            )
            if rating_spec.by_size:
                with_sizes = ratings_df.join(
                    ratings.relative_category_sizes(self.tables.items, self.level),
                    CATEGORY_COL,
                )
                ratings_df = with_sizes.withColumn(
                    "rating", col("rating") / col("size")
                ).drop("size")
            self._ratings[rating_spec] = (
                ratings.cap_outliers(materialize(ratings_df), "rating")
                if rating_spec.is_normalised
                else ratings_df
            )
        return self._ratings[rating_spec]

    def rated(self, rating_spec: RatingSpec) -> Interactions:
        """Return the interactions filtered to members and categories that have ratings."""
        return self.interactions.restricted_to(self.ratings(rating_spec))

    def store_matrix(self, outputs: Outputs, rating_spec: RatingSpec) -> None:
        """Publish the purchase matrix, the pairs with holdout trips for model evaluation, and the ratings."""
        run_in_parallel(
            outputs.spark,
            lambda: outputs.table(f"{self.folder}/matrix", self.interactions.matrix),
            lambda: outputs.table(f"{self.folder}/pairs", self.interactions.pairs),
            lambda: outputs.table(f"{self.folder}/ratings", self.ratings(rating_spec)),
        )

    def use_stored_matrix(self, outputs: Outputs, rating_spec: RatingSpec) -> Self:
        """Load the pairs and ratings published by `store_matrix`, unless the ratings are already cached."""
        if rating_spec not in self._ratings:
            self.interactions = Interactions(
                outputs.read(f"{self.folder}/pairs"), self.spec.max_categories
            )
            self._ratings[rating_spec] = outputs.read(f"{self.folder}/ratings")
        return self

    def train(self, outputs: Outputs, settings: FactorSettings) -> None:
        """Fit a model and save it with its settings."""
        seed = self.tables.config.seed
        TrainingSet(self.ratings(settings.recipe)).fit(settings, seed).save(
            outputs, self.model_name
        )
        outputs.document(
            f"{self.model_name}/settings",
            asdict(settings) | asdict(self.spec) | {"seed": seed},
        )

    def publish(
        self,
        outputs: Outputs,
        rating_spec: RatingSpec,
        eligibility: Eligibility,
        top_n: int,
        filters: rules.Filters,
    ) -> None:
        """Publish the top categories for each rated member, as scored by the saved model."""
        model = FactorModel.load(outputs, self.model_name)
        predictions = find_top_categories(
            model, self.rated(rating_spec), eligibility, self.level, top_n, filters
        )
        outputs.table(
            predictions_name(self.level),
            predictions.select(
                MEMBER_COL, *PREDICTION_COLUMNS, "past_trips", "relative_trips"
            ),
        )

    @shared_property
    def baseline(self) -> DataFrame:
        return build_baseline_slate(self.interactions, self.tables.items)

    @shared_property
    def scores(self) -> DataFrame:
        """The slate scored by the model under `config.scores_dir`, or the baseline slate if that is unset."""
        if not self.tables.config.scores_dir:
            return self.baseline
        model = FactorModel.load(get_score_outputs(self.tables), self.model_name)
        return model.slate(self.interactions, get_category_parents(self.tables.items))

    def with_probability(self, slate: DataFrame) -> DataFrame:
        return slate.join(
            self.tables.members.select(
                MEMBER_COL, trip_probability().alias("probability")
            ),
            MEMBER_COL,
            "left",
        )


def apply_business_rules(tables: Tables) -> DataFrame:
    """Return the slate with each score's `weight`, any ineligibility `reason`, and the resulting `signed_score`."""
    recommender = Recommender(tables)
    level = recommender.level
    slate, eligibility, indices = run_in_parallel(
        tables.spark,
        lambda: recommender.scores,
        partial(Eligibility, tables, [level]),
        partial(recommender.statistics.indices, [level], tables.as_of.month),
    )
    category_indices = (
        materialize(filter_to_level(index, level, CATEGORY_COL)) for index in indices
    )
    enriched_slate = left_join_all(
        eligibility.judge(slate, level), category_indices, [CATEGORY_COL]
    )
    weight = rules.score_weight()
    return enriched_slate.select(
        MEMBER_COL,
        CATEGORY_COL,
        "reason",
        weight.alias("weight"),
        rules.negate_if_ineligible(col("score") * weight).alias("signed_score"),
    )


def profile_unscored_members(
    tables: Tables, scores: DataFrame, score_col: str = "score"
) -> DataFrame:
    """Summarise tenure, spend and trips for members whose maximum score is zero or negative."""
    unscored = (
        scores.groupBy(MEMBER_COL)
        .agg(F.max(score_col).alias("best"))
        .where(col("best") <= 0)
    )
    members = tables.members.select(
        MEMBER_COL, tenure_days(tables.as_of).alias("tenure")
    ).join(unscored, MEMBER_COL, "left_semi")
    panel = tables.today(members).narrow()
    panel_tables = tables.of_panel(panel)
    activity = panel.roll(
        compute_activity(panel_tables.receipts, panel_tables.lines),
        spend=[12, 52],
        trips=[12, 52],
    )
    measures = ["tenure", "spend_12w", "spend_52w", "trips_12w", "trips_52w"]
    summary = summarize(activity, measures, median=0.5)
    full_summary = create_literal_table(
        tables.spark, zip(measures), "measure string"
    ).join(summary, "measure", "left")
    return full_summary.fillna(0, "value_count").select(
        "measure", "value_count", "mean", "stdev", "minimum", "median", "maximum"
    )
