"""The whole recommender, from receipts to the scores of the planned campaign's offers."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tillwise.categories.metrics import ProductStatistics
from tillwise.codes import CATEGORY_COL, MEMBER_COL, OFFER_COL
from tillwise.config import DEFAULTS, RunConfig
from tillwise.offers.planning import OfferPlan
from tillwise.offers.scores import TargetIndex, get_listed_targets, with_scores
from tillwise.operators.fanout import cross_join_catalogue
from tillwise.plans.resume import Progress
from tillwise.recommender import evaluation, rules, scoring
from tillwise.recommender.eligibility import Eligibility
from tillwise.recommender.model import FactorModel, FactorSettings
from tillwise.recommender.scoring import Recommender
from tillwise.session import run_in_parallel, shared_property
from tillwise.sources.outputs import Outputs
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables

OFFER_SCORES = "recommender/offer_scores"


class RecommenderRun:
    """The stages of one run. Each reads only what earlier stages stored, so any can be resumed."""

    def __init__(
        self,
        tables: Tables,
        progress: Progress,
        levels: Sequence[str],
        settings: FactorSettings,
    ):
        self.tables = tables
        self.progress = progress
        self.out = progress.out
        self.levels, self.settings = levels, settings

    @shared_property
    def eligibility(self) -> Eligibility:
        return Eligibility(self.tables, list(self.levels))

    def matrix(self, level: Recommender) -> None:
        level.store_matrix(self.out, self.settings.recipe)

    def model(self, level: Recommender) -> None:
        level.use_stored_matrix(self.out, self.settings.recipe).train(
            self.out, self.settings
        )

    def predictions(
        self, level: Recommender, per_member: int, filters: rules.Filters
    ) -> None:
        level.use_stored_matrix(self.out, self.settings.recipe)
        level.publish(
            self.out, self.settings.recipe, self.eligibility, per_member, filters
        )

    def evaluation(self, level: Recommender) -> None:
        """Log the model's error, hit rates, overlaps and commonest first picks, each beside earlier runs'."""
        rated = level.use_stored_matrix(self.out, self.settings.recipe).rated(
            self.settings.recipe
        )
        slate = FactorModel.load(self.out, level.model_name).slate(rated)
        reports = {
            "metrics": evaluation.ranking_metrics,
            "hit_rates": evaluation.hit_rate_curve,
            "overlaps": evaluation.recommendation_overlap,
            "top_picks": lambda scores: evaluation.top_picks(
                level.with_probability(scores)
            ),
        }

        def log(name: str) -> None:
            self.progress.record(f"{level.folder}/history/{name}", reports[name](slate))

        run_in_parallel(self.out.spark, *(partial(log, name) for name in reports))

    def merge(self) -> None:
        scoring.merge_levels(self.out, self.levels)

    def unscored_members(self) -> None:
        profile = scoring.profile_unscored_members(
            self.tables, self.out.read(scoring.MERGED_PREDICTIONS)
        )
        self.out.table("recommender/unscored_members", profile)

    def offer_scores(self) -> None:
        plan = OfferPlan(self.tables)
        targets = materialize(
            get_listed_targets(plan.offers, self.tables.current_items)
        )
        per_level = (
            count_if(col("level") == level).cast("int") for level in ("AH5", "AH4")
        )
        counts = (
            targets.groupBy(OFFER_COL)
            .agg(*per_level)
            .toDF(OFFER_COL, "ah5_targets", "ah4_targets")
        )
        scored = plan.audience.select(MEMBER_COL).join(
            self.out.read(scoring.MERGED_PREDICTIONS), MEMBER_COL, "left_semi"
        )

        index = TargetIndex(targets)
        members = index.with_tastes(
            scored, scoring.read_positive_scores(self.out, self.levels)
        )
        offers = materialize(
            index.with_targets(
                plan.offers.select(OFFER_COL, "cpn_type").join(counts, OFFER_COL)
            )
        )
        pairs = with_scores(cross_join_catalogue(members, offers))
        self.out.table(
            OFFER_SCORES,
            pairs.select(
                MEMBER_COL,
                OFFER_COL,
                "cpn_type",
                *counts.columns[1:],
                "level",
                CATEGORY_COL,
                "score",
            ),
        )


def recommender_end_to_end(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    levels: Sequence[str] = scoring.SCORED_LEVELS,
    model: Mapping | None = None,
    matrix: Mapping | None = None,
    per_member: int = scoring.PICKS_PER_MEMBER,
    **filters,
) -> DataFrame:
    """Run or resume the recommender, and return each scored audience member's best score for each planned offer.

    An offer without a category is scored by its product group, and a pair without a positive score has nulls. `model`
    holds fields of `FactorSettings`, `matrix` those of `MatrixSpec`, such as its dates, and the other options those of
    `rules.Filters`. A campaign whose `scores_dir` is this run's output folder ranks by the same scores.
    """
    tables = Tables(spark, data_dir, config)
    out = Outputs(spark, config)
    settings = FactorSettings(**(model or {}))
    picks = {"per_member": per_member, "filters": rules.Filters(**filters)}
    progress = Progress(
        out,
        "recommender",
        data_dir=data_dir,
        levels=levels,
        model=settings,
        matrix=matrix,
        **picks,
    )
    run = RecommenderRun(tables, progress, levels, settings)
    statistics = ProductStatistics(tables)
    recommenders = [
        Recommender(tables, statistics, level=level, **(matrix or {}))
        for level in levels
    ]

    def each_level(stage, **options) -> dict:
        return {
            f"{own.level}_{stage.__name__}": partial(stage, own, **options)
            for own in recommenders
        }

    progress.in_order(
        each_level(run.matrix),
        each_level(run.model),
        each_level(run.predictions, **picks) | each_level(run.evaluation),
        {"merge": run.merge},
        {"unscored_members": run.unscored_members, "offer_scores": run.offer_scores},
    )
    return out.read(OFFER_SCORES)
