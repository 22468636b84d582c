"""Recommender jobs.

Jobs that evaluate or filter scores read them from the exact baseline, or from the model under `config.scores_dir`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import timedelta
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillwise.categories.metrics import ProductStatistics
from tillwise.codes import CAMPAIGN_COL, CATEGORY_COL, PURCHASE_DATE_COL, MEMBER_COL
from tillwise.config import DEFAULTS, RunConfig
from tillwise.delivery.measurement import compute_campaign_outcomes
from tillwise.features.transactions import compute_activity
from tillwise.offers.catalogue import compute_article_coverage
from tillwise.operators.rows import first_per_key, create_literal_table
from tillwise.recommender import evaluation, exposure, ratings, rules, scoring
from tillwise.recommender.calibration import LogisticCurve
from tillwise.recommender.eligibility import Eligibility
from tillwise.recommender.matrix import MAX_CATEGORIES, get_category_names
from tillwise.recommender.model import FactorModel, FactorSettings, TrainingSet
from tillwise.recommender.scoring import Recommender, apply_business_rules
from tillwise.session import run_in_parallel
from tillwise.sources.outputs import Outputs
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables

SLATE_COLUMNS = (MEMBER_COL, CATEGORY_COL, "past_trips", "future_trips")
TUNING_GRID = {
    "rank": (10, 15),
    "alpha": (1, 5),
    "regularisation": (5,),
    "ratings": ("trips",),
}


def _scores(spark: SparkSession, data_dir: str, config: RunConfig) -> DataFrame:
    return Recommender(Tables(spark, data_dir, config), trips_only=True).scores


def cf_interaction_matrix(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, **matrix_options
) -> DataFrame:
    """Write the member-category interaction matrix, its category totals and names, and the slate.

    `matrix_options` are `MatrixSpec` fields: level, dates, member filters and the maximum number of categories.
    """
    tables = Tables(spark, data_dir, config)
    outputs = Outputs(spark, config)
    recommender = Recommender(tables, **matrix_options)
    interactions = recommender.interactions
    folder = recommender.folder
    names = get_category_names(tables.items, recommender.level).join(
        interactions.categories, CATEGORY_COL, "left_semi"
    )
    matrix, *_ = run_in_parallel(
        spark,
        partial(outputs.table, f"{folder}/matrix", interactions.matrix),
        partial(outputs.table, f"{folder}/category_totals", interactions.categories),
        partial(outputs.table, f"{folder}/category_names", names),
        lambda: outputs.table(
            f"{folder}/slate", interactions.slate().select(*SLATE_COLUMNS)
        ),
    )
    return matrix


def cf_prepare_ratings(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Convert purchased units to mean-scaled, size-adjusted, z-score and min-max ratings."""
    tables = Tables(spark, data_dir, config)
    recommender = Recommender(tables)
    scaled, sizes = run_in_parallel(
        spark,
        lambda: materialize(
            ratings.scale_by_member(recommender.values(FactorSettings().recipe))
        ),
        lambda: materialize(
            ratings.relative_category_sizes(tables.items, recommender.level)
        ),
    )
    size_adjusted = scaled.join(sizes, CATEGORY_COL).withColumn(
        "sized_rating", col("rating") / col("size")
    )
    capped = ratings.cap_outliers(
        ratings.cap_outliers(size_adjusted, "sized_rating"), "rating"
    )
    return capped.select(
        MEMBER_COL, CATEGORY_COL, "rating", "sized_rating", "z_score", "min_max"
    )


def cf_train_model(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    max_categories: int = MAX_CATEGORIES,
    **settings,
) -> DataFrame:
    """Train and save the factor model, score the slate with the saved model, and write its evaluation metrics.

    The model covers the `max_categories` best-selling categories. `settings` are `FactorSettings` fields.
    """
    tables = Tables(spark, data_dir, config)
    outputs = Outputs(spark, config)
    recommender = Recommender(tables, max_categories=max_categories)
    params = FactorSettings(**settings)
    recommender.ratings(params.recipe)
    interactions, _ = run_in_parallel(
        spark,
        partial(recommender.rated, params.recipe),
        partial(recommender.train, outputs, params),
    )
    slate = (
        FactorModel.load(outputs, recommender.model_name)
        .slate(interactions)
        .select(*SLATE_COLUMNS, "score")
    )
    scores, metrics = run_in_parallel(
        spark,
        partial(outputs.table, f"{recommender.folder}/scores", slate),
        evaluation.ranking_metrics(slate).first,
    )
    outputs.document(f"{recommender.model_name}/evaluation", metrics.asDict())
    return scores


def cf_tune_model(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    grid: Mapping[str, Sequence] = TUNING_GRID,
) -> DataFrame:
    """Run a grid search over `FactorSettings`, evaluating each model on the holdout period.

    The grid may also toggle each normalisation step. Models trained on the same ratings share their scans.
    """
    trials = [
        FactorSettings(**dict(zip(grid, values))) for values in product(*grid.values())
    ]
    rating_specs = list(dict.fromkeys(trial.recipe for trial in trials))
    trips_only = all(spec.needs_only_trips for spec in rating_specs)
    recommender = Recommender(Tables(spark, data_dir, config), trips_only=trips_only)

    def fit_models(spec: ratings.RatingSpec) -> dict[FactorSettings, FactorModel]:
        spec_trials = [trial for trial in trials if trial.recipe == spec]
        return dict(
            zip(
                spec_trials,
                TrainingSet(recommender.ratings(spec)).fit_together(
                    spec_trials, config.seed
                ),
            )
        )

    def evaluate_trial(trial: FactorSettings) -> dict:
        metrics = (
            models[trial.recipe][trial]
            .slate(recommender.interactions)
            .agg(
                count("*").alias("pairs"),
                evaluation.rmse(lit(0)).alias("zero_rmse"),
                evaluation.rmse(col("score")).alias("rmse"),
            )
        )
        return asdict(trial) | asdict(trial.recipe) | metrics.first().asDict()

    models = dict(
        zip(
            rating_specs,
            run_in_parallel(
                spark, *(partial(fit_models, spec) for spec in rating_specs), at_once=4
            ),
        )
    )
    results = run_in_parallel(
        spark, *(partial(evaluate_trial, trial) for trial in trials), at_once=4
    )
    Outputs(spark, config).document(
        f"{recommender.folder}/tuning/{config.as_of}", results
    )
    best = min(
        results, key=lambda result: (result["rmse"], result["rank"], result["alpha"])
    )
    alpha_type = (
        "int" if all(isinstance(trial.alpha, int) for trial in trials) else "double"
    )
    return create_literal_table(
        spark,
        [
            (
                r["rank"],
                r["alpha"],
                r["pairs"],
                r["zero_rmse"],
                r["rmse"],
                int(r is best),
            )
            for r in results
        ],
        f"model_rank int, alpha {alpha_type}, pairs bigint, zero_rmse double, rmse double, is_best int",
    )


def cf_recommend(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    levels: Sequence[str] = scoring.SCORED_LEVELS,
    per_member: int = scoring.PICKS_PER_MEMBER,
    train: bool = True,
    model: Mapping | None = None,
    **filters,
) -> DataFrame:
    """Score, check for eligibility, label and publish each member's top categories at each level, as one table.

    If `train` is false, reuse the models saved by an earlier run; otherwise `model` may override `FactorSettings`
    fields. `filters` are `rules.Filters` fields.
    """
    tables = Tables(spark, data_dir, config)
    outputs = Outputs(spark, config)
    statistics = ProductStatistics(tables)
    settings = FactorSettings(**(model or {}))
    recommenders = [Recommender(tables, statistics, level=level) for level in levels]
    eligibility, *_ = run_in_parallel(
        spark,
        partial(Eligibility, tables, list(levels)),
        *(
            partial(recommender.train, outputs, settings)
            for recommender in recommenders
            if train
        ),
    )
    publish_args = (
        outputs,
        settings.recipe,
        eligibility,
        per_member,
        rules.Filters(**filters),
    )
    run_in_parallel(
        spark,
        *(partial(recommender.publish, *publish_args) for recommender in recommenders),
    )
    return scoring.merge_levels(outputs, levels)


def cf_baseline_slate(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Score every member-category pair with the exact cross-sell baseline."""
    return Recommender(
        Tables(spark, data_dir, config), trips_only=True
    ).baseline.select(*SLATE_COLUMNS, "score")


def cf_business_rules(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Weight scores by seasonality and purchase cycle, and negate them for ineligible member-category pairs."""
    return apply_business_rules(Tables(spark, data_dir, config))


def cf_exposure_weights(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Weight scores by how often each member was mailed offers in the category, relative to the median exposure."""
    tables = Tables(spark, data_dir, config)
    recommender = Recommender(tables, trips_only=True)
    coverage = compute_article_coverage(tables.offers, tables.current_items)
    counts = exposure.count_exposures(
        tables.raw("offer_assignments"), coverage, recommender.interactions
    )
    return exposure.weigh_by_exposure(recommender.scores, materialize(counts))


def cf_unscored_members(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Profile members who have no positive score after the business rules are applied."""
    tables = Tables(spark, data_dir, config)
    return scoring.profile_unscored_members(
        tables, apply_business_rules(tables), "signed_score"
    )


def cf_hook_stretch(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Write hook/stretch labels for each member-category pair, one per lambda, and boost scores by purchase history."""
    recommender = Recommender(Tables(spark, data_dir, config), trips_only=True)
    labels = recommender.with_probability(recommender.scores).select(
        MEMBER_COL,
        CATEGORY_COL,
        rules.label(relative_trips="buyer_relative_trips").alias("buyer_label"),
        rules.boosted_score().alias("boosted_score"),
        *(rules.label(lambda_).alias(f"label_{lambda_}") for lambda_ in rules.LAMBDAS),
    )
    saved_labels = Outputs(spark, config).table(f"{recommender.folder}/labels", labels)
    default_label = col(f"label_{rules.DEFAULT_LAMBDA}").alias("label")
    return saved_labels.select(
        MEMBER_COL, CATEGORY_COL, default_label, "buyer_label", "boosted_score"
    )


def near_best_category(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Sample one frequently recommended category per member from those close to the member's top score."""
    candidates = rules.recommend(_scores(spark, data_dir, config), 10).select(
        MEMBER_COL, CATEGORY_COL, "score"
    )
    return rules.pick_popular_near_best(materialize(candidates), config.seed)


def cf_hit_rate_curve(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    at_score: float | None = None,
) -> DataFrame:
    """Compute the rate at which members go on to buy a new category, per score bucket or only near `at_score`."""
    curve = evaluation.hit_rate_curve(_scores(spark, data_dir, config))
    return curve if at_score is None else evaluation.hit_rate_at(curve, at_score)


def cf_calibrate_scores(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Fit a logistic curve to the hit rates, write its parameters and the calibrated slate, and return the fit."""
    outputs = Outputs(spark, config)
    slate = materialize(
        _scores(spark, data_dir, config).select(*SLATE_COLUMNS, "score")
    )
    curve = materialize(evaluation.hit_rate_curve(slate))
    calibrator = LogisticCurve.fit(curve, "midpoint", "hit_rate")
    outputs.document("recommender/calibration", vars(calibrator))
    outputs.table(
        "recommender/calibrated_scores",
        slate.withColumn("calibrated_score", calibrator(col("score"))),
    )
    fitted = curve.select(
        "bucket", "midpoint", "hit_rate", calibrator(col("midpoint")).alias("fitted")
    )
    return fitted.withColumns(
        {name: lit(value) for name, value in vars(calibrator).items()}
    )


def cf_recommendation_overlap(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Measure personalisation by the overlap between the recommendations and three baseline lists."""
    return evaluation.recommendation_overlap(_scores(spark, data_dir, config))


def cf_ranking_metrics(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Evaluate scores against holdout purchases with error, precision and rank metrics."""
    return evaluation.ranking_metrics(_scores(spark, data_dir, config))


def cf_backtest_lift(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    department: str = "FRESH FOODS",
    days: int = 28,
) -> DataFrame:
    """Compare test and control spend for campaigns after the training period.

    Members are segmented by whether their top recommendation is in `department`.
    """
    tables = Tables(spark, data_dir, config)
    recommender = Recommender(tables, trips_only=True)
    holdout_start = recommender.spec.end + timedelta(days=1)
    campaigns = tables.campaigns.where(
        col("inhome_date").between(holdout_start, config.days_ago(days - 1))
    )
    activity = compute_activity(tables.receipts, tables.lines).where(
        col(PURCHASE_DATE_COL) >= holdout_start
    )
    parents = (
        tables.items.where(col("mch3_desc") == department)
        .select(col("ah4_cd").alias("parent"))
        .distinct()
    )
    top_picks = first_per_key(recommender.scores, [MEMBER_COL], rules.score_order())
    focus_flags = (
        top_picks.join(parents.withColumn("focus", lit(1)), "parent", "left")
        .select(MEMBER_COL, "focus")
        .fillna(0)
    )
    placements = tables.placements.join(campaigns, CAMPAIGN_COL, "left_semi")
    outcomes = compute_campaign_outcomes(activity, campaigns, "store_spend", days)
    return evaluation.compute_backtest_lift(
        placements, tables.cells, focus_flags, outcomes
    )


def cf_top_pick_report(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Write the most frequent top picks for each hook/stretch setting to this run's `as_of` partition."""
    recommender = Recommender(Tables(spark, data_dir, config), trips_only=True)
    report = evaluation.top_picks(recommender.with_probability(recommender.scores))
    return Outputs(spark, config).table(
        f"recommender/top_picks/as_of={config.as_of}", report
    )
