"""Jobs that maintain the offer catalogue and generate member-offer candidates."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from tillwise.categories.exclusions import filter_to_level, resolve_inherited_exclusions
from tillwise.codes import CAMPAIGN_COL, CATEGORY_COL, MEMBER_COL, OFFER_COL
from tillwise.config import DEFAULTS, RunConfig
from tillwise.functions.numbers import flag
from tillwise.loading.conform import purchases
from tillwise.offers import affinity, catalogue, exposure
from tillwise.offers.bank import OfferBank
from tillwise.offers.pairs import PLACEHOLDER
from tillwise.offers.planning import OfferOverrides, OfferPlan, in_past_year
from tillwise.operators.rows import collect_settings_rows
from tillwise.session import run_in_parallel
from tillwise.sources.outputs import Outputs
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables, filter_by_campaign

PARSED_COLUMNS = ("dollar_off", "start_date", "end_date", "discount_depth")


def _days_since_last_purchase(config: RunConfig) -> Column:
    return datediff(lit(config.as_of), "last_purchase").alias("days_since_last")


def build_offer_catalogue(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    forced_in: Sequence[str] = (),
) -> DataFrame:
    """Clean the offer sheets and assign each offer a status.

    Valid offers are written with their products and eligibility flags, and excluded offers with their reasons.
    """
    tables = Tables(spark, data_dir, config)
    out = Outputs(spark, config)
    excluded_articles = materialize(
        catalogue.find_excluded_articles(
            tables.offers, resolve_inherited_exclusions(tables.items, tables.rules)
        )
    )
    offers = out.table(
        "catalogue/offers",
        catalogue.build_catalogue(tables.offers, excluded_articles, forced_in),
    )
    valid_offers = offers.where(col("status") == "kept")
    term_cols = (
        "cpn_type",
        "cpn_class_id",
        "cpn_desc",
        "cpn_dollar_threshold",
        "cpn_qty_threshold",
        *PARSED_COLUMNS,
    )
    eligibility_cols = (
        flag(col("cpn_type") == "basket").alias("hero_eligible"),
        lit(1).alias("backfill_eligible"),
    )
    exclusion_log = excluded_articles.join(
        offers.where(col("status") == "excluded"), catalogue.KEY, "left_semi"
    )
    run_in_parallel(
        spark,
        partial(
            out.table, "catalogue/bank", valid_offers.select(*catalogue.KEY, *term_cols)
        ),
        partial(
            out.table,
            "catalogue/product_map",
            catalogue.explode_offer_products(valid_offers),
        ),
        partial(
            out.table,
            "catalogue/qualifiers",
            valid_offers.select(*catalogue.KEY, *eligibility_cols),
        ),
        partial(out.csv, "catalogue/exclusion_log", exclusion_log),
    )
    return offers.select(*catalogue.KEY, "cpn_type", "status", *PARSED_COLUMNS)


def upsert_offer_bank(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Upsert all campaigns, or only `config.campaign`, into the offer bank; return the bank and its audit log."""
    offers = materialize(Tables(spark, data_dir, config).offers)
    bank = OfferBank(Outputs(spark, config))
    all_campaigns = sorted(
        row[CAMPAIGN_COL]
        for row in collect_settings_rows(offers.select(CAMPAIGN_COL).distinct())
    )
    for campaign in (
        all_campaigns
        if all_campaigns and config.campaign is None
        else [config.campaign]
    ):
        bank.load(
            filter_by_campaign(offers, campaign),
            campaign,
            run_name=f"campaign {campaign}",
        )
    return bank.read().select(
        OFFER_COL,
        CAMPAIGN_COL,
        "state",
        "replaced_by",
        "cpn_type",
        "cpn_desc",
        "cpn_dollar_off",
    )


def offer_article_coverage(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Write the articles each offer covers with their exclusion type, plus a count and an example per offer."""
    tables = Tables(spark, data_dir, config)
    out = Outputs(spark, config)
    exclusions = filter_to_level(
        resolve_inherited_exclusions(tables.items, tables.rules),
        "ARTICLE",
        "article_nbr",
    )
    coverage = catalogue.compute_article_coverage(
        tables.offers, tables.current_items
    ).join(exclusions, "article_nbr", "left")
    stored = out.table(
        "offer_articles",
        coverage.select(
            *catalogue.KEY, "article_nbr", "via", "ah5_cd", "exclusion_type"
        ),
    )
    summary = stored.groupBy(*catalogue.KEY).agg(
        count("*").alias("articles"), F.min("article_nbr").alias("example")
    )
    out.csv("offer_article_counts", summary)
    return stored


def member_product_trips(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute each member's purchase frequency and recency over the past year by article, category and group."""
    tables = Tables(spark, data_dir, config)
    trips = affinity.count_product_trips(
        purchases(tables.lines_with_repeats).where(in_past_year(tables)),
        tables.current_items,
    )
    return trips.select(
        MEMBER_COL, "level", "code", "trips", _days_since_last_purchase(config)
    )


def member_offer_affinity(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Write each member's purchase frequency per planned offer, raw and adjusted for seasonality and purchase cycle."""
    trips = OfferPlan(Tables(spark, data_dir, config)).affinity
    offer_affinity = trips.select(
        MEMBER_COL,
        OFFER_COL,
        "trips",
        "adjusted_trips",
        _days_since_last_purchase(config),
    )
    return Outputs(spark, config).table("member_offer_affinity", offer_affinity)


def member_offer_usage(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Write each member's coupon usage rate on each planned offer's articles."""
    tables = Tables(spark, data_dir, config)
    usage = affinity.compute_offer_usage(
        purchases(tables.lines_with_repeats).where(in_past_year(tables)),
        OfferPlan(tables).offers,
    )
    return Outputs(spark, config).table("member_offer_usage", usage)


def offer_backfill_eligibility(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    **overrides: Sequence[str],
) -> DataFrame:
    """Write hero and backfill eligibility for the planned offers. `overrides` are passed to `OfferOverrides`."""
    plan = OfferPlan(
        Tables(spark, data_dir, config), overrides=OfferOverrides(**overrides)
    )
    return (
        Outputs(spark, config).table("offer_qualifiers", plan.qualifiers).drop("reason")
    )


def offer_candidates(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Generate candidate offers for each audience member, with trip counts and the best category score.

    The stored table also includes coupon usage, discount depth and each member's placeholder row.
    """
    plan = OfferPlan(Tables(spark, data_dir, config))
    candidates = plan.pool.join_pairs(plan.pool.candidates(), plan.usage, "left")
    stored = Outputs(spark, config).table("offer_candidates", candidates)
    without_placeholders = stored.where(col("cpn_type") != PLACEHOLDER)
    return without_placeholders.select(
        MEMBER_COL,
        OFFER_COL,
        "cpn_type",
        "trips",
        "adjusted_trips",
        "score",
        CATEGORY_COL,
    )


def exposure_recency(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute exposure recency relative to the planned campaign per member, channel and offer class or type."""
    return exposure.compute_planned_campaign_recency(Tables(spark, data_dir, config))


def suppress_exposed_offers(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    scarce: str | None = None,
    share: float = 0.6,
) -> DataFrame:
    """Drop candidates with a print exposure within 30 days and downsample `scarce` (default: the first category offer)."""
    tables = Tables(spark, data_dir, config)
    plan = OfferPlan(tables, seasonal=False)
    eligible = exposure.suppress_recently_exposed(
        plan.pool.candidates().where(col("cpn_type") != PLACEHOLDER),
        exposure.compute_planned_campaign_recency(tables),
    )
    first_category_offer = (
        plan.offers.where(col("cpn_type") == "category").agg(F.min(OFFER_COL)).scalar()
    )
    downsampled = exposure.downsample_offer(
        eligible, scarce or first_category_offer, share
    )
    return downsampled.select(MEMBER_COL, OFFER_COL, "cpn_type", "nearest_days")
