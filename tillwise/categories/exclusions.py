"""Promotion exclusions: manually maintained rules, inherited down the product hierarchy and rolled up to brands."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    stack,
    struct,
    when,
)

from tillwise.codes import LEVELS
from tillwise.functions.numbers import (
    decimal_literal,
    first_match,
    safe_divide,
    sum_or_zero,
)
from tillwise.functions.text import as_product_code
from tillwise.operators.rows import first_per_key

RULE_COLUMNS = ("rule_id", "exclusion_type", "exclusion_subtype", "season_months")
OWN_BRANDS = ("HOUSE PANTRY", "HOUSE BASICS", "UNBRANDED")


def get_latest_rules(rules: DataFrame) -> DataFrame:
    """Return the latest rule per `level` and `code`; `excludes` is null if `include_or_exclude` is null."""
    return first_per_key(
        rules, ["category_type", "category_cd"], [desc("rule_id")]
    ).select(
        col("category_type").alias("level"),
        col("category_cd").alias("code"),
        (col("include_or_exclude") == "exclude").alias("excludes"),
        *RULE_COLUMNS,
    )


def filter_to_level(df: DataFrame, level: str, code_column: str) -> DataFrame:
    """Filter to one product level and rename `code` to `code_column` for use as a join key."""
    return (
        df.where(col("level") == level)
        .drop("level")
        .withColumnRenamed("code", code_column)
    )


def resolve_inherited_exclusions(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Return every excluded code with its effective rule.

    A direct rule always takes precedence, so one that does not exclude stops inheritance. A code without
    a rule inherits from the excluded parent with the smallest code. Each item row is a path through the
    hierarchy, and exclusions propagate along these paths one level at a time.
    """
    direct_rules = get_latest_rules(rules).select(
        "level",
        "code",
        "excludes",
        struct(*RULE_COLUMNS, lit(0).alias("inherited")).alias("own"),
    )
    paths = items.select(
        *(as_product_code(column).alias(level) for level, column in LEVELS.items())
    )
    for parent, level in zip([None, *LEVELS], LEVELS):
        inherited_exclusion = lit(None)
        if parent:
            parent_exclusion = col(f"{parent}_ban")
            first_parent_exclusion = min_by(
                parent_exclusion, when(parent_exclusion.isNotNull(), col(parent))
            )
            inherited_exclusion = first_parent_exclusion.over(
                Window.partitionBy(level)
            ).withField("inherited", lit(1))
        exclusion = first_match(
            (col("excludes"), col("own")),
            (col("own").isNull() & col(level).isNotNull(), inherited_exclusion),
        )
        paths_with_rules = paths.join(
            filter_to_level(direct_rules, level, level), level, "left"
        )
        paths = paths_with_rules.withColumn(f"{level}_ban", exclusion).drop(
            "excludes", "own"
        )

    stack_args = [
        arg for level in LEVELS for arg in (lit(level), col(level), col(f"{level}_ban"))
    ]
    exclusions = paths.select(
        stack(lit(len(LEVELS)), *stack_args).alias("level", "code", "ban")
    )
    return exclusions.dropna(subset="ban").select("level", "code", "ban.*").distinct()


def classify_brands(
    current_items: DataFrame,
    article_sales: DataFrame,
    exclusions: DataFrame,
    rules: DataFrame,
    own_brands: Sequence[str] = OWN_BRANDS,
    min_agreement: float = 0.8,
) -> DataFrame:
    """Give each brand its top category's include/exclude status if at least `min_agreement` of its articles share it.

    A direct exclusion rule for the brand takes precedence; after that, the retailer's own brands are included.
    Brands that cannot be classified are marked `unmatched` for manual review.
    """
    articles = current_items.where((col("brand") != "") & (col("ah5_cd") != ""))
    per_category = (
        articles.join(article_sales, "article_nbr", "left")
        .groupBy("brand", "ah5_cd")
        .agg(count("*").alias("articles"), sum_or_zero("sales").alias("sales"))
        .join(filter_to_level(exclusions, "AH5", "ah5_cd"), "ah5_cd", "left")
        .withColumn("banned", col("rule_id").isNotNull())
    )
    per_brand = per_category.groupBy("brand").agg(
        F.sum("articles").alias("articles"),
        sum_or_zero(when(col("banned"), col("articles"))).alias("banned_articles"),
        F.min(struct(-col("articles") * col("sales"), "ah5_cd", "banned")).alias("top"),
    )
    excluded_count = col("banned_articles")
    is_top_excluded = col("top.banned")
    matching_count = when(is_top_excluded, excluded_count).otherwise(
        col("articles") - excluded_count
    )
    classification = first_match(
        (col("excludes"), "exclude"),
        (col("brand").isin(*own_brands), "include"),
        (
            matching_count >= decimal_literal(min_agreement) * col("articles"),
            when(is_top_excluded, "exclude").otherwise("include"),
        ),
        (col("rule_id").isNotNull() & col("excludes").isNull(), "include"),
        otherwise="unmatched",
    )
    return per_brand.join(
        filter_to_level(get_latest_rules(rules), "BRAND", "brand"), "brand", "left"
    ).select(
        "brand",
        "articles",
        col("top.ah5_cd").alias("top_category"),
        safe_divide(matching_count, "articles").alias("agreement"),
        classification.alias("verdict"),
    )


def build_brand_rules(
    classified_brands: DataFrame, exclusions: DataFrame, rules: DataFrame
) -> DataFrame:
    """Build rule sheet rows for excluded brands, using the attributes of their direct rule or else their top category's."""
    rule_attrs = struct(*RULE_COLUMNS[1:])
    direct_rules = filter_to_level(
        get_latest_rules(rules).where("excludes"), "BRAND", "brand"
    ).select("brand", rule_attrs.alias("own"))
    category_rules = filter_to_level(exclusions, "AH5", "top_category").select(
        "top_category", rule_attrs.alias("leading")
    )
    excluded_brands = classified_brands.where(col("verdict") == "exclude")
    brands_with_rules = excluded_brands.join(direct_rules, "brand", "left").join(
        category_rules, "top_category", "left"
    )
    return brands_with_rules.withColumn("kind", coalesce("own", "leading")).select(
        lit("BRAND").alias("category_type"),
        col("brand").alias("category_cd"),
        col("verdict").alias("include_or_exclude"),
        "kind.*",
    )
