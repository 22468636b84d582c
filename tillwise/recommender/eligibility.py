"""Category eligibility for each member on the as-of date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from tillwise.categories.exclusions import filter_to_level, resolve_inherited_exclusions
from tillwise.codes import CATEGORY_COL, MEMBER_COL, WEEK_COL
from tillwise.features.families import keyword_affinity
from tillwise.functions.members import trip_probability
from tillwise.loading import sites
from tillwise.operators.fanout import cross_join_catalogue
from tillwise.recommender import rules
from tillwise.session import run_in_parallel
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables


class Eligibility:
    """Reference data for evaluating the business rules at the given product levels."""

    def __init__(self, tables: Tables, levels: list[str]):
        self.month = tables.as_of.month
        self.probabilities = tables.members.select(
            MEMBER_COL, trip_probability().alias("probability")
        )
        shoppers = tables.today(tables.members.select(MEMBER_COL, "club_of_frequency"))
        sales = sites.yearly_site_sales(tables.lines, tables.as_of, levels)
        carried = sales.where(sites.is_carried()).select(
            col(sites.SITE).alias("club_of_frequency"), "level", "code"
        )
        self.exclusions, self.shoppers, self.carried = run_in_parallel(
            tables.spark,
            lambda: materialize(
                resolve_inherited_exclusions(tables.items, tables.rules)
            ),
            lambda: materialize(keyword_affinity(tables, shoppers).drop(WEEK_COL)),
            lambda: materialize(carried),
        )

    def judge(self, slate: DataFrame, level: str) -> DataFrame:
        exclusions = filter_to_level(self.exclusions, level, CATEGORY_COL)
        carried = filter_to_level(self.carried, level, CATEGORY_COL)
        return rules.with_exclusion_reason(
            slate, exclusions, self.shoppers, carried, self.month
        )

    def with_verdicts(
        self, members: DataFrame, categories: DataFrame, level: str
    ) -> DataFrame:
        """Add an `eligible` array with one boolean per category, ordered by category `id`.

        Members with the same home site and keyword flags have the same eligibility, so the rules are evaluated for
        one representative of each group.
        """
        profiles = self.shoppers.select(
            MEMBER_COL, struct(*self.shoppers.drop(MEMBER_COL).columns).alias("_kind")
        )
        representatives = profiles.groupBy("_kind").agg(
            F.min(MEMBER_COL).alias(MEMBER_COL)
        )
        sorted_flags = sort_array(
            collect_list(struct("id", (col("reason") == "ok").alias("ok")))
        )
        evaluated = self.judge(cross_join_catalogue(representatives, categories), level)
        profile_eligibility = evaluated.groupBy("_kind").agg(
            sorted_flags["ok"].alias("eligible")
        )
        return (
            members.join(profiles, MEMBER_COL)
            .join(profile_eligibility, "_kind")
            .drop("_kind")
        )
