"""Every job by name. A job takes a session, a data folder and a `RunConfig`, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.audits import jobs as audits
from tillwise.campaigns import jobs as campaigns
from tillwise.categories import jobs as categories
from tillwise.delivery import jobs as delivery
from tillwise.features import jobs as features
from tillwise.loading import jobs as loading
from tillwise.offers import jobs as offers
from tillwise.plans import campaign, member_cube, weekly_load
from tillwise.plans import propensity as propensity_run
from tillwise.plans import recommender as recommender_run
from tillwise.propensity import jobs as propensity
from tillwise.quality import jobs as quality
from tillwise.ranking import jobs as ranking
from tillwise.recommender import jobs as recommender
from tillwise.streaming import jobs as streaming

MODULES = (
    weekly_load,
    loading,
    streaming,
    quality,
    member_cube,
    features,
    categories,
    recommender_run,
    recommender,
    propensity_run,
    propensity,
    offers,
    ranking,
    campaign,
    campaigns,
    delivery,
    audits,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
