"""Preset combinations of ranking strategies commonly used by campaigns."""

from tillwise.ranking.strategies import (
    ByColumns,
    ByScore,
    Fixed,
    Popular,
    Step,
    Waterfall,
)

SCORE_WITH_FALLBACK = Waterfall(
    (
        Step(ByScore(offers="backfill_eligible = 1"), "article", source="personal"),
        Step(Popular(), "article", source="popular"),
    )
)

BOUGHT = Step(
    ByColumns(("round(adjusted_trips, 6)", "score"), "adjusted_trips > 0"),
    "article",
    source="bought",
)
FALLBACK = Step(SCORE_WITH_FALLBACK, source="fallback")
BACKFILL_SOURCES = ("popular", "fallback")

ONE_CATEGORY = Step(
    Waterfall(
        (
            Step(ByScore(label="stretch", strength=30), source="stretch"),
            Step(Popular(), source="popular"),
        )
    ),
    "category",
    limit=1,
)

BLENDED = Waterfall((BOUGHT, ONE_CATEGORY, FALLBACK))

LIFE_CYCLE_OFFERS = (
    ("tenure < 150", "WELCOME"),
    ("days_to_expiry between 1 and 60", "RENEW"),
)
FIXED_THEN_PERSONAL = Waterfall(
    (Step(Fixed(LIFE_CYCLE_OFFERS), source="fixed"), BOUGHT, FALLBACK)
)

# A waterfall defined in the configuration file format.
REGULARS_WATERFALL = {
    "type": "waterfall",
    "steps": [
        {"type": "fixed", "cases": LIFE_CYCLE_OFFERS},
        {
            "type": "chain",
            "offer_type": "article",
            "steps": [
                {"type": "sql", "query": "select * from {pool} where trips >= 1"},
                {"type": "by_trips", "limit": 6},
                {"type": "by_columns", "columns": ["score"], "limit": 3},
            ],
        },
        {"type": "popular", "offer_type": "article"},
    ],
}
