WITH chained AS (
    SELECT *, 1 AS place, 1 AS part, 'fixed' AS source FROM life_cycle_offers
    UNION ALL SELECT *, 2, 'bought' FROM bought_articles
    UNION ALL SELECT mbrshp_sid, cpn_nbr, rank, 3, 'fallback' FROM rank_by_score_with_fallback
)
SELECT mbrshp_sid, row_number() OVER (PARTITION BY mbrshp_sid ORDER BY part, place) AS rank, cpn_nbr, source
FROM (SELECT * FROM chained QUALIFY part = min(part) OVER (PARTITION BY mbrshp_sid, cpn_nbr))
QUALIFY rank <= 12
