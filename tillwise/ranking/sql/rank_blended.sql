WITH stretch AS (
    SELECT mbrshp_sid, first(cpn_nbr ORDER BY score DESC, tie_break) AS cpn_nbr FROM stable_pool
    WHERE cpn_type = 'category' AND score IS NOT NULL
        AND (tenure < 150 OR (tenure >= 150 AND (past_trips <= 1 OR 30 * allowance >= plain_ratio)))
    GROUP BY 1
), chained AS (
    SELECT *, 1 AS part, 'bought' AS source FROM bought_articles
    UNION ALL SELECT *, 1, 2, 'stretch' FROM stretch
    UNION ALL SELECT mbrshp_sid, cpn_nbr, 1, 2, 'popular' FROM rank_by_popularity ANTI JOIN stretch USING (mbrshp_sid)
    WHERE cpn_type = 'category' AND rank = 1
    UNION ALL SELECT mbrshp_sid, cpn_nbr, rank, 3, 'fallback' FROM rank_by_score_with_fallback
)
SELECT mbrshp_sid, row_number() OVER (PARTITION BY mbrshp_sid ORDER BY part, place) AS rank, cpn_nbr, source,
    (source IN ('popular', 'fallback'))::INT AS is_backfill
FROM (SELECT * FROM chained QUALIFY part = min(part) OVER (PARTITION BY mbrshp_sid, cpn_nbr))
QUALIFY rank <= 12
