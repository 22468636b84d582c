WITH personal AS (
    SELECT mbrshp_sid, cpn_nbr, row_number() OVER (PARTITION BY mbrshp_sid ORDER BY score DESC, tie_break) AS place
    FROM stable_pool WHERE cpn_type = 'article' AND score IS NOT NULL AND backfill_eligible = 1
    QUALIFY row_number() OVER (PARTITION BY mbrshp_sid, category_cd ORDER BY score DESC, tie_break) <= 2
)
SELECT mbrshp_sid, row_number() OVER (PARTITION BY mbrshp_sid ORDER BY source, place) AS rank, cpn_nbr, source
FROM (
    SELECT *, 'personal' AS source FROM personal
    UNION ALL
    SELECT mbrshp_sid, cpn_nbr, rank, 'popular' FROM rank_by_popularity ANTI JOIN personal USING (mbrshp_sid, cpn_nbr)
    WHERE cpn_type = 'article'
)
QUALIFY rank <= 12
