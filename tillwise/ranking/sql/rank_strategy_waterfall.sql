WITH regular AS (
    SELECT * FROM stable_pool WHERE cpn_type = 'article' AND trips >= 1
    QUALIFY row_number() OVER (PARTITION BY mbrshp_sid ORDER BY tie_break) <= 6
), chained AS (
    SELECT *, 1 AS place, 1 AS strategy FROM life_cycle_offers
    UNION ALL
    SELECT mbrshp_sid, cpn_nbr, row_number() OVER (PARTITION BY mbrshp_sid ORDER BY score DESC, tie_break) AS place, 2
    FROM regular QUALIFY place <= 3
    UNION ALL SELECT mbrshp_sid, cpn_nbr, rank, 3 FROM rank_by_popularity WHERE cpn_type = 'article'
)
SELECT mbrshp_sid, row_number() OVER (PARTITION BY mbrshp_sid ORDER BY strategy, place) AS rank, cpn_nbr, strategy
FROM (SELECT * FROM chained QUALIFY strategy = min(strategy) OVER (PARTITION BY mbrshp_sid, cpn_nbr))
QUALIFY rank <= 8
