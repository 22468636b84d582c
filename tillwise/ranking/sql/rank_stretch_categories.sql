WITH scored AS (SELECT * FROM stable_pool WHERE cpn_type = 'category' AND score IS NOT NULL), lists AS (
    SELECT false AS filtered, * FROM scored
    UNION ALL
    SELECT true, * FROM scored
    WHERE tenure < 150 OR (tenure >= 150 AND (past_trips <= 1 OR 10 * allowance >= plain_ratio))
    QUALIFY 2 * score >= max(score) OVER (PARTITION BY mbrshp_sid)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY filtered, mbrshp_sid ORDER BY score DESC, tie_break) AS rank
    FROM (
        SELECT * FROM lists
        QUALIFY row_number() OVER (PARTITION BY filtered, mbrshp_sid, category_cd ORDER BY score DESC, tie_break) <= 2
    )
)
SELECT mbrshp_sid, a.rank, cpn_nbr, a.category_cd, a.score, if(a.rank = b.rank, 1, 0) AS same_rank
FROM ranked a LEFT JOIN (SELECT * FROM ranked WHERE NOT filtered) b USING (mbrshp_sid, cpn_nbr)
WHERE a.filtered AND a.rank <= 4
