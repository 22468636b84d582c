WITH shown AS (
    SELECT mbrshp_sid, ah5_cd AS category_cd, count(DISTINCT (experiment_id, cpn_nbr)) AS n
    FROM offer_assignments
    JOIN (SELECT DISTINCT experiment_id, cpn_nbr, ah5_cd FROM offer_article_coverage) USING (experiment_id, cpn_nbr)
    WHERE mail_flag = 1 GROUP BY ALL
)
SELECT mbrshp_sid, category_cd, coalesce(n, 0) AS exposures,
    if(n IS NULL, 1, least(greatest(n / median(n) OVER (), 0.05), 1.75)) AS weight, score * weight AS weighted_score
FROM cf_baseline_slate LEFT JOIN shown USING (mbrshp_sid, category_cd)
