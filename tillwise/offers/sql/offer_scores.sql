-- For the planned and the last campaign, each member's best slate row among an offer's categories.
SELECT experiment_id, cpn_nbr, mbrshp_sid, category_cd, score
FROM (
    SELECT DISTINCT experiment_id, cpn_nbr, ah5_cd AS category_cd FROM offer_article_coverage
    WHERE experiment_id IN (SELECT experiment_id FROM planned_campaign UNION SELECT experiment_id FROM last_assignments)
)
JOIN cf_baseline_slate USING (category_cd)
QUALIFY row_number() OVER (PARTITION BY experiment_id, cpn_nbr, mbrshp_sid ORDER BY score DESC, category_cd) = 1
