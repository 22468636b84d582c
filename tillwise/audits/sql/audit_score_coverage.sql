WITH category_offers AS (
    SELECT experiment_id, cpn_nbr FROM offers
    WHERE cpn_type = 'category' AND experiment_id = (SELECT max(experiment_id) FROM offer_assignments)
), offered AS (
    SELECT ah5_cd AS category_cd FROM offer_article_coverage JOIN category_offers USING (experiment_id, cpn_nbr)
), marked AS (
    SELECT *, EXISTS (SELECT 1 FROM category_offers) AND mbrshp_sid NOT IN (
            SELECT mbrshp_sid FROM cf_business_rules SEMI JOIN offered USING (category_cd) WHERE signed_score > 0
        ) AS lacks_score,
        mbrshp_sid NOT IN (SELECT mbrshp_sid FROM cf_business_rules) AS is_outside
    FROM placements WHERE is_last
)
SELECT cell_id, count(*) AS placements, count(*) FILTER (lacks_score) AS unscored,
    count(*) FILTER (lacks_score AND mailed) AS unscored_mailed,
    count(*) FILTER (lacks_score AND is_outside) AS outside_model, unscored / count(*) AS unscored_share
FROM marked GROUP BY cell_id
