SELECT s.mbrshp_sid, s.category_cd,
    CASE WHEN x.exclusion_type IN ('PURCHASE_CYCLE', 'CONTENT', 'INVENTORY', 'MIXED') THEN 'always'
        WHEN x.exclusion_type = 'SEASONAL' AND NOT list_contains(season_months, 2) THEN 'season'
        WHEN x.exclusion_type = 'SENSITIVE' AND 0 = CASE x.exclusion_subtype WHEN 'BABY' THEN bought_baby
            WHEN 'CHILDREN' THEN bought_children WHEN 'PET' THEN bought_pet WHEN 'WOMENS' THEN bought_women END
            THEN 'sensitive'
        WHEN coalesce(carried, 0) = 0 THEN 'not_carried'
        ELSE 'ok' END AS reason,
    0.8 * coalesce(scaled_seasonality, 1) + 0.2 * coalesce(scaled_cycle, 1) AS weight,
    score * weight * if(reason = 'ok', 1, -1) AS signed_score
FROM (SELECT *, 'AH5' AS level, category_cd AS code, 2 AS month, DATE '2026-02-28' AS week_end FROM cf_baseline_slate) s
JOIN (SELECT mbrshp_sid, club_of_frequency AS site_nbr FROM member_master) USING (mbrshp_sid)
LEFT JOIN member_keyword_affinity USING (mbrshp_sid, week_end)
LEFT JOIN inherit_exclusions x USING (level, code)
LEFT JOIN exclusion_rules USING (rule_id)
LEFT JOIN site_assortment USING (site_nbr, level, code)
LEFT JOIN category_seasonality USING (level, code, month)
LEFT JOIN category_purchase_cycle USING (level, code)
