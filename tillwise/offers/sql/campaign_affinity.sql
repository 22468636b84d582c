-- Each member's trips for each usable offer of the planned and of the last campaign.
WITH usable AS (
    SELECT * FROM offer_catalogue LEFT JOIN campaigns USING (experiment_id)
    WHERE status = 'kept' AND experiment_id IN (
        SELECT experiment_id FROM planned_campaign UNION SELECT experiment_id FROM last_assignments
    )
), targets AS (
    SELECT experiment_id, cpn_nbr, month(inhome_date) AS month, 'ARTICLE' AS level, unnest(articles) AS code,
        if(cpn_qty_threshold > 0, cpn_qty_threshold, 1) AS q
    FROM usable WHERE cpn_type = 'article'
    UNION ALL
    SELECT experiment_id, cpn_nbr, month(inhome_date), 'AH5', unnest(ah5_codes), 1
    FROM usable WHERE cpn_type = 'category'
    UNION ALL
    SELECT experiment_id, cpn_nbr, month(inhome_date), 'AH4', unnest(ah4_codes), 1
    FROM usable WHERE cpn_type = 'category'
)
SELECT experiment_id, mbrshp_sid, cpn_nbr, sum(t.trips) / q AS trips,
    sum(t.trips * coalesce(0.8 * scaled_seasonality + 0.2 * scaled_cycle, 1)) / q AS adjusted_trips,
    min(days_since_last) AS days_since_last
FROM targets
JOIN member_product_trips t USING (level, code)
LEFT JOIN category_seasonality USING (level, code, month)
LEFT JOIN category_purchase_cycle USING (level, code)
GROUP BY experiment_id, mbrshp_sid, cpn_nbr, q
