SELECT level, code, buyers, trips, sales, penetration, COLUMNS('^season_'), cycle_days, scaled_cycle,
    (rule_id IS NOT NULL)::INT AS excluded, exclusion_type
FROM category_metrics
LEFT JOIN (
    PIVOT (SELECT level, code, 'season_' || month AS name, scaled_seasonality FROM category_seasonality)
    ON name IN ('season_1', 'season_2', 'season_3', 'season_4', 'season_5', 'season_6', 'season_7', 'season_8',
        'season_9', 'season_10', 'season_11', 'season_12')
    USING max(scaled_seasonality)
) USING (level, code)
LEFT JOIN category_purchase_cycle USING (level, code)
LEFT JOIN inherit_exclusions USING (level, code)
