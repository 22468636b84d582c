-- The members selected within the budget, each tier dealt into its 100 groups.
WITH tiered AS (
    SELECT mbrshp_sid, cell_id, if(fhh_ind = 'Y', 2, 1) AS pieces, coalesce(m.decile, 10) AS band,
        coalesce(probability, 0) AS chance, if(tenure >= 150, band, 0) AS stratum,
        greatest(spend_26w, 0) AS spend, least(coalesce(days_since_trip, 0), 365) AS away,
        CASE WHEN force_flag IN ('in', 'out') THEN 'forced_' || force_flag WHEN tenure < 150 AND NOT on_trial THEN 'new'
            WHEN band <= 4 THEN 'top' ELSE 'decile_' || band END AS tier
    FROM (SELECT mbrshp_sid, min(cell_id) AS cell_id FROM last_assignments GROUP BY 1)
    LEFT JOIN campaign_cells USING (cell_id)
    LEFT JOIN member_master m USING (mbrshp_sid)
    LEFT JOIN recent_totals USING (mbrshp_sid)
), selected AS (
    SELECT * FROM tiered
    QUALIFY tier NOT LIKE 'decile%' OR 0.9 * count(*) OVER ()
        >= sum(if(tier = 'forced_out', 0, pieces)) OVER (ORDER BY tier LIKE 'decile%', band, chance DESC, mbrshp_sid)
), placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY tier
        ORDER BY stratum, ceil(least(spend, cap)) - away / 365 DESC, sha256(mbrshp_sid || '||' || n)) - 1 AS place
    FROM selected
    JOIN (SELECT tier, count(*) AS n FROM selected GROUP BY 1) USING (tier)
    CROSS JOIN (SELECT list(spend ORDER BY spend)[ceil(0.99 * count(*))::INT] AS cap FROM tiered)
)
SELECT mbrshp_sid, cell_id, tier, pieces, if(place // 100 % 2 = 0, 1 + place % 100, 100 - place % 100) AS group_nbr
FROM placed
