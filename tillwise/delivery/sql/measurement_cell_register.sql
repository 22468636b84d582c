WITH assigned AS (
    SELECT DISTINCT experiment_id FROM offer_assignments
), bands AS (
    SELECT experiment_id, 1 AS kind, cell_id AS place, 'sample_cell:' || cell_id AS band
    FROM campaign_cells JOIN assigned USING (experiment_id) WHERE longitudinal_id IS NOT NULL
    UNION ALL SELECT experiment_id, 2, n, if(n = 0, 'new', 'decile:' || n) FROM assigned, range(11) deciles(n)
), counted AS (
    SELECT p.experiment_id, if(mailed, 'mailed', 'holdout') AS arm,
        CASE WHEN c.experiment_id = p.experiment_id AND longitudinal_id IS NOT NULL THEN 'sample_cell:' || cell_id
            WHEN tenure < 150 THEN 'new' ELSE 'decile:' || mail_decile END AS band,
        count(*) AS n
    FROM placements p LEFT JOIN campaign_cells c USING (cell_id) LEFT JOIN member_master USING (mbrshp_sid)
    WHERE coalesce(force_flag, '') NOT IN ('in', 'out') GROUP BY ALL
)
SELECT -row_number() OVER (ORDER BY experiment_id, arm DESC, kind, place) AS measurement_cell_id,
    experiment_id, arm, band, inhome_date, coalesce(n, 0) AS placements
FROM bands CROSS JOIN (VALUES ('mailed'), ('holdout')) arms(arm)
LEFT JOIN campaigns USING (experiment_id) LEFT JOIN counted USING (experiment_id, arm, band)
