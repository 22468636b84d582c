WITH outcomes AS (
    SELECT p.experiment_id, ctrl_flag = 1 AS is_control,
        if(parent IN (SELECT ah4_cd FROM items WHERE mch3_desc = 'FRESH FOODS'), 1, 0) AS focus,
        (
            SELECT coalesce(sum(store_spend), 0) FROM shopping_days d
            WHERE d.mbrshp_sid = p.mbrshp_sid AND purch_dt BETWEEN c.inhome_date AND c.inhome_date + 27
        ) AS outcome
    FROM placements p
    JOIN campaigns c USING (experiment_id)
    JOIN campaign_cells USING (cell_id)
    JOIN ranked_slate USING (mbrshp_sid)
    LEFT JOIN category_parents USING (category_cd)
    WHERE place = 1 AND c.inhome_date BETWEEN DATE '2025-11-30' AND DATE '2026-02-01'
        AND (ctrl_flag = 1 OR (ctrl_flag = 0 AND mailed))
)
SELECT experiment_id, focus, count(*) FILTER (NOT is_control) AS treated, count(*) FILTER (is_control) AS control,
    avg(outcome) FILTER (NOT is_control) AS treated_mean, avg(outcome) FILTER (is_control) AS control_mean,
    treated_mean - control_mean AS lift
FROM outcomes GROUP BY experiment_id, focus
