SELECT cell_id, mbrshp_sid, slot_nbr, cpn_nbr,
    CASE WHEN force_flag IN ('in', 'out') THEN 'forced_' || force_flag WHEN mail_flag = 1 THEN 'mailed'
        ELSE 'holdout' END AS arm,
    CASE arm WHEN 'mailed' THEN -1 WHEN 'holdout' THEN -12 END
        - CASE WHEN tenure < 150 THEN 0 WHEN mail_decile BETWEEN 1 AND 10 THEN mail_decile END AS measurement_cell_id
FROM last_assignments LEFT JOIN campaign_cells USING (cell_id) LEFT JOIN member_master USING (mbrshp_sid)
