WITH slots AS (SELECT DISTINCT * FROM offer_assignments), faults AS (
    SELECT experiment_id, mbrshp_sid, 'one_cell' AS check_name FROM placements GROUP BY 1, 2 HAVING count(*) > 1
    UNION SELECT experiment_id, mbrshp_sid, 'no_repeat' FROM slots WHERE cpn_nbr IS NOT NULL
    GROUP BY 1, 2, cell_id, cpn_nbr HAVING count(*) > 1
    UNION SELECT experiment_id, mbrshp_sid, 'slot_count' FROM placements p
    QUALIFY p.slots < max(p.slots) OVER (PARTITION BY experiment_id)
    UNION SELECT experiment_id, mbrshp_sid, 'known_offer' FROM slots ANTI JOIN offers USING (experiment_id, cpn_nbr)
    WHERE length(cpn_nbr) >= 2
    UNION SELECT p.experiment_id, mbrshp_sid, 'one_study' FROM placements p JOIN campaign_cells USING (cell_id)
    GROUP BY 1, 2 HAVING count(DISTINCT longitudinal_id) > 1
)
SELECT experiment_id, check_name, count(mbrshp_sid) AS failures, (failures = 0)::INT AS passed
FROM (
    SELECT experiment_id, unnest(['one_cell', 'no_repeat', 'slot_count', 'known_offer', 'one_study']) AS check_name
    FROM placements GROUP BY experiment_id
)
LEFT JOIN faults USING (experiment_id, check_name)
GROUP BY experiment_id, check_name
