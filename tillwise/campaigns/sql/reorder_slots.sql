SELECT experiment_id, cell_id, mbrshp_sid, row_number() OVER (
    PARTITION BY experiment_id, cell_id, mbrshp_sid ORDER BY dollar_off DESC, mapped_slot) AS sorted_slot,
    mapped_slot, cpn_nbr
FROM (
    SELECT DISTINCT *, CASE slot_nbr WHEN 1 THEN 3 WHEN 2 THEN 1 WHEN 3 THEN 2 ELSE slot_nbr END AS mapped_slot
    FROM offer_assignments
)
LEFT JOIN offers USING (experiment_id, cpn_nbr)
UNION ALL
SELECT p.experiment_id, cell_id, mbrshp_sid, slots + 1, NULL,
    CASE WHEN ctrl_flag = 1 THEN 'MSG_PLAIN' WHEN auto_rnwl_ind IN ('N', 'O', 'Q') THEN 'MSG_RENEW'
        ELSE 'MSG_THANKS' END
FROM placements p LEFT JOIN campaign_cells USING (cell_id) LEFT JOIN member_master USING (mbrshp_sid)
