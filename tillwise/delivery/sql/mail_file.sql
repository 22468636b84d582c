SELECT experiment_id, cell_id, mbrshp_sid, mbrshp_nbr, if(mailed, 'CIRC', 'NO MAIL') AS mail_flag, version,
    COLUMNS('^cpn[0-9]+$'), mail_decile AS decile, coalesce(trips_52w, 0) AS trips_52w,
    coalesce(store_spend_52w, 0) AS store_spend_52w
FROM placements
JOIN (
    PIVOT (
        SELECT experiment_id, cell_id, mbrshp_sid, cpn_nbr,
            CASE WHEN length(cpn_nbr) = 1 THEN 'version' WHEN length(cpn_nbr) > 1 THEN 'cpn' || slot_nbr END AS name
        FROM offer_assignments
    )
    ON name IN ('version', 'cpn1', 'cpn2', 'cpn3', 'cpn4', 'cpn5', 'cpn6', 'cpn7', 'cpn8', 'cpn9', 'cpn10', 'cpn11',
        'cpn12')
    USING min(cpn_nbr)
) USING (experiment_id, cell_id, mbrshp_sid)
LEFT JOIN member_master USING (mbrshp_sid)
LEFT JOIN recent_totals USING (mbrshp_sid)
