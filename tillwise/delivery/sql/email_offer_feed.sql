SELECT experiment_id, cell_id, mbrshp_sid, mbrshp_nbr, slot_nbr, cpn_nbr, cpn_desc, dollar_off, end_date
FROM last_assignments JOIN offers USING (experiment_id, cpn_nbr) JOIN member_master USING (mbrshp_sid)
WHERE mail_flag = 1
    AND mbrshp_sid IN (SELECT mbrshp_sid FROM emails EXCEPT SELECT mbrshp_sid FROM emails WHERE unsub_total > 0)
