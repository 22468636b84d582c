SELECT *, printf('260301%09d', row_number() OVER (ORDER BY experiment_id, mbrshp_sid, cpn_nbr)) AS association_code
FROM (
    SELECT DISTINCT experiment_id, mbrshp_sid, cpn_nbr, mbrshp_nbr AS identifier,
        concat_ws('-', experiment_id, cpn_nbr, coalesce(cpn_class_id::TEXT, '*')) AS offer_code
    FROM offer_assignments
    JOIN campaigns USING (experiment_id)
    JOIN offers USING (experiment_id, cpn_nbr)
    JOIN member_master USING (mbrshp_sid)
    JOIN accounts USING (mbrshp_sid)
    WHERE mail_flag = 1 AND channel = 'APP' AND mbrshp_nbr IS NOT NULL
)
