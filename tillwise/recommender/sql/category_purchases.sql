-- The purchase lines that the recommender looks at.
SELECT mbrshp_sid, ah5_cd AS category_cd, purch_hdr_id, purch_dt, normal_prc_amt, qty_in_units
FROM till_lines JOIN member_master USING (mbrshp_sid)
WHERE is_purchase AND mbrshp_type_id IN (4, 5, 8) AND ah5_cd <> '' AND ah5_desc <> 'UNKNOWN'
