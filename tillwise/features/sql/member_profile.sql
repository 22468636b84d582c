SELECT m.mbrshp_sid,
    if(m.sic_cd IN (9991, 9992, 1055) OR m.grp_affil_id IN ('9992', '9993', '9994', '9995', '9997', '1055'), 1, 0)
        AS is_staff,
    m.on_trial::INT AS is_trial,
    CASE WHEN m.rwds_mbr_ind IN ('P', 'D', 'N') THEN 55 WHEN m.rwds_mbr_ind IN ('Y', 'E') THEN 110 END AS fee_tier,
    (SELECT mbrshp_fee_inc FROM membership_versions v WHERE v.mbrshp_sid = m.mbrshp_sid ORDER BY eff_dt LIMIT 1)
        AS first_fee,
    if(m.mbrshp_type_id IN (2, 4) AND m.mbr_free_sup_ind = 'Y', p.member_age, m.member_age) AS member_age,
    if(m.mbrshp_type_id IN (2, 4) AND m.mbr_free_sup_ind = 'Y', p.household_income, m.household_income)
        AS household_income
FROM member_master m LEFT JOIN member_master p ON p.mbrshp_sid = m.mbr_prmry_sid
