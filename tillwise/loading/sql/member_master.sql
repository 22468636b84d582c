-- The winning row of each member, with the measures that are taken on the as-of day.
SELECT * EXCLUDE (usercodes, tracts, awards),
    DATE '2026-02-28' - mbrshp_enr_dt AS tenure,
    coalesce(mkt_cd LIKE 'Z%' AND mbrshp_fee_inc = 0, false) AS on_trial,
    coalesce(mail_score, 0) AS probability,
    coalesce(mail_decile, 10) AS decile
FROM members
QUALIFY row_number() OVER (
    PARTITION BY mbrshp_sid
    ORDER BY mbrshp_exp_dt DESC, mbrshp_nbr DESC, mbrshp_type_id DESC, mbrshp_fee_inc DESC, mbrshp_enr_dt DESC,
        mbrshp_rnwl_dt DESC, rwds_mbr_ind DESC, club_of_frequency DESC, mkt_cd DESC, auto_rnwl_ind DESC,
        home_zip_cd DESC, sic_cd DESC, grp_affil_id DESC, mbr_prmry_sid DESC, mbr_free_sup_ind DESC,
        member_age DESC, household_income DESC, mail_status DESC, mail_score DESC, mail_decile DESC,
        fhh_ind DESC) = 1
