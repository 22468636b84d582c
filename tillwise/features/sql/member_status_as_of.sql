SELECT g.mbrshp_sid, g.week_end, v.eff_dt, v.mbrshp_stat_cd, v.rwds_mbr_ind,
    v.mbrshp_exp_dt - g.week_end AS days_until_exp,
    g.week_end - v.mbrshp_rnwl_dt AS days_since_renewal,
    count(DISTINCT v.mbrshp_rnwl_dt) OVER (PARTITION BY g.mbrshp_sid ORDER BY g.week_end) AS renewals,
    g.week_end - m.mbrshp_enr_dt AS tenure,
    CASE WHEN m.mbrshp_exp_dt IS NULL THEN NULL WHEN m.mbrshp_exp_dt < g.week_end THEN 'expired'
        WHEN v.mbrshp_exp_dt - m.mbrshp_enr_dt < 660 THEN 'new' ELSE 'tenured' END AS tenure_group
FROM panel g
ASOF LEFT JOIN membership_versions v ON v.mbrshp_sid = g.mbrshp_sid AND g.week_end >= v.eff_dt
LEFT JOIN member_master m ON m.mbrshp_sid = g.mbrshp_sid
