SELECT cell_id, count(*) AS placements,
    avg(if(is_staff = 1, 1, 0)) AS staff,
    avg(if(on_trial, 1, 0)) AS trial,
    avg(if(mbrshp_stat_cd = 'AM', 1, 0)) AS active,
    avg(if(fuel_trips_52w > 0, 1, 0)) AS fuel_buyer,
    avg(if(site_has_fuel = 1, 1, 0)) AS fuel_site,
    avg(if(fuel_trips_52w > 0 OR site_has_fuel = 1, 1, 0)) AS fuel_either,
    avg(if(auto_rnwl_ind IN ('P', 'A', 'C', 'D'), 1, 0)) AS auto_renewal,
    avg(if(uses_app, 1, 0)) AS has_account,
    avg(if(auto_rnwl_ind IN ('N', 'O', 'Q') AND mbrshp_exp_dt > DATE '2026-02-28' + 90, 1, 0)) AS renewal_message,
    avg(if(m.rwds_mbr_ind IN ('N', 'P')
        AND (store_spend_52w BETWEEN 1500 AND 3500 OR store_spend_12w BETWEEN 400 AND 900), 1, 0)) AS rewards_message,
    avg(if(uses_app AND home_zip_cd IN ('00001', '00009', '00017'), 1, 0)) AS same_day_message
FROM (
    SELECT *, DATE '2026-02-28' AS week_end, mbrshp_sid IN (SELECT mbrshp_sid FROM accounts) AS uses_app
    FROM placements WHERE is_last
)
LEFT JOIN member_master m USING (mbrshp_sid)
LEFT JOIN member_profile USING (mbrshp_sid)
LEFT JOIN recent_totals USING (mbrshp_sid)
LEFT JOIN member_status_as_of USING (mbrshp_sid, week_end)
LEFT JOIN member_preferred_site USING (mbrshp_sid, week_end)
GROUP BY cell_id
