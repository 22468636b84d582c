WITH in_force AS (
    SELECT * FROM member_history WHERE DATE '2026-02-28' BETWEEN eff_dt AND exp_dt
    QUALIFY row_number() OVER (PARTITION BY mbrshp_sid ORDER BY sha256(concat_ws('||', mbrshp_sid,
        coalesce(mbrshp_stat_cd, '__null__'), coalesce(rwds_mbr_ind, '__null__'),
        coalesce(club_of_frequency::TEXT, '__null__')))) = 1
), filled AS (
    SELECT mbrshp_sid, coalesce(mbrshp_stat_cd, 'UNKNOWN') AS mbrshp_stat_cd,
        coalesce(a.rwds_mbr_ind, h.rwds_mbr_ind) AS rwds_mbr_ind,
        coalesce(a.club_of_frequency, h.club_of_frequency) AS club_of_frequency
    FROM audience a LEFT JOIN in_force h USING (mbrshp_sid)
)
SELECT filled.*, trips_52w, spend_26w, first_fuel_week
FROM filled JOIN recent_totals USING (mbrshp_sid) LEFT JOIN site_fuel_start ON site_nbr = club_of_frequency
