SELECT mbrshp_sid,
    CASE WHEN due AND fuel_trips_52w > 0 THEN 'fuel' WHEN due THEN 'non_fuel' ELSE 'other' END AS anniversary,
    CASE WHEN early AND rwds_mbr_ind = 'Y' THEN 'upgrade_elite'
        WHEN early AND NOT on_trial AND rwds_mbr_ind IN ('N', 'D') THEN 'upgrade_plus'
        WHEN rwds_mbr_ind = 'P' THEN 'plus' WHEN rwds_mbr_ind = 'E' THEN 'elite' ELSE 'other' END AS rewards
FROM (
    SELECT *, tenure <= 90 AND trips_52w >= 2 AS early,
        mbrshp_exp_dt IN (DATE '2026-04-30', DATE '2026-05-31') AND trips_52w > 1 AND tenure > 0
        AND first_category IS NOT NULL
        AND total_savings_52w > CASE WHEN rwds_mbr_ind IN ('P', 'D', 'N') THEN 75
            WHEN rwds_mbr_ind IN ('Y', 'E') THEN 130 END AS due
    FROM (SELECT *, DATE '2026-02-28' AS week_end FROM audience)
    JOIN recent_totals USING (mbrshp_sid)
    LEFT JOIN member_most_shopped USING (mbrshp_sid, week_end)
    LEFT JOIN member_total_savings USING (mbrshp_sid, week_end)
)
