WITH segmented AS (
    SELECT p.*, rwds_mbr_ind AS segment, eff_dt AS segment_since
    FROM panel p JOIN membership_versions v ON v.mbrshp_sid = p.mbrshp_sid AND eff_dt <= p.week_end - 6
    QUALIFY eff_dt = max(eff_dt) OVER (PARTITION BY p.mbrshp_sid, p.week_end)
)
SELECT segmented.*, decile, probability, spend_stdev, site_trips, site_share, site_has_fuel
FROM segmented JOIN member_master USING (mbrshp_sid)
LEFT JOIN member_spend_volatility USING (mbrshp_sid, week_end)
LEFT JOIN member_preferred_site USING (mbrshp_sid, week_end)
WHERE segment IN ('N', 'P', 'Y') AND decile BETWEEN 1 AND 7 AND probability > 0.10 AND probability < 0.95
