-- One valid version per member and effective date.
SELECT * EXCLUDE (mbrshp_hist_sid), eff_dt + (6 - dayofweek(eff_dt))::INT AS week_end
FROM (
    SELECT * FROM member_history
    QUALIFY row_number() OVER (PARTITION BY mbrshp_sid, eff_dt ORDER BY mbrshp_hist_sid DESC) = 1
)
WHERE exp_dt > eff_dt
