-- The audience dealt into its 100 groups.
WITH spent AS (
    SELECT mbrshp_sid, if(tenure >= 150, decile, 0) AS stratum, greatest(spend_26w, 0) AS spend,
        least(coalesce(days_since_trip, 0), 365) AS away, count(*) OVER () AS n
    FROM audience JOIN recent_totals USING (mbrshp_sid)
), valued AS (
    SELECT *, ceil(least(spend, (SELECT list(spend ORDER BY spend)[ceil(0.99 * count(*))::INT] FROM spent)))
        - away / 365 AS sampling_value
    FROM spent
)
SELECT mbrshp_sid, stratum, sampling_value,
    row_number() OVER (ORDER BY stratum, sampling_value DESC, sha256(mbrshp_sid || '||' || n)) - 1 AS sample_position,
    if(sample_position // 100 % 2 = 0, 1 + sample_position % 100, 100 - sample_position % 100) AS group_nbr
FROM valued
