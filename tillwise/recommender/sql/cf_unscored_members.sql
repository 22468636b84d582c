SELECT measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stdev, min(x) AS minimum,
    median(x) AS median, max(x) AS maximum
FROM (SELECT unnest(['tenure', 'spend_12w', 'spend_52w', 'trips_12w', 'trips_52w']) AS measure)
LEFT JOIN (
    SELECT unnest(['tenure', 'spend_12w', 'spend_52w', 'trips_12w', 'trips_52w']) AS measure,
        unnest([tenure, spend_12w, spend_52w, trips_12w, trips_52w])::DOUBLE AS x
    FROM member_master JOIN recent_totals USING (mbrshp_sid)
    WHERE mbrshp_sid IN (SELECT mbrshp_sid FROM cf_business_rules GROUP BY 1 HAVING NOT bool_or(signed_score > 0))
) USING (measure)
GROUP BY measure
