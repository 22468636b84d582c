WITH bucketed AS (
    SELECT total_savings_52w::DOUBLE AS x, first_category, unnest(['all', 'tier', 'tenure']) AS breakdown,
        unnest(['all', coalesce(fee_tier::TEXT, 'unknown'), coalesce(tenure_group, 'unknown')]) AS bucket
    FROM member_total_savings
    JOIN member_most_shopped USING (mbrshp_sid, week_end)
    JOIN member_status_as_of USING (mbrshp_sid, week_end)
    LEFT JOIN member_profile USING (mbrshp_sid)
    WHERE week_end = DATE '2026-02-28' AND mbrshp_sid IN (SELECT mbrshp_sid FROM last_assignments WHERE mail_flag = 1)
)
SELECT breakdown, bucket, count(*) AS member_count, min(x) AS min_savings, avg(x) AS mean_savings,
    median(x) AS median_savings, max(x) AS max_savings,
    first(first_category ORDER BY votes DESC, first_category) AS top_category
FROM (SELECT *, count(first_category) OVER (PARTITION BY breakdown, bucket, first_category) AS votes FROM bucketed)
GROUP BY ALL
