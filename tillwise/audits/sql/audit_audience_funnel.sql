WITH staged AS (
    SELECT *, CASE WHEN mbrshp_sid IN (SELECT mbrshp_sid FROM last_assignments WHERE mail_flag = 1) THEN 'mailed'
        WHEN mbrshp_sid IN (SELECT mbrshp_sid FROM last_assignments) THEN 'holdout'
        WHEN mbrshp_sid IN (SELECT mbrshp_sid FROM audience) THEN 'considered' ELSE 'excluded' END AS stage
    FROM member_master JOIN recent_totals USING (mbrshp_sid)
)
SELECT stage, measure, count(*) AS member_count, count(*) - count(x) AS null_count,
    quantile_cont(x, 0.01) AS p01, avg(x) AS mean, quantile_cont(x, 0.99) AS p99
FROM (
    SELECT stage,
        unnest(['tenure', 'days_until_exp', 'days_since_renewal', 'fee', 'trips_52w', 'store_spend_52w']) AS measure,
        unnest([tenure, mbrshp_exp_dt - DATE '2026-02-28', DATE '2026-02-28' - mbrshp_rnwl_dt, mbrshp_fee_inc,
            trips_52w, store_spend_52w])::DOUBLE AS x
    FROM staged
)
GROUP BY ALL
