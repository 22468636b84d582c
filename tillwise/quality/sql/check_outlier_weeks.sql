WITH long AS (
    SELECT week_end, unnest(['trips', 'spend', 'store_spend']) AS feature, unnest([trips, spend, store_spend]) AS x
    FROM member_weekly_transactions
), weekly AS (
    SELECT feature, 'mean' AS statistic, week_end, avg(x) AS value FROM long GROUP BY ALL
    UNION ALL SELECT feature, 'zeros', week_end, avg((x = 0)::INT) FROM long GROUP BY ALL
)
SELECT *, abs(value - avg(value) OVER w) / greatest(stddev_samp(value) OVER w, 0.001) AS z_score,
    (z_score > 3)::INT AS is_outlier
FROM weekly WINDOW w AS (PARTITION BY feature, statistic)
