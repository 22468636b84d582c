WITH scored AS (
    SELECT mail_score AS p, (trips_3w > 0)::INT AS y
    FROM member_master JOIN recent_totals USING (mbrshp_sid) WHERE mail_score IS NOT NULL
), pairs AS (SELECT avg((sign(a.p - b.p) + 1) / 2) AS auc FROM scored a JOIN scored b ON a.y > b.y)
SELECT unnest(['auc', 'accuracy', 'precision', 'recall', 'mse', 'median_abs_error', 'r2']) AS metric,
    count(*) AS member_count,
    unnest([
        (SELECT auc FROM pairs), avg(((p > 0.5) = (y = 1))::INT), avg(y) FILTER (p > 0.5),
        avg((p > 0.5)::INT) FILTER (y = 1), avg(pow(y - p, 2)), median(abs(y - p)::DOUBLE),
        1 - avg(pow(y - p, 2)) / nullif(var_pop(y), 0)
    ]) AS value
FROM scored
UNION ALL
SELECT 'rate_' || round(p, 1), count(*), avg(y) FROM scored GROUP BY 1
