WITH daily AS (
    SELECT 'receipts' AS metric, purch_dt, count(*)::DECIMAL(18, 2) AS value FROM receipts GROUP BY ALL
    UNION ALL SELECT 'sales', purch_dt, coalesce(sum(tot_sales_amt), 0) FROM receipts GROUP BY ALL
), compared AS (
    SELECT *, avg(value) OVER (PARTITION BY metric, dayofweek(purch_dt)) AS weekday_mean
    FROM daily WHERE purch_dt > (SELECT max(purch_dt) - 365 FROM receipts)
)
SELECT *, abs(value - weekday_mean) / nullif(abs(weekday_mean), 0) AS deviation,
    coalesce(round(deviation, 12) > 0.3, false)::INT AS is_outlier
FROM compared WHERE purch_dt > (SELECT max(purch_dt) - 7 FROM receipts)
