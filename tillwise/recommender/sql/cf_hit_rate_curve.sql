WITH unbought AS (
    SELECT future_trips, (score * 10000)::BIGINT AS x, min(x) OVER () - 10 AS lo, max(x) OVER () + 10 AS hi
    FROM cf_baseline_slate WHERE past_trips = 0
)
SELECT bucket, (lo + (bucket + 0.5) * (hi - lo) / 500) / 10000 AS midpoint, count(*) AS pairs,
    count(*) FILTER (future_trips > 0) AS hits, hits / pairs AS hit_rate
FROM (SELECT *, (500 * (x - lo)) // (hi - lo) AS bucket FROM unbought)
GROUP BY bucket, lo, hi
