WITH dates AS (
    SELECT level, code, mbrshp_sid, purch_dt FROM coded_lines WHERE is_trip AND week_end >= DATE '2021-03-01'
    UNION SELECT 'ALL', '', mbrshp_sid, purch_dt FROM till_lines WHERE is_trip AND week_end >= DATE '2021-03-01'
), cycles AS (
    SELECT level, code, avg(gap) AS cycle_days
    FROM (
        SELECT *, purch_dt - lag(purch_dt) OVER (PARTITION BY level, code, mbrshp_sid ORDER BY purch_dt) AS gap
        FROM dates JOIN households USING (mbrshp_sid)
    )
    WHERE gap IS NOT NULL GROUP BY ALL
), indexed AS (
    SELECT *, (SELECT cycle_days FROM cycles WHERE level = 'ALL') / cycle_days AS cycle_index
    FROM cycles WHERE level <> 'ALL'
)
SELECT *, least(greatest(cycle_index, 0.1), 1.5)
    / avg(least(greatest(cycle_index, 0.1), 1.5)) OVER (PARTITION BY level) AS scaled_cycle
FROM indexed
