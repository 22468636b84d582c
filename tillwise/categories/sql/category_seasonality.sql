WITH full_years AS (
    SELECT year(purch_dt) AS full_year FROM till_lines JOIN households USING (mbrshp_sid)
    WHERE is_trip AND week_end >= DATE '2021-03-01'
    GROUP BY 1 HAVING bool_or(month(purch_dt) = 1) AND bool_or(month(purch_dt) = 12)
), monthly AS (
    SELECT level, code, month(purch_dt)::INT AS month, sum(qty_in_units) FILTER (full_year IS NOT NULL) AS units,
        count(DISTINCT mbrshp_sid) FILTER (week_end >= DATE '2025-01-04') AS buyers
    FROM coded_lines JOIN households USING (mbrshp_sid) LEFT JOIN full_years ON full_year = year(purch_dt)
    WHERE is_trip AND week_end >= DATE '2021-03-01'
    GROUP BY ALL
), indexed AS (
    SELECT *, (units / day(last_day(make_date(2025, month, 1)))) / (sum(units) OVER (PARTITION BY level, code) / 365)
        AS seasonality, least(greatest(seasonality, 0.1), 1.5) AS clamped
    FROM monthly WHERE units IS NOT NULL
)
SELECT level, code, month, seasonality, clamped / avg(clamped) OVER (PARTITION BY level, month) AS scaled_seasonality,
    buyers
FROM indexed
