WITH baskets AS (
    SELECT mbrshp_sid, week_end, median(basket::DOUBLE) AS median_basket
    FROM (
        SELECT mbrshp_sid, week_end,
            coalesce(sum(amount) FILTER (is_store), 0) + coalesce(sum(reduction_amt), 0) AS basket
        FROM trailing_year_lines GROUP BY mbrshp_sid, week_end, purch_dt
    )
    GROUP BY ALL
), breadth AS (
    SELECT mbrshp_sid, week_end, count(DISTINCT ah4_cd) FILTER (is_store AND ah4_cd <> '') AS distinct_groups
    FROM trailing_year_lines GROUP BY ALL
), trip_days AS (
    SELECT mbrshp_sid, purch_dt, purch_dt - lag(purch_dt) OVER (PARTITION BY mbrshp_sid ORDER BY purch_dt) AS gap
    FROM shopping_days WHERE trips > 0
), rhythm AS (
    SELECT g.mbrshp_sid, week_end, max(purch_dt) AS last_trip, week_end - max(purch_dt) AS days_since_last_trip,
        min(gap) FILTER (week_end - purch_dt < 364) AS min_gap, max(gap) FILTER (week_end - purch_dt < 364) AS max_gap
    FROM panel g LEFT JOIN trip_days t ON t.mbrshp_sid = g.mbrshp_sid AND purch_dt <= week_end
    GROUP BY g.mbrshp_sid, week_end
)
SELECT * FROM baskets JOIN breadth USING (mbrshp_sid, week_end) JOIN rhythm USING (mbrshp_sid, week_end)
