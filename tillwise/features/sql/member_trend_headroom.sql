WITH sums AS (
    SELECT mbrshp_sid, week_end,
        sum(if(age < 84, spend, 0)) / nullif(sum(spend) FILTER (age BETWEEN 84 AND 167), 0) AS spend_trend_12w,
        sum(if(age < 182, spend, 0)) / nullif(sum(spend) FILTER (age BETWEEN 182 AND 363), 0) AS spend_trend_26w,
        sum(if(age < 84, trips, 0)) / nullif(sum(trips) FILTER (age BETWEEN 84 AND 167), 0) AS trips_trend_12w,
        sum(if(age < 182, trips, 0)) / nullif(sum(trips) FILTER (age BETWEEN 182 AND 363), 0) AS trips_trend_26w,
        sum(if(age < 364, spend, 0)) AS yearly
    FROM (
        SELECT g.*, g.week_end - purch_dt AS age, spend, trips
        FROM panel g LEFT JOIN shopping_days d ON d.mbrshp_sid = g.mbrshp_sid AND purch_dt <= g.week_end
    )
    GROUP BY ALL
)
SELECT sums.* EXCLUDE (yearly),
    if(yearly > 500000 OR mbrshp_nbr LIKE '088%', 1, 0) AS is_dummy,
    if(club_distance > 0 AND club_distance < 10 AND yearly < if(club_distance < 5, 300, 250), 1, 0) AS is_strategic,
    if(is_strategic = 1, if(club_distance < 5, 700, 550) - yearly, 0) AS headroom
FROM sums LEFT JOIN member_master USING (mbrshp_sid) LEFT JOIN member_geography USING (mbrshp_sid)
