WITH weeks AS (
    SELECT DISTINCT inhome_week - 42 AS week_end FROM campaigns
    WHERE week_end BETWEEN DATE '2025-01-04' AND DATE '2026-01-10'
), aged AS (
    SELECT mbrshp_sid, w.week_end, w.week_end - mbrshp_enr_dt AS tenure, w.week_end - purch_dt AS age,
        coalesce(trips, 0) AS trips, spend, store_spend
    FROM member_master JOIN shopping_days USING (mbrshp_sid)
    JOIN weeks w ON w.week_end BETWEEN mbrshp_enr_dt AND mbrshp_exp_dt
)
SELECT mbrshp_sid, week_end, tenure,
    sum(if(age BETWEEN 0 AND 27, trips, 0)) AS trips_4w,
    sum(if(age BETWEEN 0 AND 83, trips, 0)) AS trips_12w,
    sum(if(age BETWEEN 0 AND 181, trips, 0)) AS trips_26w,
    sum(if(age BETWEEN 0 AND 363, trips, 0)) AS trips_52w,
    sum(if(age BETWEEN 0 AND 181, spend, 0)) AS spend_26w,
    sum(if(age BETWEEN 0 AND 6, store_spend, 0)) AS store_spend_1w,
    sum(if(age BETWEEN 0 AND 363, store_spend, 0)) AS store_spend_52w,
    min(age) FILTER (age >= 0 AND trips > 0) AS days_since_last_trip,
    CASE WHEN trips_26w = 0 THEN 'LOW' WHEN trips_12w >= 12 THEN 'HIGH' ELSE 'MEDIUM' END AS frequency_group,
    if(trips_26w = 0, 0, 1.1 * spend_26w::DOUBLE / trips_26w) AS spend_per_trip,
    weekofyear(week_end) AS week_of_year,
    list_has_any([strftime(week_end + n::INT, '%m-%d') FOR n IN range(35, 63)], ['01-01', '07-04', '12-25'])::INT
        AS holiday_ahead,
    bool_or(-age BETWEEN 29 AND 49 AND trips > 0)::INT AS will_visit,
    sum(if(age BETWEEN -14 AND 6, store_spend, 0)) AS future_spend
FROM aged GROUP BY mbrshp_sid, week_end, tenure HAVING trips_52w > 0
