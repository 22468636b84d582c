WITH booklets AS (SELECT experiment_id, inhome_week - 49 AS week_end FROM campaigns WHERE channel = 'BOOKLET'),
weeks AS (
    SELECT * FROM booklets WHERE week_end BETWEEN DATE '2025-01-04' AND DATE '2026-02-28'
    QUALIFY max(week_end) OVER () - week_end <= 365
), cohort AS (
    SELECT DISTINCT mbrshp_sid, week_end
    FROM placements JOIN weeks USING (experiment_id) JOIN member_master USING (mbrshp_sid)
    WHERE mailed AND week_end BETWEEN mbrshp_enr_dt AND mbrshp_exp_dt
), marks AS (
    SELECT mbrshp_sid, purch_hdr_id, purch_dt, 'trip' AS kind FROM till_lines WHERE is_trip
    UNION SELECT mbrshp_sid, purch_hdr_id, purch_dt, 'paper' FROM till_lines WHERE discount_type_cd = 'ZPAP'
    UNION SELECT mbrshp_sid, purch_hdr_id, purch_dt, 'non_food' FROM till_lines
    WHERE sales_channel_id IN ('10', '30', '40') AND sales_ctgry_cd = '03' AND mch3_cd = '300000000'
    UNION SELECT mbrshp_sid, purch_hdr_id, purch_dt, 'other' FROM payments
    WHERE is_coupon
        AND (cpn_nbr IS NULL OR cpn_nbr NOT IN (SELECT cpn_nbr FROM offers JOIN booklets USING (experiment_id)))
)
SELECT mbrshp_sid, week_end,
    count(*) FILTER (kind = 'trip' AND week_end - purch_dt BETWEEN 0 AND 181) AS trips_26w,
    max(if(kind = 'trip' AND week_end - purch_dt BETWEEN 0 AND 83, 1, 0)) AS shopped_12w,
    count(*) FILTER (kind = 'non_food' AND week_end - purch_dt BETWEEN 0 AND 182) AS non_food_trips,
    count(*) FILTER (kind = 'other' AND week_end - purch_dt BETWEEN 0 AND 182) AS other_coupon_trips,
    max(if(kind = 'paper' AND purch_dt - week_end BETWEEN 35 AND 63, 1, 0)) AS redeemed
FROM cohort LEFT JOIN marks USING (mbrshp_sid) GROUP BY mbrshp_sid, week_end
