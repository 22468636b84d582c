-- Trips and spend over the last weeks, for every member and every shopper.
SELECT mbrshp_sid,
    coalesce(sum(trips) FILTER (age < 21), 0)::BIGINT AS trips_3w,
    coalesce(sum(trips) FILTER (age < 84), 0)::BIGINT AS trips_12w,
    coalesce(sum(trips) FILTER (age < 364), 0)::BIGINT AS trips_52w,
    coalesce(sum(fuel_trips) FILTER (age < 364), 0)::BIGINT AS fuel_trips_52w,
    coalesce(sum(spend) FILTER (age < 84), 0) AS spend_12w,
    coalesce(sum(spend) FILTER (age < 182), 0) AS spend_26w,
    coalesce(sum(spend) FILTER (age < 364), 0) AS spend_52w,
    coalesce(sum(store_spend) FILTER (age < 28), 0) AS store_spend_4w,
    coalesce(sum(store_spend) FILTER (age < 84), 0) AS store_spend_12w,
    coalesce(sum(store_spend) FILTER (age < 364), 0) AS store_spend_52w,
    min(age) FILTER (trips > 0) AS days_since_trip,
    coalesce(store_spend_52w / nullif(trips_52w, 0), 0) AS basket
FROM (SELECT mbrshp_sid FROM member_master UNION SELECT mbrshp_sid FROM panel_ids)
LEFT JOIN (SELECT *, DATE '2026-02-28' - purch_dt AS age FROM shopping_days) USING (mbrshp_sid)
GROUP BY mbrshp_sid
