SELECT level, code, count(DISTINCT mbrshp_sid) AS buyers, count(DISTINCT (mbrshp_sid, purch_dt)) AS trips,
    sum(qty_in_units)::BIGINT AS units, coalesce(sum(amount), 0) AS sales,
    coalesce(sum(normal_prc_amt), 0) / sum(sales_qty) AS unit_price,
    units / trips AS units_per_trip, units / buyers AS units_per_buyer, trips / buyers AS trips_per_buyer,
    buyers / (
        SELECT count(DISTINCT mbrshp_sid) FROM till_lines JOIN households USING (mbrshp_sid)
        WHERE is_trip AND week_end >= DATE '2025-01-04'
    ) AS penetration
FROM coded_lines JOIN households USING (mbrshp_sid)
WHERE is_trip AND week_end >= DATE '2025-01-04'
GROUP BY level, code
