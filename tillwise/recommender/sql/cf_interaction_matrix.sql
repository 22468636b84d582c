WITH pairs AS (
    SELECT mbrshp_sid, category_cd, count(DISTINCT purch_hdr_id) AS trips, coalesce(sum(normal_prc_amt), 0) AS sales,
        coalesce(sum(qty_in_units), 0)::BIGINT AS units
    FROM category_purchases WHERE purch_dt BETWEEN DATE '2024-12-01' AND DATE '2025-11-29' GROUP BY ALL
)
SELECT * FROM pairs
WHERE category_cd IN (SELECT category_cd FROM pairs GROUP BY 1 ORDER BY sum(sales) DESC, 1 LIMIT 1000)
