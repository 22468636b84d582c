WITH bought AS (SELECT * FROM cf_interaction_matrix LEFT JOIN category_parents USING (category_cd)), dense AS (
    SELECT m.mbrshp_sid, c.category_cd, b, n, coalesce(sum(o.trips), 0) AS g
    FROM (SELECT mbrshp_sid, count(*) OVER () AS n FROM bought GROUP BY 1) m
    CROSS JOIN (SELECT category_cd, parent, count(*) AS b FROM bought GROUP BY ALL) c
    LEFT JOIN bought o ON o.mbrshp_sid = m.mbrshp_sid AND o.parent = c.parent AND o.category_cd <> c.category_cd
    GROUP BY ALL
)
SELECT mbrshp_sid, category_cd, coalesce(trips, 0) AS past_trips, coalesce(later, 0) AS future_trips,
    (((10000 * (3 * b + n) * (g + 1)) // (4 * n * (g + 8)))::INT * 0.0001)::DECIMAL(5, 4) AS score
FROM dense
LEFT JOIN cf_interaction_matrix USING (mbrshp_sid, category_cd)
LEFT JOIN (
    SELECT mbrshp_sid, category_cd, count(DISTINCT purch_hdr_id) AS later
    FROM category_purchases WHERE purch_dt >= DATE '2025-11-30' GROUP BY ALL
) USING (mbrshp_sid, category_cd)
