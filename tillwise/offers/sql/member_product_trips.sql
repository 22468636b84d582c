SELECT mbrshp_sid, level, code, count(DISTINCT (purch_hdr_id, article_nbr)) AS trips,
    DATE '2026-02-28' - max(purch_dt) AS days_since_last
FROM (
    SELECT mbrshp_sid, purch_hdr_id, article_nbr, purch_dt,
        unnest(['ARTICLE', 'AH5', 'AH4']) AS level, unnest([article_nbr, c.ah5_cd, c.ah4_cd]) AS code
    FROM till_lines LEFT JOIN current_items c USING (article_nbr)
    WHERE is_purchase AND purch_dt >= DATE '2025-02-28' AND mbrshp_sid IS NOT NULL
)
WHERE code <> '' GROUP BY ALL
