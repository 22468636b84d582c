WITH valued AS (
    SELECT mbrshp_sid, category_cd, units / (364 / cycle_days) AS v
    FROM cf_interaction_matrix JOIN category_purchase_cycle ON level = 'AH5' AND code = category_cd
    WHERE v > 0
), sizes AS (
    SELECT ah5_cd AS category_cd, count(DISTINCT article_nbr) / avg(count(DISTINCT article_nbr)) OVER () AS size
    FROM items WHERE ah5_cd <> '' GROUP BY 1
), scaled AS (
    SELECT *, v / avg(v) OVER w AS r, coalesce((v - avg(v) OVER w) / nullif(stddev_samp(v) OVER w, 0), 0) AS z_score,
        coalesce((v - min(v) OVER w) / nullif(max(v) OVER w - min(v) OVER w, 0), 0) AS min_max
    FROM valued JOIN sizes USING (category_cd) WINDOW w AS (PARTITION BY mbrshp_sid)
)
SELECT mbrshp_sid, category_cd, least(r, 3 * avg(r) OVER ()) AS rating,
    least(r / size, 3 * avg(r / size) OVER ()) AS sized_rating, z_score, min_max
FROM scaled
