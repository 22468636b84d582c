WITH per_category AS (
    SELECT brand, ah5_cd, count(*) AS n, coalesce(sum(sales), 0) AS sales,
        if(ah5_cd IN (SELECT code FROM inherit_exclusions WHERE level = 'AH5'), 'exclude', 'include') AS status
    FROM current_items LEFT JOIN (
        SELECT article_nbr, sum(amount) AS sales FROM till_lines
        WHERE amount > 0 AND sales_ctgry_cd = '03' AND purch_dt > DATE '2026-02-28' - 364 GROUP BY 1
    ) USING (article_nbr)
    WHERE brand <> '' AND ah5_cd <> '' GROUP BY brand, ah5_cd
), per_brand AS (
    SELECT brand, sum(c.n)::BIGINT AS articles, t.ah5_cd AS top_category, t.status,
        sum(c.n) FILTER (c.status = t.status) / sum(c.n) AS agreement
    FROM per_category c JOIN (
        SELECT * FROM per_category QUALIFY row_number() OVER (PARTITION BY brand ORDER BY n * sales DESC, ah5_cd) = 1
    ) t USING (brand)
    GROUP BY brand, t.ah5_cd, t.status
)
SELECT brand, articles, top_category, agreement,
    CASE WHEN include_or_exclude = 'exclude' THEN 'exclude'
        WHEN brand IN ('HOUSE PANTRY', 'HOUSE BASICS', 'UNBRANDED') THEN 'include'
        WHEN agreement >= 0.8 THEN status
        WHEN rule_id IS NOT NULL AND include_or_exclude IS NULL THEN 'include'
        ELSE 'unmatched' END AS verdict
FROM per_brand LEFT JOIN own_rules ON level = 'BRAND' AND code = brand
