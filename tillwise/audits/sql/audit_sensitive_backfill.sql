WITH sensitive AS (
    SELECT * FROM own_rules WHERE include_or_exclude = 'exclude' AND exclusion_type = 'SENSITIVE' AND code <> ''
), sent AS (
    SELECT mbrshp_sid, cpn_nbr, article_nbr, ah5_cd AS category_cd, g.code IS NULL AND c.code IS NULL AS harmless,
        unnest([g.exclusion_subtype, c.exclusion_subtype]) AS subtype
    FROM (
        SELECT mbrshp_sid, cpn_nbr, unnest(articles) AS article_nbr
        FROM last_assignments JOIN offers USING (experiment_id, cpn_nbr) WHERE is_backfill = 1
    )
    JOIN current_items USING (article_nbr)
    LEFT JOIN sensitive g ON g.level = 'AH4' AND g.code = ah4_cd
    LEFT JOIN sensitive c ON c.level = 'AH5' AND c.code = ah5_cd
)
SELECT mbrshp_sid, cpn_nbr, subtype, count(DISTINCT article_nbr) AS articles
FROM sent
JOIN member_keyword_affinity USING (mbrshp_sid)
ANTI JOIN (
    SELECT * FROM sent JOIN cf_baseline_slate USING (mbrshp_sid, category_cd) WHERE harmless
) USING (mbrshp_sid, cpn_nbr)
WHERE week_end = DATE '2026-02-28' AND 0 = CASE subtype WHEN 'BABY' THEN bought_baby
    WHEN 'CHILDREN' THEN bought_children WHEN 'PET' THEN bought_pet WHEN 'WOMENS' THEN bought_women END
GROUP BY ALL
