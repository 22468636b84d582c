WITH ah4 AS (
    SELECT code, rule_id, 0 AS inherited FROM own_rules
    WHERE level = 'AH4' AND include_or_exclude = 'exclude' AND code <> '' AND code IN (SELECT ah4_cd FROM items)
), ah5 AS (
    SELECT ah5_cd AS code, coalesce(o.rule_id, arg_min(p.rule_id, p.code)) AS rule_id, o.rule_id IS NULL AS inherited
    FROM items LEFT JOIN ah4 p ON p.code = ah4_cd LEFT JOIN own_rules o ON o.level = 'AH5' AND o.code = ah5_cd
    WHERE ah5_cd <> '' AND if(o.rule_id IS NULL, p.code IS NOT NULL, include_or_exclude = 'exclude')
    GROUP BY ah5_cd, o.rule_id
), articles AS (
    SELECT article_nbr AS code, coalesce(o.rule_id, arg_min(p.rule_id, p.code)) AS rule_id, o.rule_id IS NULL
    FROM items LEFT JOIN ah5 p ON p.code = ah5_cd LEFT JOIN own_rules o ON o.level = 'ARTICLE' AND o.code = article_nbr
    WHERE article_nbr <> '' AND if(o.rule_id IS NULL, p.code IS NOT NULL, include_or_exclude = 'exclude')
    GROUP BY article_nbr, o.rule_id
), brands AS (
    SELECT brand AS code, coalesce(o.rule_id, arg_min(p.rule_id, p.code)) AS rule_id, o.rule_id IS NULL
    FROM items LEFT JOIN articles p ON p.code = article_nbr
    LEFT JOIN own_rules o ON o.level = 'BRAND' AND o.code = brand
    WHERE brand <> '' AND if(o.rule_id IS NULL, p.code IS NOT NULL, include_or_exclude = 'exclude')
    GROUP BY brand, o.rule_id
)
SELECT level, code, rule_id, exclusion_type, exclusion_subtype, inherited::INT AS inherited
FROM (
    SELECT 'AH4' AS level, * FROM ah4 UNION ALL SELECT 'AH5', * FROM ah5
    UNION ALL SELECT 'ARTICLE', * FROM articles UNION ALL SELECT 'BRAND', * FROM brands
)
JOIN exclusion_rules USING (rule_id)
