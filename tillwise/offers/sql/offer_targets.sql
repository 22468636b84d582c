-- What each planned offer is scored by: categories, or product groups where there are none.
SELECT cpn_nbr, cpn_type, if(len(ah5_codes) > 0, 'AH5', 'AH4') AS level,
    unnest(if(len(ah5_codes) > 0, ah5_codes, ah4_codes)) AS category_cd
FROM planned_offers WHERE cpn_type = 'category'
UNION
SELECT cpn_nbr, cpn_type, if(ah5_cd <> '', 'AH5', 'AH4'), if(ah5_cd <> '', ah5_cd, ah4_cd)
FROM (SELECT cpn_nbr, cpn_type, unnest(articles) AS article_nbr FROM planned_offers WHERE cpn_type = 'article')
JOIN current_items USING (article_nbr)
WHERE ah5_cd <> '' OR ah4_cd <> ''
