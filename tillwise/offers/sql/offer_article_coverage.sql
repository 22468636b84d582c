WITH covered AS (
    SELECT experiment_id, cpn_nbr, unnest(articles) AS article_nbr, 1 AS way FROM offers
    UNION ALL SELECT experiment_id, cpn_nbr, article_nbr, 2
    FROM (SELECT *, unnest(ah5_codes) AS ah5_cd FROM offers) JOIN current_items USING (ah5_cd)
    UNION ALL SELECT experiment_id, cpn_nbr, article_nbr, 3
    FROM (SELECT *, unnest(ah4_codes) AS ah4_cd FROM offers) JOIN current_items USING (ah4_cd)
)
SELECT experiment_id, cpn_nbr, article_nbr, ['ARTICLE', 'AH5', 'AH4'][min(way)] AS via, ah5_cd, exclusion_type
FROM covered LEFT JOIN current_items USING (article_nbr)
LEFT JOIN inherit_exclusions ON level = 'ARTICLE' AND code = article_nbr
GROUP BY experiment_id, cpn_nbr, article_nbr, ah5_cd, exclusion_type
