WITH homes AS (
    SELECT cpn_nbr, ah5_cd AS home_category
    FROM (SELECT cpn_nbr, unnest(articles) AS article_nbr FROM planned_offers WHERE cpn_type = 'article')
    JOIN current_items USING (article_nbr)
    LEFT JOIN category_metrics ON level = 'ARTICLE' AND code = article_nbr
    WHERE ah5_cd <> '' AND mch3_desc IN ('SUNDRIES', 'GENERAL MERCHANDISE')
    GROUP BY cpn_nbr, ah5_cd
    QUALIFY row_number() OVER (PARTITION BY cpn_nbr ORDER BY coalesce(sum(sales), 0) DESC, ah5_cd) = 1
), winners AS (
    SELECT home_category, first(cpn_nbr ORDER BY coalesce(demand, 0) DESC, cpn_nbr) AS winner
    FROM homes LEFT JOIN (
        SELECT cpn_nbr, round(sum(adjusted_trips), 6) AS demand FROM member_offer_affinity GROUP BY 1
    ) USING (cpn_nbr)
    GROUP BY 1
)
SELECT cpn_nbr, (cpn_type = 'basket')::INT AS hero_eligible, if(winner <> cpn_nbr, 0, 1) AS backfill_eligible,
    home_category, nullif(winner, cpn_nbr) AS substitute
FROM planned_offers LEFT JOIN homes USING (cpn_nbr) LEFT JOIN winners USING (home_category)
