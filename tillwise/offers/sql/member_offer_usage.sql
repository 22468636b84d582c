SELECT mbrshp_sid, cpn_nbr, count(DISTINCT purch_hdr_id) AS purchases,
    count(DISTINCT purch_hdr_id) FILTER (discount_type_cd IN ('ZPAP', 'ZCOU', 'ZECM')) AS redemptions,
    redemptions / purchases AS coupon_share
FROM (SELECT cpn_nbr, unnest(articles) AS article_nbr FROM planned_offers WHERE cpn_type = 'article')
JOIN till_lines USING (article_nbr)
WHERE is_purchase AND purch_dt >= DATE '2025-02-28' AND mbrshp_sid IS NOT NULL
GROUP BY mbrshp_sid, cpn_nbr
