SELECT mbrshp_sid, cpn_nbr, cpn_type, coalesce(a.trips, 0) AS trips, coalesce(a.adjusted_trips, 0) AS adjusted_trips,
    score, category_cd
FROM audience CROSS JOIN planned_offers
LEFT JOIN member_offer_affinity a USING (mbrshp_sid, cpn_nbr)
LEFT JOIN offer_scores USING (experiment_id, cpn_nbr, mbrshp_sid)
WHERE cpn_type IN ('category', 'basket') OR (cpn_type = 'article' AND (a.trips > 0 OR score > 0))
