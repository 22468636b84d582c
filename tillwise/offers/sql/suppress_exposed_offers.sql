SELECT c.mbrshp_sid, cpn_nbr, c.cpn_type, min(days) AS nearest_days
FROM offer_candidates c
JOIN planned_offers USING (cpn_nbr)
LEFT JOIN (SELECT * FROM exposure_recency WHERE channel IN ('POSTCARD', 'BOOKLET')) e
    ON e.mbrshp_sid = c.mbrshp_sid AND kind = if(c.cpn_type = 'basket', 'type', 'class')
    AND subject = if(c.cpn_type = 'basket', 'basket', cpn_class_id::TEXT)
WHERE cpn_nbr IS DISTINCT FROM (SELECT min(cpn_nbr) FROM offer_candidates WHERE cpn_type = 'category')
    OR sha256(concat(experiment_id, cpn_nbr, c.mbrshp_sid)) < '9999'
GROUP BY c.mbrshp_sid, cpn_nbr, c.cpn_type
HAVING nearest_days IS NULL OR nearest_days > 30
