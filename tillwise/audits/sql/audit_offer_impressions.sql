SELECT experiment_id, cpn_nbr, cpn_type, count(*) FILTER (mail_flag = 1) AS impressions,
    count(DISTINCT mbrshp_sid) FILTER (mail_flag = 1) AS mailed_members,
    avg(slot_nbr) FILTER (mail_flag = 1) AS mean_slot, avg((is_backfill = 1)::INT) AS backfill_share
FROM offers LEFT JOIN (SELECT DISTINCT * FROM offer_assignments) USING (experiment_id, cpn_nbr)
GROUP BY ALL
